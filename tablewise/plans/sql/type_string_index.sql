-- Test rows whose type was seen in training, with that type's index.
WITH t AS (SELECT DISTINCT txn_id, type FROM transfers),
b AS (SELECT *, ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket FROM t),
c AS (SELECT type, count(*) AS n FROM b WHERE bucket < 70 AND type IS NOT NULL GROUP BY type),
l AS (SELECT type, CAST(row_number() OVER (ORDER BY n DESC, type) - 1 AS DOUBLE) AS type_index FROM c)
SELECT b.txn_id, b.type, l.type_index FROM b JOIN l ON b.type = l.type WHERE b.bucket >= 70
