-- One-hot code of type (k-1 slots, last category all zeros) for test rows with a known type.
WITH t AS (SELECT DISTINCT txn_id, type FROM transfers),
b AS (SELECT *, ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket FROM t),
c AS (SELECT type, count(*) AS n FROM b WHERE bucket < 70 AND type IS NOT NULL GROUP BY type),
l AS (SELECT type, row_number() OVER (ORDER BY n DESC, type) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT b.txn_id, list_transform(range(l.k - 1), lambda i: CASE WHEN i = l.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS type_code
FROM b JOIN l ON b.type = l.type WHERE b.bucket >= 70
