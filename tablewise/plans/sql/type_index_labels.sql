-- Category index of type fitted on training rows: frequency descending, ties by text.
WITH t AS (SELECT DISTINCT txn_id, type FROM transfers),
b AS (SELECT *, ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket FROM t),
c AS (SELECT type, count(*)::BIGINT AS n FROM b WHERE bucket < 70 AND type IS NOT NULL GROUP BY type)
SELECT type, CAST(row_number() OVER (ORDER BY n DESC, type) - 1 AS DOUBLE) AS type_index, n AS training_rows FROM c
