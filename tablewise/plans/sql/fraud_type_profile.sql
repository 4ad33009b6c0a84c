-- Training rows per exact type text (null is a group).
WITH t AS (SELECT DISTINCT txn_id, type FROM transfers),
b AS (SELECT *, ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket FROM t)
SELECT type, count(*)::BIGINT AS rows FROM b WHERE bucket < 70 GROUP BY type
