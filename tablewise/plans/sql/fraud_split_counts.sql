-- Rows and frauds per part of the keyed split.
WITH t AS (SELECT DISTINCT txn_id, isFraud FROM transfers),
b AS (SELECT *, CASE WHEN ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS part FROM t)
SELECT part, count(*)::BIGINT AS rows, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END)::BIGINT AS frauds FROM b GROUP BY part
