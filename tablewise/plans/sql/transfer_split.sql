-- Keyed 70/30 split of distinct transaction ids.
WITH ids AS (SELECT DISTINCT txn_id FROM transfers),
b AS (SELECT txn_id, CAST(('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket FROM ids)
SELECT txn_id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS part FROM b
