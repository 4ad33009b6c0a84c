-- Model input for usable test rows: three amounts then the one-hot type code.
WITH t AS (SELECT DISTINCT txn_id, type, amount, oldbalanceOrg, newbalanceOrig, isFraud FROM transfers),
b AS (SELECT *, ('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS bucket FROM t),
c AS (SELECT type, count(*) AS n FROM b WHERE bucket < 70 AND type IS NOT NULL GROUP BY type),
l AS (SELECT type, row_number() OVER (ORDER BY n DESC, type) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT b.txn_id,
       list_concat([b.amount, b.oldbalanceOrg, b.newbalanceOrig],
                   list_transform(range(l.k - 1), lambda i: CASE WHEN i = l.idx THEN 1.0 ELSE 0.0 END::DOUBLE)) AS features,
       CAST(b.isFraud AS DOUBLE) AS label
FROM b JOIN l ON b.type = l.type
WHERE b.bucket >= 70 AND b.amount IS NOT NULL AND b.oldbalanceOrg IS NOT NULL AND b.newbalanceOrig IS NOT NULL
