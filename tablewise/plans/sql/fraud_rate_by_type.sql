-- Fraud rate per exact type text over distinct transactions.
WITH t AS (SELECT DISTINCT txn_id, type, isFraud FROM transfers)
SELECT type, count(*)::BIGINT AS transactions, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END)::BIGINT AS frauds,
       sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY type
