-- Per type: distinct transactions whose sender balance does not move by the amount.
WITH t AS (SELECT DISTINCT txn_id, type, amount, oldbalanceOrg, newbalanceOrig FROM transfers
           WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL)
SELECT type, count(*)::BIGINT AS transactions,
       sum(CASE WHEN abs(abs(newbalanceOrig - oldbalanceOrg) - amount) > 0.005 THEN 1 ELSE 0 END)::BIGINT AS mismatched,
       sum(CASE WHEN oldbalanceOrg = 0 AND newbalanceOrig = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_balance,
       sum(CASE WHEN abs(abs(newbalanceOrig - oldbalanceOrg) - amount) > 0.005 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS mismatch_rate
FROM t GROUP BY type
