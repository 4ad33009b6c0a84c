SELECT type, CAST(ts AS DATE) AS day, nameDest[1] AS payee_kind,
  grouping(type) = 1 AS all_types, grouping(CAST(ts AS DATE)) = 1 AS all_days, grouping(nameDest[1]) = 1 AS all_kinds,
  count(*) AS transactions, count(*) FILTER (isFraud = 1) AS frauds, coalesce(sum(amount) FILTER (isFraud = 1), 0.0) AS fraud_amount
FROM (SELECT DISTINCT txn_id, type, ts, nameDest, amount, isFraud FROM transfers)
GROUP BY CUBE (type, CAST(ts AS DATE), nameDest[1])
