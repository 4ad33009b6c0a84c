WITH t AS (SELECT DISTINCT txn_id, ts, nameOrig, nameDest, newbalanceOrig, newbalanceDest FROM transfers),
told AS (SELECT nameOrig AS account, newbalanceOrig AS balance, ts, txn_id, 0 AS side FROM t
  UNION ALL SELECT nameDest, newbalanceDest, ts, txn_id, 1 FROM t),
days AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM t),
closing AS (SELECT account, ts::DATE AS day, arg_max(balance, (ts, txn_id, side)) AS balance
  FROM told WHERE balance IS NOT NULL GROUP BY ALL),
lasting AS (SELECT *, lead(day) OVER (PARTITION BY account ORDER BY day) AS until FROM closing)
SELECT d.day, count(l.balance) AS accounts, count(*) FILTER (l.balance = 0) AS empty_accounts, sum(l.balance) AS balance_total
FROM days d LEFT JOIN lasting l ON l.day <= d.day AND (l.until IS NULL OR l.until > d.day)
GROUP BY d.day
