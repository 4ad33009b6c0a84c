WITH t AS (SELECT DISTINCT txn_id, ts, nameOrig, nameDest, amount, isFraud FROM transfers),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY nameOrig ORDER BY ts, txn_id) AS gap FROM t),
s AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (PARTITION BY nameOrig ORDER BY ts, txn_id) AS session FROM g)
SELECT nameOrig, min(ts) AS started, max(ts) AS ended, count(*) AS transactions, count(DISTINCT nameDest) AS payees,
  sum(amount) AS amount_total, count(*) FILTER (isFraud = 1) AS frauds
FROM s GROUP BY nameOrig, session
