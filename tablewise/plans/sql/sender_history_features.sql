WITH t AS (SELECT DISTINCT txn_id, ts, nameOrig, nameDest, amount, isFraud FROM transfers)
SELECT a.txn_id,
  count(*) FILTER (b.ts >= a.ts - INTERVAL 24 HOUR) AS sent_24h,
  coalesce(sum(b.amount) FILTER (b.ts >= a.ts - INTERVAL 24 HOUR), 0.0) AS amount_24h,
  (epoch_us(a.ts) - epoch_us(max(b.ts))) / 1e6 AS seconds_since_last,
  count(*) FILTER (b.nameDest = a.nameDest) = 0 AS new_payee,
  a.isFraud
FROM t a LEFT JOIN t b ON b.nameOrig = a.nameOrig AND b.ts < a.ts
GROUP BY a.txn_id, a.ts, a.isFraud
