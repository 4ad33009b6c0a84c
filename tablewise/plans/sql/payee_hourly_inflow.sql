WITH t AS (SELECT DISTINCT txn_id, ts, nameDest, amount FROM transfers),
h AS (SELECT nameDest, date_trunc('hour', ts) AS hour, count(*) AS transactions, sum(amount) AS amount_total FROM t GROUP BY ALL)
SELECT nameDest, hour, transactions, amount_total,
  (SELECT sum(b.amount_total) FROM h b WHERE b.nameDest = a.nameDest AND b.hour BETWEEN a.hour - INTERVAL 23 HOUR AND a.hour) AS amount_24h
FROM h a
