WITH t AS (SELECT DISTINCT txn_id, ts, upper(trim(type, ' ')) AS kind, nameOrig, nameDest, amount, isFraud FROM transfers)
SELECT a.txn_id, a.nameDest AS account, a.amount, a.isFraud, count(*) AS cash_outs, sum(b.amount) AS cashed_out, min(b.ts) AS first_cash_out
FROM t a JOIN t b ON a.kind = 'TRANSFER' AND b.kind = 'CASH_OUT' AND b.nameOrig = a.nameDest AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 24 HOUR
GROUP BY a.txn_id, a.nameDest, a.amount, a.isFraud
