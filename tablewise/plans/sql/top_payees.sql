-- Ten payees with the most distinct transactions.
WITH t AS (SELECT DISTINCT txn_id, nameDest, amount, isFraud FROM transfers),
g AS (SELECT nameDest, count(*)::BIGINT AS transactions, sum(amount) AS amount_total,
             sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END)::BIGINT AS frauds FROM t GROUP BY nameDest)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, nameDest) AS INTEGER) AS rank, nameDest, transactions, amount_total, frauds
FROM g ORDER BY transactions DESC, nameDest LIMIT 10
