WITH t AS (SELECT DISTINCT txn_id, amount, isFraud FROM transfers WHERE amount > 0),
u AS (SELECT *, amount / ((('0x' || substr(md5('7:' || txn_id), 9, 8))::BIGINT + 1) / 4294967296.0::DOUBLE) AS priority FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY priority DESC, txn_id) AS place FROM u),
w AS (SELECT txn_id, amount, isFraud, greatest(amount, coalesce((SELECT priority FROM r WHERE place = 501), 0)) AS weight FROM r WHERE place <= 500)
SELECT *, coalesce(sum(weight) FILTER (isFraud = 1) OVER (), 0) AS loss_estimate FROM w
