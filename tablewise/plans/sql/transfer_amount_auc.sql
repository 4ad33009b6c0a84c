-- Exact AUC of amount as a fraud score; ties count half.
WITH t AS (SELECT DISTINCT txn_id, amount, isFraud FROM transfers WHERE amount IS NOT NULL),
s AS (SELECT amount, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS neg FROM t GROUP BY amount),
r AS (SELECT *, sum(pos) OVER (ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM s),
a AS (SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
             sum(neg * (cum_pos - pos / 2.0)) AS area FROM r)
SELECT positives, negatives, CASE WHEN positives > 0 AND negatives > 0 THEN area / (positives::DOUBLE * negatives) END AS auc FROM a
