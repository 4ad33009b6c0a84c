-- Exact ROC of amount as a fraud score, one point per distinct amount plus the start point.
WITH t AS (SELECT DISTINCT txn_id, amount, isFraud FROM transfers WHERE amount IS NOT NULL),
s AS (SELECT amount, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS neg FROM t GROUP BY amount),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM s),
r AS (SELECT amount, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM s
      WINDOW w AS (ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.amount AS threshold, CASE WHEN tot.n > 0 THEN r.cn / tot.n END AS fpr, CASE WHEN tot.p > 0 THEN r.cp / tot.p END AS tpr FROM r, tot
UNION ALL
SELECT NULL::DOUBLE, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot
