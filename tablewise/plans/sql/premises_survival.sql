WITH latest AS (SELECT arg_max(fields, (record_timestamp, recordid)) AS f, max(record_timestamp)::DATE AS seen
  FROM premises_nested WHERE fields.id IS NOT NULL GROUP BY fields.id),
p AS (SELECT string_split(f.type_description, ' - ')[2] AS type, try_strptime(f.opening_date, '%Y-%m-%d')::DATE AS opened,
  try_strptime(f.closing_date, '%Y-%m-%d')::DATE AS ended, seen FROM latest),
lives AS (SELECT type, coalesce(ended, seen) - opened AS days, ended IS NOT NULL AS closed FROM p),
ends AS (SELECT type, days, count(*) AS closed FROM lives WHERE closed AND days >= 0 GROUP BY ALL),
risk AS (SELECT e.type, e.days, count(*) AS at_risk, any_value(e.closed) AS closed
  FROM ends e JOIN lives l ON l.type IS NOT DISTINCT FROM e.type AND l.days >= e.days GROUP BY e.type, e.days)
SELECT type, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY type ORDER BY days) AS surviving FROM risk
