WITH g AS (SELECT combined_fips, arg_max(state, rate_year) AS state, arg_max(county, rate_year) AS county, count(*) AS years,
  min(rate_year) AS first_year, max(rate_year) AS last_year, arg_max(birth_rate, rate_year) - arg_min(birth_rate, rate_year) AS change,
  CASE WHEN count(*) > 1 THEN regr_slope(birth_rate, rate_year) END AS slope FROM birth_rates GROUP BY combined_fips)
SELECT g.*, CASE WHEN a.lower_confidence_limit + a.upper_confidence_limit + b.lower_confidence_limit + b.upper_confidence_limit IS NOT NULL
  THEN greatest(b.lower_confidence_limit, b.upper_confidence_limit) < least(a.lower_confidence_limit, a.upper_confidence_limit) END AS clear_fall
FROM g JOIN birth_rates a ON a.combined_fips = g.combined_fips AND a.rate_year = first_year
JOIN birth_rates b ON b.combined_fips = g.combined_fips AND b.rate_year = last_year
