-- Birth rates 61 times, bounds renamed, midpoint and copies added.
SELECT rate_year, state, county, state_fips, county_fips, combined_fips, birth_rate,
       lower_confidence_limit AS lcl, upper_confidence_limit AS ucl,
       (lower_confidence_limit + upper_confidence_limit) / 2.0 AS avg,
       lower_confidence_limit AS lcl2, upper_confidence_limit AS ucl2
FROM (SELECT *, unnest(range(61)) AS copy FROM birth_rates)
