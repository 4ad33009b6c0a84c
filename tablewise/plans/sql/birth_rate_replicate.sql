-- Birth rates 61 times with the bounds renamed.
SELECT rate_year, state, county, state_fips, county_fips, combined_fips, birth_rate,
       lower_confidence_limit AS lcl, upper_confidence_limit AS ucl
FROM (SELECT *, unnest(range(61)) AS copy FROM birth_rates)
