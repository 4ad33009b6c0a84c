-- Rows of the 61-fold table and of its source.
SELECT (count(*) * 61)::BIGINT AS records, count(*)::BIGINT AS source_rows FROM birth_rates
