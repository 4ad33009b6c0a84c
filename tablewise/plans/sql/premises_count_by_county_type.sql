-- Harmonised rows per county and facility type.
WITH h AS (
  SELECT 'Wake' AS county, FACILITYTYPE AS type FROM premises_flat
  UNION ALL
  SELECT 'Durham', string_split(fields.type_description, ' - ')[2] FROM premises_nested)
SELECT county, type, count(*)::BIGINT AS rows FROM h GROUP BY county, type
