WITH n AS (SELECT recordid, record_timestamp, fields, lag(fields) OVER w AS before, row_number() OVER w AS place
  FROM premises_nested WHERE fields.id IS NOT NULL WINDOW w AS (PARTITION BY fields.id ORDER BY record_timestamp, recordid)),
f AS (SELECT unnest(['premise_name', 'premise_address1', 'premise_address2', 'premise_city', 'premise_state', 'premise_zip',
  'premise_phone', 'opening_date', 'closing_date', 'type_description', 'status']) AS field),
v AS (SELECT recordid, fields.id AS datasetId, record_timestamp AS changed_at, field,
  json_extract_string(to_json(before), field) AS old_value, json_extract_string(to_json(fields), field) AS new_value FROM n, f WHERE place > 1)
SELECT * FROM v WHERE old_value IS DISTINCT FROM new_value
