-- Harmonised registry as it reads back from CSV: empty text becomes null.
WITH h AS (
SELECT CAST(HSISID AS VARCHAR) AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, CAST(POSTALCODE AS VARCHAR) AS zip, PHONENUMBER AS tel, CAST(RESTAURANTOPENDATE AS DATE) AS dateStart,
       NULL::DATE AS dateEnd, FACILITYTYPE AS type, X AS geoX, Y AS geoY, 'Wake' AS county,
       STATE || '_Wake_' || CAST(HSISID AS VARCHAR) AS id
FROM premises_flat
UNION ALL
SELECT fields.id, fields.premise_name, fields.premise_address1, fields.premise_address2, fields.premise_city,
       fields.premise_state, fields.premise_zip, fields.premise_phone,
       CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE),
       string_split(fields.type_description, ' - ')[2], fields.geolocation[1], fields.geolocation[2], 'Durham',
       fields.premise_state || '_Durham_' || fields.id
FROM premises_nested)
SELECT NULLIF(datasetId, '') AS datasetId, NULLIF(name, '') AS name, NULLIF(address1, '') AS address1,
       NULLIF(address2, '') AS address2, NULLIF(city, '') AS city, NULLIF(state, '') AS state, NULLIF(zip, '') AS zip,
       NULLIF(tel, '') AS tel, dateStart, dateEnd, NULLIF(type, '') AS type, geoX, geoY, county, NULLIF(id, '') AS id
FROM h
