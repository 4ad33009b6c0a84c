-- Cleaned flat registry with county tag and composite id.
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city, STATE AS state,
       POSTALCODE AS zip, PHONENUMBER AS tel, RESTAURANTOPENDATE AS dateStart, FACILITYTYPE AS type, X AS geoX, Y AS geoY,
       'Wake' AS county, STATE || '_' || 'Wake' || '_' || CAST(HSISID AS VARCHAR) AS id
FROM premises_flat
