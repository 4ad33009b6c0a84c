-- Modelling role of each transfers column from its type.
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name AS "column",
       CASE WHEN column_name = 'isFraud' THEN 'label'
            WHEN column_name = 'txn_id' THEN 'key'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            WHEN column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR column_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE 'unused' END AS role
FROM (DESCRIBE transfers)
