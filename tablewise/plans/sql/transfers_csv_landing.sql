-- Transfers as they read back from CSV: empty text becomes null.
SELECT txn_id, step, ts, NULLIF(type, '') AS type, amount, NULLIF(nameOrig, '') AS nameOrig, oldbalanceOrg, newbalanceOrig,
       NULLIF(nameDest, '') AS nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, loaded_at
FROM transfers
