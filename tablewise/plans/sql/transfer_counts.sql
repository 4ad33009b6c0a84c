-- Deliveries, distinct transactions, distinct type texts, rows with no type.
SELECT count(*)::BIGINT AS rows, count(DISTINCT txn_id)::BIGINT AS transactions,
       count(DISTINCT type)::BIGINT AS distinct_types, sum(CASE WHEN type IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_types
FROM transfers
