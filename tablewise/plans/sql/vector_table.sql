-- Long form of dense or sparse vectors: one row per position.
WITH v AS (
  SELECT vec_id,
         CASE WHEN dense IS NOT NULL THEN CAST(dense AS DOUBLE[])
              WHEN sparse IS NOT NULL THEN list_transform(range(sparse.size),
                     lambda p: coalesce(CAST(sparse."values"[list_position(sparse.indices, p)] AS DOUBLE), 0.0))
         END AS vals
  FROM feature_vectors)
SELECT vec_id, CAST(generate_subscripts(vals, 1) - 1 AS INTEGER) AS position, unnest(vals) AS value
FROM v WHERE vals IS NOT NULL
