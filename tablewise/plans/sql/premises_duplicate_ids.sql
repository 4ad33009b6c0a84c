-- Composite ids carried by two or more harmonised rows.
WITH h AS (
  SELECT NAME AS name, STATE || '_Wake_' || CAST(HSISID AS VARCHAR) AS id FROM premises_flat
  UNION ALL
  SELECT fields.premise_name, fields.premise_state || '_Durham_' || fields.id FROM premises_nested)
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT name)::BIGINT AS distinct_names FROM h
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
