-- Every validation error of the landed invalid rows; an invalid row without errors gives one null row.
SELECT id AS record_id, source, entity,
       CASE WHEN len(validation_errors) = 0 THEN NULL ELSE CAST(idx - 1 AS INTEGER) END AS error_index,
       CASE WHEN len(validation_errors) = 0 THEN NULL ELSE validation_errors[idx].path END AS path,
       CASE WHEN len(validation_errors) = 0 THEN NULL ELSE validation_errors[idx].message END AS message,
       CASE WHEN len(validation_errors) = 0 THEN NULL ELSE validation_errors[idx]."type" END AS "type"
FROM (
  SELECT *, unnest(CASE WHEN len(validation_errors) = 0 THEN [1] ELSE range(1, len(validation_errors) + 1) END) AS idx
  FROM raw_records WHERE NOT is_valid
)
