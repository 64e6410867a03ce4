-- Rows and valid rows per source, entity and UTC extraction date.
SELECT source, entity, CAST(timezone('UTC', extracted_at) AS DATE) AS extracted_date,
       count(*) AS "rows", count(*) FILTER (WHERE is_valid) AS valid_rows
FROM raw_records GROUP BY ALL
