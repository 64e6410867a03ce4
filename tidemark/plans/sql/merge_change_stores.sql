-- The current state of every record over all device stores; the latest update wins, and deletions count.
WITH copies AS (
  SELECT trim(regexp_replace(lower(project_id), '[^a-z0-9]+', '_', 'g'), '_') AS source, entity, id, db_file, deleted_at,
         TRY_CAST(replace(replace(updated_at, 'Z', '+00:00'), ' ', 'T') AS TIMESTAMPTZ) AS updated,
         json_object('record', json_object('id', id, 'project_id', project_id, 'local_id', local_id, 'source', source,
           'captured_at', captured_at, 'metadata', CAST(CASE WHEN coalesce(metadata_json, '') = '' THEN '{}' ELSE metadata_json END AS JSON),
           'created_at', created_at, 'updated_at', updated_at, 'deleted_at', deleted_at), 'payload', CAST(payload_json AS JSON)) AS payload
  FROM change_records
  WHERE json_valid(payload_json) AND (coalesce(metadata_json, '') = '' OR
        CASE WHEN json_valid(metadata_json) THEN json_type(metadata_json) = 'OBJECT' ELSE false END)
), ranked AS (
  SELECT *, count(*) OVER r AS stores, rank() OVER (r ORDER BY updated DESC NULLS LAST) AS age,
         row_number() OVER (r ORDER BY updated DESC NULLS LAST, coalesce(deleted_at, '') <> '' DESC, db_file DESC) AS place
  FROM copies WINDOW r AS (PARTITION BY source, entity, id)
)
SELECT source, entity, id, first(db_file) FILTER (place = 1) AS db_file, first(updated) FILTER (place = 1) AS updated_at,
       first(payload) FILTER (place = 1) AS payload, first(stores) AS stores, count(*) FILTER (age > 1) AS stale
FROM ranked GROUP BY ALL HAVING first(coalesce(deleted_at, '') = '') FILTER (place = 1)
