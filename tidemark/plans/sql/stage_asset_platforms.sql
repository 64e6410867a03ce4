-- Newest valid capture of each asset platform id.
SELECT asset_platform_id, asset_platform_name, raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, raw_payload
FROM (
  SELECT nullif(json_extract_string(payload, '$.id'), '') AS asset_platform_id,
         nullif(json_extract_string(payload, '$.name'), '') AS asset_platform_name,
         id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'coingecko' AND entity = 'asset_platforms_list' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY asset_platform_id ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
