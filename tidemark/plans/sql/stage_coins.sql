-- Newest valid capture of each coin id.
SELECT coin_id, coin_symbol, coin_name, raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, raw_payload
FROM (
  SELECT nullif(json_extract_string(payload, '$.id'), '') AS coin_id,
         nullif(json_extract_string(payload, '$.symbol'), '') AS coin_symbol,
         nullif(json_extract_string(payload, '$.name'), '') AS coin_name,
         id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'coingecko' AND entity = 'coins_list' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
