-- CSV daily candles, newest import per asset slug and timestamp text.
SELECT asset_slug, source_asset_id, time_open, time_close, time_high, time_low, observed_at,
       open, high, low, close, volume, market_cap, circulating_supply,
       raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, raw_payload
FROM (
  SELECT nullif(json_extract_string(payload, '$._meta.identity.asset_slug'), '') AS asset_slug,
         nullif(json_extract_string(payload, '$.timestamp'), '') AS ts_text,
         nullif(json_extract_string(payload, '$.name'), '') AS source_asset_id,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timeOpen'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.timeOpen') AS TIMESTAMPTZ) END AS time_open,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timeClose'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.timeClose') AS TIMESTAMPTZ) END AS time_close,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timeHigh'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.timeHigh') AS TIMESTAMPTZ) END AS time_high,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timeLow'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.timeLow') AS TIMESTAMPTZ) END AS time_low,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) END AS observed_at,
         TRY_CAST(nullif(json_extract_string(payload, '$.open'), '') AS DECIMAL(36,18)) AS open,
         TRY_CAST(nullif(json_extract_string(payload, '$.high'), '') AS DECIMAL(36,18)) AS high,
         TRY_CAST(nullif(json_extract_string(payload, '$.low'), '') AS DECIMAL(36,18)) AS low,
         TRY_CAST(nullif(json_extract_string(payload, '$.close'), '') AS DECIMAL(36,18)) AS close,
         TRY_CAST(nullif(json_extract_string(payload, '$.volume'), '') AS DECIMAL(38,8)) AS volume,
         TRY_CAST(nullif(json_extract_string(payload, '$.marketCap'), '') AS DECIMAL(38,8)) AS market_cap,
         TRY_CAST(nullif(json_extract_string(payload, '$.circulatingSupply'), '') AS DECIMAL(38,8)) AS circulating_supply,
         id AS raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
  FROM raw_records WHERE source = 'csv_import' AND entity = 'ohlcv' AND is_valid
)
QUALIFY row_number() OVER (PARTITION BY asset_slug, ts_text ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1
