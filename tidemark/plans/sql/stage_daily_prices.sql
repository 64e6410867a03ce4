-- Every valid daily equity bar, revisions included.
SELECT id AS raw_record_id,
       nullif(json_extract_string(payload, '$.symbol'), '') AS symbol,
       TRY_CAST(nullif(json_extract_string(payload, '$.trading_date'), '') AS DATE) AS trading_date,
       TRY_CAST(nullif(json_extract_string(payload, '$."1. open"'), '') AS DECIMAL(36,18)) AS open_price,
       TRY_CAST(nullif(json_extract_string(payload, '$."2. high"'), '') AS DECIMAL(36,18)) AS high_price,
       TRY_CAST(nullif(json_extract_string(payload, '$."3. low"'), '') AS DECIMAL(36,18)) AS low_price,
       TRY_CAST(nullif(json_extract_string(payload, '$."4. close"'), '') AS DECIMAL(36,18)) AS close_price,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$."5. volume"'), '\s*[+-]?\d+\s*')
            THEN TRY_CAST(json_extract_string(payload, '$."5. volume"') AS BIGINT) END AS volume,
       observed_at, source_record_id, extracted_at, loaded_at, batch_id, payload AS raw_payload
FROM raw_records WHERE source = 'alphavantage' AND entity = 'time_series_daily' AND is_valid
