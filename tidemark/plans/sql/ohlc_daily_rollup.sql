-- One daily candle per coin, currency and UTC day of the close time, from the 4-hour candles of a 30-day request.
SELECT coin_id, vs_currency, 30 AS days, 'daily' AS "interval", epoch_ms(day) AS timestamp_ms,
       arg_min(struct_pack(v := open), place).v AS open, max(high) AS high, min(low) AS low, (last).close AS close,
       day AS observed_at, (last).raw_record_id AS raw_record_id, (last).source_record_id AS source_record_id,
       (last).extracted_at AS extracted_at, (last).loaded_at AS loaded_at, (last).batch_id AS batch_id,
       (last).raw_payload AS raw_payload
FROM (
  SELECT coin_id, vs_currency, open, high, low, place, timezone('UTC', date_trunc('day', timezone('UTC', observed_at))) AS day,
         arg_max(candle, place) OVER (PARTITION BY coin_id, vs_currency, date_trunc('day', timezone('UTC', observed_at))) AS last
  FROM (SELECT *, row(observed_at, extracted_at, loaded_at, raw_record_id) AS place, candle
        FROM ({stage_coin_ohlc}) candle WHERE days = 30 AND "interval" = '4h')
)
GROUP BY coin_id, vs_currency, day, last
