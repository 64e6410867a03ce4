-- Order books with spread and mid price.
SELECT exchange_id, symbol, base_asset, quote_asset, order_book_limit, timestamp_ms, provider_datetime, nonce,
       best_bid, best_ask, CAST(best_ask - best_bid AS DECIMAL(36,18)) AS spread,
       CAST((best_bid + best_ask) * 0.5 AS DECIMAL(36,18)) AS mid_price,
       bids, asks, observed_at, raw_record_id, source_record_id, extracted_at, loaded_at, batch_id, raw_payload
FROM ({stage_order_books}) s
