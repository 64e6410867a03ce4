-- Coin list mart with an upper-case symbol.
SELECT coin_id, coin_symbol, upper(coin_symbol) AS coin_symbol_upper, coin_name, extracted_at AS last_seen_at, raw_record_id
FROM ({stage_coins}) s
