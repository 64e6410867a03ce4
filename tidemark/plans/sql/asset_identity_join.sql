-- Daily OHLCV rows with curated identity; unmapped coins kept.
SELECT o.coin_id, o.vs_currency, o.observed_at, o.close, o.volume,
       m.internal_asset_id, a.asset_name, a.asset_symbol, a.asset_type
FROM ({ohlcv_daily}) o
LEFT JOIN asset_mappings m ON m.provider_source = 'coingecko' AND m.provider_asset_id = o.coin_id
LEFT JOIN curated_assets a ON a.internal_asset_id = m.internal_asset_id
