-- Each candle's close beside the last price of every market of its asset in the four hours up to the close.
WITH same_asset AS (
  SELECT DISTINCT c.provider_asset_id AS coin_id, x.provider_asset_id AS base_asset
  FROM asset_mappings c JOIN asset_mappings x USING (internal_asset_id)
  WHERE c.provider_source = 'coingecko' AND x.provider_source = 'ccxt'
)
SELECT c.coin_id, c.vs_currency, c.observed_at, t.exchange_id, t.symbol, c.close,
       coalesce(t.last_price, t.close_price) AS price, t.observed_at AS priced_at,
       CAST(coalesce(t.last_price, t.close_price) AS DOUBLE) / nullif(CAST(c.close AS DOUBLE), 0) AS ratio
FROM ({stage_coin_ohlc}) c
JOIN same_asset s ON s.coin_id = c.coin_id
JOIN ({stage_tickers}) t ON t.base_asset = s.base_asset
  AND t.observed_at <= c.observed_at AND t.observed_at > c.observed_at - INTERVAL 4 HOUR
  AND replace('=' || upper(t.quote_asset) || '=', '=USDT=', '=USD=') = replace('=' || upper(c.vs_currency) || '=', '=USDT=', '=USD=')
WHERE c.days = 30 AND c."interval" = '4h' AND c.close IS NOT NULL AND coalesce(t.last_price, t.close_price) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.coin_id, c.vs_currency, c.observed_at, t.exchange_id, t.symbol
                           ORDER BY t.observed_at DESC) = 1
