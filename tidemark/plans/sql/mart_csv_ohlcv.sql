-- The stage_csv_ohlcv model published unchanged.
SELECT * FROM ({stage_csv_ohlcv}) s
