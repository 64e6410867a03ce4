-- The stage_daily_prices model published unchanged.
SELECT * FROM ({stage_daily_prices}) s
