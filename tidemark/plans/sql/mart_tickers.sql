-- The stage_tickers model published unchanged.
SELECT * FROM ({stage_tickers}) s
