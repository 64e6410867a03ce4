-- The stage_market_chart model published unchanged.
SELECT * FROM ({stage_market_chart}) s
