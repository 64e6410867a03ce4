-- The stage_coin_markets model published unchanged.
SELECT * FROM ({stage_coin_markets}) s
