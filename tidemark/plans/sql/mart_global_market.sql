-- The stage_global_market model published unchanged.
SELECT * FROM ({stage_global_market}) s
