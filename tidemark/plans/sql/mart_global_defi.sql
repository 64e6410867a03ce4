-- The stage_global_defi model published unchanged.
SELECT * FROM ({stage_global_defi}) s
