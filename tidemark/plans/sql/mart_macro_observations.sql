-- The stage_macro_series model published unchanged.
SELECT * FROM ({stage_macro_series}) s
