-- One row per date and measure.
SELECT * FROM ${weather_measures} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (date))))
