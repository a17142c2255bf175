WITH boardings AS ${infer_boarding_stops}
SELECT * FROM ${enrich_boardings}
