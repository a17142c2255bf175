WITH merged AS ${upsert_tap_updates}
SELECT * FROM (WITH fare_taps AS (SELECT * FROM merged) SELECT * FROM ${clean_fare_taps})
