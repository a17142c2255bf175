WITH placed AS ${infer_boarding_stops},
boardings AS (SELECT * FROM placed WHERE start_date IN (SELECT weather_date FROM daily_weather))
SELECT 'clean_taps' AS output_name, count(*) AS row_count FROM ${clean_fare_taps}
UNION ALL SELECT 'timetable', count(*) FROM timetable_cells
UNION ALL SELECT 'boarding_stops', count(*) FROM placed
UNION ALL SELECT 'enriched', count(*) FROM boardings
UNION ALL SELECT 'rider_segments', count(DISTINCT user_id) FROM boardings
UNION ALL SELECT 'hourly_load', 18
UNION ALL SELECT 'route_report', count(*) FROM ${selected_route_report}
UNION ALL SELECT 'weather_ranking', 12
UNION ALL SELECT 'forecasts', 30 * count(*) FROM ${route_daily_series} WHERE series_index = 130
