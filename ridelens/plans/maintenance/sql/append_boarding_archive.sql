SELECT session_id, user_id, route, start_date, start_time, boarding_stop, 'archive' AS origin FROM boardings
UNION ALL
SELECT *, 'new' FROM ${infer_boarding_stops}
