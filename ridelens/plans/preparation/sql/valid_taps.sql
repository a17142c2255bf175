SELECT object_id, session_id, user_id, route, start_date, start_time
FROM ${parsed_taps}
WHERE complete AND isodow(start_date) <> 7 AND start_time BETWEEN 6 * 3600 AND 23 * 3600
