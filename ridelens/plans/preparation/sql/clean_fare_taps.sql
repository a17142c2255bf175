SELECT session_id, user_id, route, start_date, start_time
FROM ${valid_taps}
WINDOW rider_day AS (PARTITION BY user_id, route, start_date ORDER BY start_time, session_id)
QUALIFY coalesce(lead(start_time) OVER rider_day - start_time >= 300, true)
