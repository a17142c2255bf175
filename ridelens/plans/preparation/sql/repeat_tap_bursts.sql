WITH gaps AS (
    SELECT *, start_time - lag(start_time) OVER rider_day AS gap
    FROM ${valid_taps}
    WINDOW rider_day AS (PARTITION BY user_id, route, start_date ORDER BY start_time, session_id, object_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap >= 300) OVER rider_day AS burst
    FROM gaps
    WINDOW rider_day AS (PARTITION BY user_id, route, start_date ORDER BY start_time, session_id, object_id)
)
SELECT
    user_id, route, start_date,
    min(start_time) AS first_time,
    max(start_time) AS last_time,
    max(start_time) - min(start_time) AS span_seconds,
    count(*) AS taps,
    last(session_id ORDER BY start_time, session_id) AS kept_session_id
FROM numbered
GROUP BY user_id, route, start_date, burst
HAVING count(*) > 1
