WITH steps AS (
    SELECT
        user_id, route AS from_route,
        lead(route) OVER rider_day AS to_route,
        lead(start_time) OVER rider_day - start_time AS gap
    FROM (SELECT DISTINCT user_id, route, start_date, start_time FROM boardings)
    WINDOW rider_day AS (PARTITION BY user_id, start_date ORDER BY start_time, route)
)
SELECT from_route, to_route, count(*) AS transfers, count(DISTINCT user_id) AS riders, avg(gap) / 60 AS mean_minutes
FROM steps
WHERE from_route <> to_route AND gap BETWEEN 1 AND 90 * 60
GROUP BY ALL
