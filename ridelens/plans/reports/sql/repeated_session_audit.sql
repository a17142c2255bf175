SELECT
    session_id,
    count(*) AS total_rows,
    count(DISTINCT (user_id, route, start_date, start_time, boarding_stop)) AS distinct_rows,
    count(DISTINCT user_id) AS riders,
    count(DISTINCT route) AS routes,
    CASE distinct_rows WHEN 1 THEN 'copied' WHEN total_rows THEN 'reused' ELSE 'both' END AS kind
FROM boardings
GROUP BY session_id
HAVING total_rows > 1
