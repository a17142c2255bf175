WITH earlier AS (SELECT route, start_date, count(*) AS taps FROM ${clean_fare_taps} GROUP BY ALL)
SELECT
    route,
    start_date AS date,
    count(*) AS sessions,
    count(DISTINCT user_id) AS riders,
    coalesce(taps, 0) AS sessions_before
FROM ${updated_clean_taps} LEFT JOIN earlier USING (route, start_date)
GROUP BY ALL
