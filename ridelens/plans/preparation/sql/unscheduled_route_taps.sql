SELECT
    route,
    count(*) AS sessions,
    count(DISTINCT user_id) AS riders,
    min(start_date) AS first_date,
    max(start_date) AS last_date
FROM ${clean_fare_taps}
WHERE route NOT IN (SELECT route FROM timetable_cells)
GROUP BY ALL
