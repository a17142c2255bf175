SELECT
    start_date AS date,
    if(present IS NULL, 'absent', 'incomplete') AS gap,
    (12 - coalesce(present, 0))::INT AS missing_measures,
    count(*) AS sessions,
    count(DISTINCT user_id) AS riders
FROM boardings
LEFT JOIN (SELECT date AS start_date, count(value) AS present FROM ${weather_readings} GROUP BY ALL) USING (start_date)
WHERE present IS DISTINCT FROM 12
GROUP BY ALL
