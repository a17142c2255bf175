SELECT
    start_date AS date,
    (isodow(start_date) - 1)::INT AS day_of_week,
    month(start_date)::INT AS month_of_year,
    count(DISTINCT route) AS routes,
    count(*) AS sessions,
    avg(route_sessions) AS mean_route_sessions
FROM (SELECT *, count(*) OVER (PARTITION BY route, start_date) AS route_sessions FROM boardings)
WHERE regexp_matches(route, '41S Tarnwick') AND start_date IN (SELECT weather_date FROM daily_weather)
GROUP BY start_date
