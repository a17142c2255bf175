SELECT route, date, count(*) AS sessions, count(DISTINCT user_id) AS riders, max_temperature, precipitation
FROM (SELECT DISTINCT * FROM boardings) JOIN ${weather_measures} ON start_date = date
GROUP BY ALL
