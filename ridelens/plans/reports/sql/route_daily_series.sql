SELECT
    route, date,
    row_number() OVER (PARTITION BY route ORDER BY date)::INT AS series_index,
    (isodow(date) - 1)::INT AS day_of_week,
    month(date)::INT AS month_of_year,
    sessions,
    measures.* EXCLUDE (date)
FROM (SELECT route, start_date AS date, count(*) AS sessions FROM boardings GROUP BY ALL)
JOIN ${weather_measures} AS measures USING (date)
