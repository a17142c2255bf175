SELECT
    grain,
    if(grain = 'week', weekofyear(date), month(date))::INT AS period,
    feature,
    count(value) AS present,
    round_even(avg(value) * 100, 0) / 100 AS mean_value
FROM (SELECT start_date AS date, unnest(['week', 'month']) AS grain FROM boardings)
JOIN ${weather_readings} USING (date)
GROUP BY ALL
