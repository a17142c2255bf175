WITH readings AS (
    SELECT date, feature, value AS measured, coalesce(value, mean_value) AS value
    FROM (SELECT *, 'week' AS grain, weekofyear(date) AS period FROM ${weather_readings})
    JOIN ${period_weather_means} USING (grain, period, feature)
    WHERE date IN (SELECT start_date FROM boardings)
), days AS (
    SELECT
        date,
        map_from_entries(list((feature, value))) AS reading,
        (count(value) - count(measured))::INT AS filled,
        (12 - count(value))::INT AS still_missing
    FROM readings
    GROUP BY ALL
)
SELECT
    date,
    weekofyear(date)::INT AS week_of_year,
    reading['max_temperature'] AS max_temperature,
    reading['avg_temperature'] AS avg_temperature,
    reading['min_temperature'] AS min_temperature,
    reading['max_relative_humidity'] AS max_relative_humidity,
    reading['avg_relative_humidity'] AS avg_relative_humidity,
    reading['min_relative_humidity'] AS min_relative_humidity,
    reading['max_wind_speed'] AS max_wind_speed,
    reading['avg_wind_speed'] AS avg_wind_speed,
    reading['precipitation'] AS precipitation,
    reading['rain'] AS rain,
    reading['snow'] AS snow,
    reading['avg_visibility'] AS avg_visibility,
    filled,
    still_missing
FROM days
