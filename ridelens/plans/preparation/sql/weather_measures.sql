-- The 12 measures of each date, with NaN and infinite values as null.
WITH measures AS (
    SELECT
        weather_date AS date, max_temperature, avg_temperature, min_temperature, max_relative_humidity,
        avg_relative_humidity, min_relative_humidity, max_wind_speed, avg_wind_speed, precipitation, rain, snow,
        avg_visibility
    FROM daily_weather
)
SELECT date, CASE WHEN isfinite(COLUMNS(* EXCLUDE (date))) THEN COLUMNS(* EXCLUDE (date)) END FROM measures
