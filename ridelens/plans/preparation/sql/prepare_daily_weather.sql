WITH sunrises AS (
    SELECT
        weather_date AS date,
        CASE WHEN regexp_full_match(sunrise_hhmm, ' *([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
            THEN hour(try_cast(trim(sunrise_hhmm, ' ') AS TIME))::INT
        END AS sunrise_hh
    FROM daily_weather
), known AS (
    SELECT date, count(value) AS present FROM ${weather_readings} GROUP BY ALL
)
SELECT
    measures.* EXCLUDE (avg_visibility), sunrise_hh, avg_visibility,
    present = 12 AND sunrise_hh IS NOT NULL AS is_complete
FROM ${weather_measures} AS measures JOIN sunrises USING (date) JOIN known USING (date)
