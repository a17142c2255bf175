WITH rides AS MATERIALIZED (
    SELECT
        session_id, user_id, route, start_date AS date, start_time, boarding_stop,
        date_trunc('week', start_date) AS week_start,
        date_trunc('month', start_date) AS month_start
    FROM ${append_boarding_archive}
    WHERE start_date IN (SELECT weather_date FROM daily_weather)
), counted AS (
    SELECT DISTINCT
        *,
        count(*) OVER daily AS total_sessions_daily,
        count(DISTINCT user_id) OVER daily AS unique_users_daily,
        count(*) OVER weekly AS total_sessions_weekly,
        count(DISTINCT user_id) OVER weekly AS unique_users_weekly,
        count(*) OVER monthly AS total_sessions_monthly,
        count(DISTINCT user_id) OVER monthly AS unique_users_monthly
    FROM rides
    WINDOW
        daily AS (PARTITION BY route, date),
        weekly AS (PARTITION BY route, week_start),
        monthly AS (PARTITION BY route, month_start)
), readings AS (
    SELECT DISTINCT
        date, feature, value,
        round_even(avg(value) OVER (PARTITION BY feature, week_start) * 100, 0) / 100 AS weekly_mean,
        round_even(avg(value) OVER (PARTITION BY feature, month_start) * 100, 0) / 100 AS monthly_mean
    FROM rides JOIN ${weather_readings} USING (date)
), days AS (
    SELECT
        date,
        map_from_entries(list((feature, coalesce(value, weekly_mean)))) AS reading,
        map_from_entries(list((feature, weekly_mean))) AS weekly,
        map_from_entries(list((feature, monthly_mean))) AS monthly
    FROM readings
    GROUP BY ALL
)
SELECT
    session_id, user_id, route, date, start_time, boarding_stop,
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
    sunrise_hh,
    reading['avg_visibility'] AS avg_visibility,
    day(date)::INT AS day,
    month(date)::INT AS month,
    year(date)::INT AS year,
    isoyear(date)::INT AS week_year,
    weekofyear(date)::INT AS week_of_year,
    month AS month_of_year,
    strftime(date, '%b-%Y') AS month_year,
    CASE WHEN month BETWEEN 5 AND 8 THEN 'Summer' WHEN month BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
    total_sessions_daily, unique_users_daily, total_sessions_weekly, unique_users_weekly,
    total_sessions_monthly, unique_users_monthly,
    weekly['max_temperature'] AS avg_weekly_max_temperature,
    monthly['max_temperature'] AS avg_monthly_max_temperature,
    weekly['avg_temperature'] AS avg_weekly_temperature,
    monthly['avg_temperature'] AS avg_monthly_temperature,
    weekly['min_temperature'] AS avg_weekly_min_temperature,
    monthly['min_temperature'] AS avg_monthly_min_temperature,
    weekly['max_relative_humidity'] AS avg_weekly_max_relative_humidity,
    monthly['max_relative_humidity'] AS avg_monthly_max_relative_humidity,
    weekly['avg_relative_humidity'] AS avg_weekly_relative_humidity,
    monthly['avg_relative_humidity'] AS avg_monthly_relative_humidity,
    weekly['min_relative_humidity'] AS avg_weekly_min_relative_humidity,
    monthly['min_relative_humidity'] AS avg_monthly_min_relative_humidity,
    weekly['max_wind_speed'] AS avg_weekly_max_wind_speed,
    monthly['max_wind_speed'] AS avg_monthly_max_wind_speed,
    weekly['avg_wind_speed'] AS avg_weekly_wind_speed,
    monthly['avg_wind_speed'] AS avg_monthly_wind_speed,
    weekly['precipitation'] AS avg_weekly_precipitation,
    monthly['precipitation'] AS avg_monthly_precipitation,
    weekly['rain'] AS avg_weekly_rain,
    monthly['rain'] AS avg_monthly_rain,
    weekly['snow'] AS avg_weekly_snow,
    monthly['snow'] AS avg_monthly_snow,
    weekly['avg_visibility'] AS avg_weekly_visibility,
    monthly['avg_visibility'] AS avg_monthly_visibility
FROM counted JOIN days USING (date) JOIN (SELECT date, sunrise_hh FROM ${prepare_daily_weather}) USING (date)
