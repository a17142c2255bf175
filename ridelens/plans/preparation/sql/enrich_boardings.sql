WITH rides AS (
    SELECT * FROM boardings WHERE start_date IN (SELECT weather_date FROM daily_weather)
), route_days AS (
    WITH boardings AS (SELECT * FROM rides)
    SELECT *
    FROM ${route_period_usage}
    JOIN ${daily_route_popularity} USING (route, date)
    JOIN ${route_popularity_tiers} USING (route)
), means AS (
    SELECT grain, period, map_from_entries(list((feature, mean_value))) AS mean
    FROM ${period_weather_means}
    GROUP BY ALL
)
SELECT
    session_id, user_id, route, date, start_time, boarding_stop,
    max_temperature, avg_temperature, min_temperature, max_relative_humidity, avg_relative_humidity,
    min_relative_humidity, max_wind_speed, avg_wind_speed, precipitation, rain, snow, sunrise_hh, avg_visibility,
    day, month, year, week_of_year, month AS month_of_year, strftime(date, '%b-%Y') AS month_year, season,
    total_sessions_daily, unique_users_daily, total_sessions_weekly, unique_users_weekly,
    total_sessions_monthly, unique_users_monthly,
    weekly.mean['max_temperature'] AS avg_weekly_max_temperature,
    monthly.mean['max_temperature'] AS avg_monthly_max_temperature,
    weekly.mean['avg_temperature'] AS avg_weekly_temperature,
    monthly.mean['avg_temperature'] AS avg_monthly_temperature,
    weekly.mean['min_temperature'] AS avg_weekly_min_temperature,
    monthly.mean['min_temperature'] AS avg_monthly_min_temperature,
    weekly.mean['max_relative_humidity'] AS avg_weekly_max_relative_humidity,
    monthly.mean['max_relative_humidity'] AS avg_monthly_max_relative_humidity,
    weekly.mean['avg_relative_humidity'] AS avg_weekly_relative_humidity,
    monthly.mean['avg_relative_humidity'] AS avg_monthly_relative_humidity,
    weekly.mean['min_relative_humidity'] AS avg_weekly_min_relative_humidity,
    monthly.mean['min_relative_humidity'] AS avg_monthly_min_relative_humidity,
    weekly.mean['max_wind_speed'] AS avg_weekly_max_wind_speed,
    monthly.mean['max_wind_speed'] AS avg_monthly_max_wind_speed,
    weekly.mean['avg_wind_speed'] AS avg_weekly_wind_speed,
    monthly.mean['avg_wind_speed'] AS avg_monthly_wind_speed,
    weekly.mean['precipitation'] AS avg_weekly_precipitation,
    monthly.mean['precipitation'] AS avg_monthly_precipitation,
    weekly.mean['rain'] AS avg_weekly_rain,
    monthly.mean['rain'] AS avg_monthly_rain,
    weekly.mean['snow'] AS avg_weekly_snow,
    monthly.mean['snow'] AS avg_monthly_snow,
    weekly.mean['avg_visibility'] AS avg_weekly_visibility,
    monthly.mean['avg_visibility'] AS avg_monthly_visibility,
    daily_popularity, overall_popularity
FROM (SELECT DISTINCT * RENAME (start_date AS date) FROM rides)
JOIN route_days USING (route, date)
JOIN ${impute_daily_weather} USING (date, week_of_year)
JOIN (SELECT date, sunrise_hh FROM ${prepare_daily_weather}) USING (date)
JOIN means AS weekly ON weekly.grain = 'week' AND weekly.period = week_of_year
JOIN means AS monthly ON monthly.grain = 'month' AND monthly.period = month
