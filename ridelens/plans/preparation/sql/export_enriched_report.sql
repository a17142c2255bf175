SELECT
    date, day, month, year, week_of_year, month_year, season, route, boarding_stop, start_time, user_id, session_id,
    COLUMNS('^(total_sessions|unique_users)_'), overall_popularity,
    max_temperature, avg_temperature, min_temperature, max_relative_humidity, avg_relative_humidity,
    min_relative_humidity, max_wind_speed, avg_wind_speed, precipitation, rain, snow, sunrise_hh, avg_visibility,
    COLUMNS('^avg_(weekly|monthly)_')
FROM ${enrich_boardings}
