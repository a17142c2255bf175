SELECT session_id, user_id, route, date, start_time, boarding_stop, weather.* EXCLUDE (date, is_complete)
FROM boardings JOIN ${prepare_daily_weather} AS weather ON start_date = date
