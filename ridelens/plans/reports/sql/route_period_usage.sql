SELECT DISTINCT
    route, date, day, month, year, week_of_year, season,
    count(*) OVER daily AS total_sessions_daily,
    count(DISTINCT user_id) OVER daily AS unique_users_daily,
    count(*) OVER weekly AS total_sessions_weekly,
    count(DISTINCT user_id) OVER weekly AS unique_users_weekly,
    count(*) OVER monthly AS total_sessions_monthly,
    count(DISTINCT user_id) OVER monthly AS unique_users_monthly
FROM ${rides}
WINDOW
    daily AS (PARTITION BY route, date),
    weekly AS (PARTITION BY route, week_of_year),
    monthly AS (PARTITION BY route, month)
