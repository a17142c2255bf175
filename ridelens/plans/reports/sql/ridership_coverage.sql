SELECT
    count(*) AS total_rows,
    count(DISTINCT (session_id, user_id, route, start_date, start_time, boarding_stop)) AS distinct_rows,
    count(DISTINCT route) AS routes,
    count(DISTINCT user_id) AS riders,
    count(DISTINCT session_id) AS unique_sessions,
    strftime(min(start_date), '%d-%b-%Y') AS first_date,
    strftime(max(start_date), '%d-%b-%Y') AS last_date,
    ((max(start_date) - min(start_date)) // 365)::INT AS span_years,
    ((max(start_date) - min(start_date)) % 365 // 30)::INT AS span_months,
    ((max(start_date) - min(start_date)) % 365 % 30)::INT AS span_days
FROM boardings
