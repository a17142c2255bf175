-- The boardings with their calendar features.
SELECT
    session_id, user_id, route, boarding_stop,
    start_date AS date,
    start_time // 3600 AS hour,
    day(start_date)::INT AS day,
    month(start_date)::INT AS month,
    year(start_date)::INT AS year,
    weekofyear(start_date)::INT AS week_of_year,
    CASE WHEN month BETWEEN 5 AND 8 THEN 'Summer' WHEN month BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season
FROM boardings
