WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY route ORDER BY start_date, start_time, session_id, user_id, boarding_stop) AS n,
        count(*) OVER (PARTITION BY route) AS total
    FROM boardings
), sides AS (
    SELECT *, unnest(['first', 'last']) AS side, unnest([n, total + 1 - n])::INT AS place FROM numbered
)
SELECT side, place, session_id, user_id, route, start_date, start_time, boarding_stop FROM sides WHERE place <= 11
