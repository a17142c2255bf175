-- Every raw tap, with its date and time parsed (null if unreadable) and whether any value is missing.
SELECT
    object_id, session_id, user_id, route,
    CASE WHEN regexp_full_match(date_text, '(?s)\d{4}(-\d\d-\d\d|/\d\d/\d\d)( .*)?') AND date_text NOT LIKE '0000%'
        THEN try_cast(replace(left(date_text, 10), '/', '-') AS DATE)
    END AS start_date,
    CASE WHEN regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN epoch(try_cast(time_text AS TIME))::INT
    END AS start_time,
    complete
FROM (
    SELECT
        object_id, session_id, user_id, route,
        trim(start_date, ' ') AS date_text,
        trim(start_time, ' ') AS time_text,
        coalesce(
            session_id IS NOT NULL AND user_id IS NOT NULL AND route <> '' AND start_date <> '' AND start_time <> '',
            false
        ) AS complete
    FROM fare_taps
)
