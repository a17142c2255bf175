WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(raw_time, ' *([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
        THEN epoch(try_cast(trim(raw_time, ' ') AS TIME))::INT
    END AS typed_time
    FROM timetable_cells
)
SELECT
    route, trip_idx, stop_idx, stop_name,
    typed_time + if(typed_time < 43200 AND max(typed_time) OVER above >= 43200, 43200, 0) AS departure_time
FROM typed
WINDOW above AS (PARTITION BY route, stop_idx ORDER BY trip_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
