WITH parsed AS ${parsed_taps}, cleaned AS ${clean_fare_taps}, placed AS ${infer_boarding_stops},
stages (stage, outcome, remaining) AS (
    SELECT 0, 'exported', count(*) FROM parsed
    UNION ALL SELECT 1, 'incomplete', count(*) FROM parsed WHERE complete
    UNION ALL SELECT 2, 'unreadable', count(start_date) FROM parsed WHERE complete AND start_time IS NOT NULL
    UNION ALL SELECT 3, 'out_of_hours', count(start_date) FROM parsed
        WHERE complete AND start_time BETWEEN 6 * 3600 AND 23 * 3600
    UNION ALL SELECT 4, 'sunday', count(*) FROM ${valid_taps}
    UNION ALL SELECT 5, 'repeat', count(*) FROM cleaned
    UNION ALL SELECT 6, 'no_sheet', count(*) FROM cleaned WHERE route IN (SELECT route FROM timetable_cells)
    UNION ALL SELECT 7, 'no_departure', count(*) FROM placed
    UNION ALL SELECT 8, 'no_weather', count(*) FROM placed JOIN daily_weather ON start_date = weather_date
    UNION ALL SELECT 9, 'kept', count(*) FROM placed JOIN daily_weather ON start_date = weather_date
)
SELECT stage, outcome, if(stage = 9, remaining, lag(remaining) OVER (ORDER BY stage) - remaining) AS taps, remaining
FROM stages
QUALIFY stage > 0
