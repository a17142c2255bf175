WITH daily AS (SELECT route, trip_idx, start_date, count(*) AS taps FROM ${matched_taps} GROUP BY ALL)
SELECT
    route, trip_idx,
    coalesce(sum(taps), 0)::BIGINT AS sessions,
    count(taps) AS service_days,
    avg(taps) AS mean_load,
    coalesce(max(taps), 0) AS peak_load,
    first(start_date ORDER BY taps DESC, start_date) AS peak_date
FROM (SELECT DISTINCT route, trip_idx FROM timetable_cells) LEFT JOIN daily USING (route, trip_idx)
GROUP BY ALL
