SELECT route, departure_time, stop_name, stop_idx, trip_idx, count(*) OVER (PARTITION BY route, departure_time) AS cells
FROM ${repair_timetable_clock}
WHERE departure_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route, departure_time ORDER BY stop_idx DESC, trip_idx DESC) = 1
