SELECT boardings.route, boarding_stop AS old_stop, stop_name AS new_stop, count(*) AS sessions
FROM boardings
ASOF LEFT JOIN ${route_departures} AS departures
    ON boardings.route = departures.route AND boardings.start_time // 60 * 60 + 120 <= departures.departure_time
GROUP BY ALL
