SELECT session_id, user_id, boardings.route, start_date, start_time, stop_name AS boarding_stop
FROM boardings
ASOF JOIN ${route_departures} AS departures
    ON boardings.route = departures.route AND boardings.start_time // 60 * 60 + 120 <= departures.departure_time
