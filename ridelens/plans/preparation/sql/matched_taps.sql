SELECT taps.*, stop_name AS boarding_stop, departure_time, trip_idx
FROM ${clean_fare_taps} AS taps
ASOF JOIN ${route_departures} AS departures
    ON taps.route = departures.route AND taps.start_time // 60 * 60 + 120 <= departures.departure_time
