SELECT
    taps.route, stop_name AS boarding_stop, start_time // 3600 AS hour,
    count(*) AS taps, max(start_date) AS last_date
FROM ${valid_taps} AS taps
ASOF JOIN ${route_departures} AS departures
    ON taps.route = departures.route AND taps.start_time // 60 * 60 + 120 <= departures.departure_time
GROUP BY ALL
