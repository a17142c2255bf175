WITH frequency AS ${rider_route_frequency}, bands AS (
    SELECT
        route,
        count(*) AS all_riders,
        sum(sessions) FILTER (band IS NOT NULL) AS banded_sessions,
        unnest(['0-20', '20-50', '50+']) AS band,
        unnest([1, 2, 3]) AS band_order
    FROM frequency
    GROUP BY route
)
SELECT
    route, band, band_order,
    count(user_id) AS riders,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    round_even(10000 * count(user_id) / all_riders, 0) / 100 AS rider_pct,
    round_even(1000 * coalesce(sum(sessions), 0) / banded_sessions, 0) / 10 AS session_pct
FROM bands LEFT JOIN frequency USING (route, band)
GROUP BY route, band, band_order, all_riders, banded_sessions
