WITH riders AS (
    SELECT
        user_id,
        histogram(boarding_stop) AS counts,
        (SELECT list(DISTINCT boarding_stop ORDER BY boarding_stop) FROM boardings) AS stops
    FROM boardings
    GROUP BY user_id
)
SELECT
    user_id,
    [coalesce(counts[stop], 0)::BIGINT FOR stop IN stops] AS stop_counts,
    cardinality(counts)::INT AS stops_used,
    stops[list_position(stop_counts, list_max(stop_counts))] AS main_stop
FROM riders
