WITH riders AS (
    SELECT
        user_id,
        histogram(route) AS counts,
        (SELECT list(DISTINCT route ORDER BY route) FROM boardings) AS routes,
        count(*) FILTER (hour BETWEEN 7 AND 11) AS morning,
        count(*) FILTER (hour BETWEEN 12 AND 17) AS midday,
        count(*) FILTER (hour BETWEEN 18 AND 23) AS evening
    FROM ${rides}
    GROUP BY user_id
)
SELECT user_id, [coalesce(counts[route], 0)::BIGINT FOR route IN routes] AS route_counts, morning, midday, evening
FROM riders
