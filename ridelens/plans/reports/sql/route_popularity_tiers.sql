WITH routes AS (
    SELECT route, count(DISTINCT session_id) AS unique_usages, count(DISTINCT user_id) AS unique_users
    FROM boardings
    GROUP BY ALL
), middle AS (
    SELECT median(unique_usages) FROM routes WHERE unique_usages >= 400
)
SELECT
    *,
    row_number() OVER (ORDER BY unique_usages DESC, route)::INT AS usage_rank,
    CASE
        WHEN unique_usages < 400 THEN NULL
        WHEN unique_usages >= 2 * (SELECT * FROM middle) THEN 'Highly Popular'
        WHEN unique_usages >= (SELECT * FROM middle) THEN 'Moderately Popular'
        ELSE 'Less Popular'
    END AS overall_popularity
FROM routes
