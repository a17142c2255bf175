WITH enriched AS MATERIALIZED ${prepare_ridership_from_raw},
routes AS (
    SELECT
        route, overall_popularity,
        count(*) AS sessions,
        count(DISTINCT session_id) AS unique_usages,
        count(DISTINCT user_id) AS unique_users
    FROM enriched
    GROUP BY ALL
), stops AS (
    SELECT route, first(boarding_stop ORDER BY rides DESC, boarding_stop) AS top_stop
    FROM (SELECT route, boarding_stop, count(*) AS rides FROM enriched GROUP BY ALL)
    GROUP BY ALL
), hours AS (
    SELECT route, first(hour ORDER BY rides DESC, hour)::INT AS peak_hour
    FROM (SELECT route, start_time // 3600 AS hour, count(*) AS rides FROM enriched GROUP BY ALL)
    GROUP BY ALL
), riders AS (
    SELECT route, 100 * avg((rides BETWEEN 51 AND 1000)::INT) AS frequent_rider_pct
    FROM (SELECT route, user_id, count(*) AS rides FROM enriched GROUP BY ALL)
    GROUP BY ALL
), correlations AS (
    SELECT route, feature, corr(total_sessions_daily, value) AS correlation
    FROM enriched UNPIVOT (value FOR feature IN (
        max_temperature, avg_temperature, min_temperature, max_relative_humidity, avg_relative_humidity,
        min_relative_humidity, max_wind_speed, avg_wind_speed, precipitation, rain, snow, avg_visibility
    ))
    GROUP BY ALL
    HAVING min(value) < max(value) AND min(total_sessions_daily) < max(total_sessions_daily)
), leaders AS (
    SELECT route, feature AS top_feature, correlation
    FROM correlations
    QUALIFY row_number() OVER (PARTITION BY route ORDER BY round(correlation, 6) DESC, feature) = 1
)
SELECT
    route, overall_popularity, sessions, unique_usages, unique_users,
    row_number() OVER (ORDER BY unique_usages DESC, route)::INT AS usage_rank,
    top_stop, peak_hour, frequent_rider_pct, top_feature, correlation
FROM routes JOIN stops USING (route) JOIN hours USING (route) JOIN riders USING (route) LEFT JOIN leaders USING (route)
