WITH features AS MATERIALIZED (
    SELECT
        row_number() OVER () AS ride, max_temperature, avg_temperature, min_temperature, max_relative_humidity,
        avg_relative_humidity, min_relative_humidity, max_wind_speed, avg_wind_speed, precipitation, rain, snow,
        avg_visibility, total_sessions_daily::DOUBLE AS total_sessions_daily
    FROM ${enrich_boardings}
    -- A ride without any value counts nowhere, but keeps every pair in the result even if there are no others.
    UNION ALL BY NAME SELECT 0 AS ride
), readings AS (
    SELECT * FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ride))))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS pairs,
    regr_sxy(a.value, b.value) / nullif(sqrt(regr_sxx(a.value, b.value) * regr_syy(a.value, b.value)), 0) AS correlation
FROM readings AS a JOIN readings AS b USING (ride)
GROUP BY ALL
