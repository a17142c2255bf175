WITH correlations AS (
    SELECT
        route, feature,
        count(value) AS days,
        regr_sxy(sessions, value) / nullif(sqrt(regr_sxx(sessions, value) * regr_syy(sessions, value)), 0)
            AS correlation
    FROM (SELECT * EXCLUDE (date, series_index, day_of_week, month_of_year) FROM ${route_daily_series})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (route, sessions))))
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY route ORDER BY round(correlation, 6) DESC NULLS LAST, feature)::INT AS feature_rank
FROM correlations
