WITH skies AS (
    SELECT
        route, season,
        CASE
            WHEN snow IS NULL OR rain IS NULL THEN 'unknown'
            WHEN snow > 0 THEN 'snow'
            WHEN rain > 0 THEN 'rain'
            ELSE 'dry'
        END AS sky,
        count(*) AS days,
        avg(sessions) AS mean_sessions
    FROM ${route_daily_series} JOIN (SELECT DISTINCT date, season FROM ${rides}) USING (date)
    GROUP BY ALL
)
SELECT *, mean_sessions / max(mean_sessions) FILTER (sky = 'dry') OVER (PARTITION BY route, season) AS ratio_to_dry
FROM skies
