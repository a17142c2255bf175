SELECT DISTINCT
    route, date, sessions,
    quantile_cont(sessions, 0.25) OVER () AS q25,
    quantile_cont(sessions, 0.5) OVER () AS q50,
    quantile_cont(sessions, 0.75) OVER () AS q75,
    CASE
        WHEN sessions >= q75 THEN 'Highly Popular'
        WHEN sessions >= q50 THEN 'Moderately Popular'
        WHEN sessions >= q25 THEN 'Less Popular'
        ELSE 'Very Less Popular'
    END AS daily_popularity
FROM (SELECT route, start_date AS date, count(*) OVER (PARTITION BY route, start_date) AS sessions FROM boardings)
