SELECT
    unnest([25, 50, 75]) AS percent,
    count(*) AS total_rows,
    unnest(quantile_disc(sessions, [0.25, 0.5, 0.75])) AS threshold
FROM (SELECT count(*) OVER (PARTITION BY route, start_date) AS sessions FROM boardings)
HAVING count(*) > 0
