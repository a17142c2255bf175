SELECT
    *,
    100 * sessions / sum(sessions) OVER (PARTITION BY route) AS route_pct,
    row_number() OVER (PARTITION BY route ORDER BY sessions DESC, boarding_stop)::INT AS stop_rank
FROM (SELECT route, boarding_stop, count(*) AS sessions FROM boardings GROUP BY ALL)
