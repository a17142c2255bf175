SELECT
    user_id,
    count(*) AS sessions,
    count(DISTINCT route) AS routes_used,
    first(route ORDER BY on_route DESC, route) AS main_route,
    count(*) FILTER (hour BETWEEN 7 AND 11) AS morning,
    count(*) FILTER (hour BETWEEN 12 AND 17) AS midday,
    count(*) FILTER (hour BETWEEN 18 AND 23) AS evening,
    min(date) AS first_date,
    max(date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, route) AS on_route FROM ${rides})
GROUP BY ALL
