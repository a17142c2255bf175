SELECT
    route, user_id, count(*) AS sessions,
    CASE WHEN sessions <= 20 THEN '0-20' WHEN sessions <= 50 THEN '20-50' WHEN sessions <= 1000 THEN '50+' END AS band
FROM boardings
GROUP BY route, user_id
