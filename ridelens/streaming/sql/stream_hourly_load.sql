SELECT route, date, hour, count(*) AS sessions, count(*) / if(hour <= 18, 2, 1) AS users_per_bus
FROM ${rides}
GROUP BY route, date, hour
