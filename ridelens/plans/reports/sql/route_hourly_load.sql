WITH rides AS ${rides}, hours AS (
    SELECT
        route, month, hour,
        count(date) AS sessions,
        count(DISTINCT date) AS service_days,
        sessions / nullif(service_days * if(hour <= 18, 2, 1), 0) AS average_users
    FROM (SELECT *, unnest(range(6, 24))::INT AS hour FROM (SELECT DISTINCT route, month FROM rides))
    LEFT JOIN rides USING (route, month, hour)
    GROUP BY route, month, hour
)
SELECT *, avg(average_users) OVER (PARTITION BY route, month) AS mean_load FROM hours
