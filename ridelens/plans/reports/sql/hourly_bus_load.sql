WITH hours AS (
    SELECT
        hour::INT AS hour,
        count(date) AS sessions,
        count(DISTINCT date) AS service_days,
        if(hour <= 18, 2, 1) AS buses,
        sessions / nullif(service_days * buses, 0) AS average_users
    FROM range(6, 24) AS service (hour) LEFT JOIN (SELECT * FROM ${rides} WHERE month = 10) USING (hour)
    GROUP BY hour
)
SELECT *, avg(average_users) OVER () AS mean_load FROM hours
