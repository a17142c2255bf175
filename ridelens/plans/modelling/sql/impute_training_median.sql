WITH sides AS (
    SELECT route, date, count(*) OVER (PARTITION BY route) AS n, if(series_index > n - n // 5, 'test', 'train') AS split
    FROM ${route_daily_series}
), readings AS (
    SELECT split, feature, value FROM ${rides} JOIN sides USING (route, date) JOIN ${weather_readings} USING (date)
), medians AS (
    SELECT feature, median(value) AS train_median FROM readings WHERE split = 'train' GROUP BY ALL
)
SELECT
    split, feature,
    count(*) AS total_rows,
    count(*) - count(value) AS missing,
    train_median,
    avg(coalesce(value, train_median)) AS mean_after
FROM readings JOIN medians USING (feature)
GROUP BY ALL
