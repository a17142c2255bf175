SELECT
    route,
    start_time // 3600 AS hour,
    count(*) AS sessions,
    quantile_cont(departure_time - start_time, 0.25) AS wait_q25,
    quantile_cont(departure_time - start_time, 0.5) AS wait_median,
    quantile_cont(departure_time - start_time, 0.75) AS wait_q75,
    max(departure_time - start_time) AS wait_max
FROM ${matched_taps}
GROUP BY ALL
