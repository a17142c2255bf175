WITH errors AS (
    SELECT route, model, avg(actual) AS mean_actual, sqrt(avg((actual - predicted) ** 2)) AS rmse
    FROM ${baseline_forecasts}
    GROUP BY ALL
)
SELECT
    *,
    round_even(rmse * 100 / mean_actual * 100, 0) / 100 AS rmse_pct,
    round_even((100 - rmse * 100 / mean_actual) * 100, 0) / 100 AS accuracy,
    row_number() OVER (PARTITION BY route ORDER BY rmse, model) = 1 AS is_best
FROM errors
