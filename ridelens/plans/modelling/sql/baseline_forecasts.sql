WITH RECURSIVE series AS (
    SELECT route, list(date ORDER BY date) AS dates, list(sessions ORDER BY date) AS counts
    FROM ${route_daily_series}
    GROUP BY route
    HAVING count(*) >= 43
), continued AS (
    SELECT route, unnest(['last_value', 'seasonal', 'double_difference']) AS model, 0 AS step, counts[:-31] AS history
    FROM series
    UNION ALL
    SELECT route, model, step + 1, list_append(history, CASE model
        WHEN 'last_value' THEN history[-1]
        WHEN 'seasonal' THEN history[-12]
        ELSE history[-1] + history[-12] - history[-13]
    END)
    FROM continued
    WHERE step < 30
)
SELECT route, model, dates[step - 31] AS date, step, counts[step - 31] AS actual, history[-1] AS predicted
FROM continued JOIN series USING (route)
WHERE step > 0
