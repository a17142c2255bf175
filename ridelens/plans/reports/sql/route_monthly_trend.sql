WITH months AS (
    SELECT route, year, month, strftime(date, '%b-%Y') AS month_year, count(*) AS sessions,
        count(DISTINCT user_id) AS riders
    FROM ${rides}
    GROUP BY ALL
)
SELECT
    months.*,
    sum(months.sessions) OVER (PARTITION BY months.route, months.month)::BIGINT AS pooled_sessions,
    months.sessions - earlier.sessions AS change
FROM months
LEFT JOIN months AS earlier
    ON earlier.route = months.route AND earlier.year * 12 + earlier.month + 1 = months.year * 12 + months.month
