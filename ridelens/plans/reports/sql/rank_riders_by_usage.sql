SELECT
    *,
    row_number() OVER heaviest_first AS usage_rank,
    100 * sum(sessions) OVER heaviest_first / sum(sessions) OVER () AS cumulative_pct
FROM (SELECT user_id, count(*) AS sessions FROM boardings GROUP BY ALL)
WINDOW heaviest_first AS (ORDER BY sessions DESC, user_id)
