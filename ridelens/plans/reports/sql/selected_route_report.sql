WITH chosen AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY route, month) AS monthly,
        count(*) OVER (PARTITION BY route, week_of_year) AS weekly
    FROM ${rides}
    WHERE regexp_matches(route, '41S Tarnwick')
), riders AS (
    SELECT count(*) AS rides FROM chosen GROUP BY user_id
), bands AS (
    SELECT band, count(rides) AS riders, coalesce(sum(rides), 0) AS sessions
    FROM (VALUES ('0-20', 1, 20), ('20-50', 21, 50), ('50+', 51, 1000)) AS edges (band, low, high)
    LEFT JOIN riders ON rides BETWEEN low AND high
    GROUP BY ALL
)
SELECT 'band_riders' AS section, band AS label, riders::DOUBLE AS amount,
    round_even(10000 * riders / (SELECT nullif(count(*), 0) FROM riders), 0) / 100 AS pct
FROM bands
UNION ALL
SELECT 'band_sessions', band, sessions, round_even(1000 * sessions / nullif(sum(sessions) OVER (), 0), 0) / 10
FROM bands
UNION ALL SELECT 'stop', boarding_stop, count(*), NULL FROM chosen GROUP BY boarding_stop
UNION ALL SELECT 'month', month::VARCHAR, avg(monthly), NULL FROM chosen GROUP BY month
UNION ALL SELECT 'week', week_of_year::VARCHAR, avg(weekly), NULL FROM chosen GROUP BY week_of_year
