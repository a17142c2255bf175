WITH weeks AS (SELECT route, week_of_year, count(*) AS sessions FROM ${rides} GROUP BY ALL)
SELECT
    weeks.*,
    earlier.sessions AS previous_sessions,
    coalesce(weeks.sessions < earlier.sessions, false) AS is_dip,
    weeks.week_of_year IN (41, 45) AS is_marked
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.route = weeks.route AND earlier.week_of_year + 1 = weeks.week_of_year
WHERE is_dip OR is_marked
