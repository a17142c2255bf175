SELECT route, week_of_year, count(*) AS sessions, count(DISTINCT user_id) AS riders FROM ${rides} GROUP BY ALL
