SELECT route, boarding_stop, count(*) AS sessions, count(DISTINCT user_id) AS riders
FROM ${matched_taps}
GROUP BY ALL
