SELECT
    coalesce(overall_popularity, 'Untiered') AS tier,
    season,
    count(DISTINCT route) AS routes,
    count(*) AS sessions,
    count(DISTINCT user_id) AS riders,
    count(DISTINCT (route, date)) AS route_days,
    sessions / route_days AS sessions_per_route_day
FROM ${rides} JOIN ${route_popularity_tiers} USING (route)
GROUP BY tier, season
