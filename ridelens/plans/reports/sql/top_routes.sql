SELECT usage_rank, route, unique_usages FROM ${route_popularity_tiers} WHERE usage_rank <= 2
