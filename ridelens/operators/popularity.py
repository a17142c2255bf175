"""Daily and overall popularity labels for routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ridelens.functions.dates import season
from ridelens.functions.labels import ROUTE_TIERS, popularity_level
from ridelens.joins import join_lookup
from ridelens.operators.ranking import exact_quantiles
from ridelens.operators.usage import count_sessions

MIN_ROUTE_USAGES = 400
UNTIERED = "Untiered"


def daily_popularity(
    route_days: DataFrame, sessions_col: str = "sessions"
) -> DataFrame:
    """Add the quartiles ``q25``, ``q50`` and ``q75`` of daily sessions and each route day's ``daily_popularity``.

    The quartiles are weighted by boardings: a day with n sessions has weight n.
    """
    quartiles = route_days.agg(
        exact_quantiles(sessions_col, weight=sessions_col)
    ).scalar()
    names = ("q25", "q50", "q75")
    return (
        route_days.withColumn("_quartiles", quartiles)
        .withColumns(
            {name: col("_quartiles")[index] for index, name in enumerate(names)}
        )
        .withColumn(
            "daily_popularity",
            popularity_level(
                col(sessions_col), [col(name) for name in reversed(names)]
            ),
        )
        .drop("_quartiles")
    )


def route_metrics(rides: DataFrame) -> DataFrame:
    """Return exact distinct counts of sessions (``unique_usages``) and riders (``unique_users``) per route."""
    return rides.groupBy("route").agg(
        count_distinct("session_id").alias("unique_usages"),
        count_distinct("user_id").alias("unique_users"),
    )


def route_tier(metrics: DataFrame, min_usages: int = MIN_ROUTE_USAGES) -> DataFrame:
    """Add ``overall_popularity``: at least twice the median usages, at least the median, or less.

    Routes under ``min_usages`` would drag the median down, so they are left out of it and get null.
    """
    usages = col("unique_usages")
    median = col("_median")
    is_eligible = usages >= min_usages
    return (
        metrics.withColumn(
            "_median", metrics.filter(is_eligible).agg(F.median(usages)).scalar()
        )
        .withColumn(
            "overall_popularity",
            when(is_eligible, popularity_level(usages, [median * 2, median])),
        )
        .drop("_median")
    )


def route_tier_lookup(
    rides: DataFrame, min_usages: int = MIN_ROUTE_USAGES
) -> DataFrame:
    """Just ``route`` and ``overall_popularity``, for which riders need not be counted."""
    return route_tier(route_metrics(rides).drop("unique_users"), min_usages).drop(
        "unique_usages"
    )


def split_by_tier(tiers: DataFrame) -> dict[str, DataFrame]:
    """Split routes into one DataFrame per popularity tier."""
    return {
        tier: tiers.filter(col("overall_popularity") == tier) for tier in ROUTE_TIERS
    }


def busiest_routes(metrics: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` routes by distinct session count, with their ``usage_rank``."""
    top_routes = metrics.orderBy(desc("unique_usages"), "route").limit(top_n)
    sorted_routes = sort_array(
        collect_list(struct(-col("unique_usages"), "route", "unique_usages"))
    )
    return (
        top_routes.agg(sorted_routes.alias("top"))
        .select(posexplode("top").alias("place", "entry"))
        .select(
            (col("place") + 1).alias("usage_rank"), "entry.route", "entry.unique_usages"
        )
    )


def tier_seasons(rides: DataFrame, min_usages: int = MIN_ROUTE_USAGES) -> DataFrame:
    """Count routes, sessions, riders and route days per popularity tier and season."""
    tiers = route_tier_lookup(rides, min_usages).select(
        "route", coalesce("overall_popularity", lit(UNTIERED)).alias("tier")
    )
    keys = ["tier", "season"]
    enriched_rides = join_lookup(rides, tiers, ["route"]).withColumn(
        "season", season(col("date"))
    )
    rider_counts = enriched_rides.groupBy(*keys).agg(
        count_distinct("user_id").alias("riders")
    )
    return (
        count_sessions(enriched_rides, *keys, "route", "date")
        .groupBy(*keys)
        .agg(
            count_distinct("route").alias("routes"),
            F.sum("sessions").alias("sessions"),
            count("*").alias("route_days"),
            avg("sessions").alias("sessions_per_route_day"),
        )
        .join(rider_counts, keys)
        .select(
            *keys,
            "routes",
            "sessions",
            "riders",
            "route_days",
            "sessions_per_route_day",
        )
    )
