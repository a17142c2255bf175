"""Reports on route usage, popularity, stops and passenger load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, weekofyear

from ridelens.functions.dates import calendar_parts
from ridelens.functions.labels import BAND_EDGES, LAST_DOUBLE_HOUR
from ridelens.operators import popularity, usage
from ridelens.operators.bus_load import STUDY_MONTHS, hourly_load
from ridelens.operators.popularity import MIN_ROUTE_USAGES
from ridelens.operators.ranking import rank_descending
from ridelens.operators.riders import route_report
from ridelens.operators.selection import filter_by_route_pattern, filter_by_route
from ridelens.plans.inputs import MAIN_ROUTE, read_rides
from ridelens.schemas import USAGE_COLUMNS
from ridelens.sources.sinks import store_all
from ridelens.sources.tables import Inputs
from ridelens.workspace import materialize, output_folder


def route_period_usage(
    spark: SparkSession, inputs: Inputs, pool_years: bool = True
) -> DataFrame:
    """Return calendar features and daily, weekly and monthly session and rider counts per route and day."""
    route_days = usage.route_day_usage(
        read_rides(spark, inputs), pool_years
    ).withColumns(calendar_parts(col("date")))
    return route_days.select(
        "route",
        "date",
        "day",
        "month",
        "year",
        "week_of_year",
        "season",
        *USAGE_COLUMNS,
    )


def route_monthly_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count sessions and riders by route, year and month."""
    return usage.monthly_trend(read_rides(spark, inputs))


def route_weekly_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count sessions and riders by route and week of year, pooled across years."""
    return usage.period_usage(
        read_rides(spark, inputs), weekofyear("date").alias("week_of_year")
    )


def weekly_usage_dips(
    spark: SparkSession,
    inputs: Inputs,
    marked_weeks: Sequence[int] = usage.MARKED_WEEKS,
) -> DataFrame:
    """Return each route's weekly totals for ``marked_weeks`` and for any week in which usage declined."""
    return usage.weekly_trend(read_rides(spark, inputs), marked_weeks).filter(
        "is_dip OR is_marked"
    )


def daily_route_popularity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Label every route and day with one of four popularity levels, by the exact quartiles of daily sessions."""
    return popularity.daily_popularity(
        usage.count_sessions(read_rides(spark, inputs), "route", "date")
    )


def route_popularity_tiers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    min_usages: int = MIN_ROUTE_USAGES,
) -> DataFrame:
    """Rank routes by distinct sessions and split them into three tiers around the median.

    Overwrites one table per tier: ``highly_popular``, ``moderately_popular`` and ``less_popular``.
    """
    metrics = popularity.route_metrics(read_rides(spark, inputs))
    ranked = rank_descending(metrics, "unique_usages", "route")
    ranked = ranked.select(
        *metrics.columns, col("rank").cast("int").alias("usage_rank")
    )
    tiers = materialize(popularity.route_tier(ranked, min_usages))
    tables = {
        tier.lower().replace(" ", "_"): routes
        for tier, routes in popularity.split_by_tier(tiers).items()
    }
    store_all(tables, output_folder(spark, output, "route-tiers"))
    return tiers


def top_routes(spark: SparkSession, inputs: Inputs, count: int = 2) -> DataFrame:
    """Return the top ``count`` routes by distinct sessions."""
    return popularity.busiest_routes(
        popularity.route_metrics(read_rides(spark, inputs)), count
    )


def tier_season_usage(
    spark: SparkSession, inputs: Inputs, min_usages: int = MIN_ROUTE_USAGES
) -> DataFrame:
    """Compare the route popularity tiers across the three seasons."""
    return popularity.tier_seasons(read_rides(spark, inputs), min_usages)


def route_stop_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each route's stops by archived boardings."""
    return usage.route_stop_shares(read_rides(spark, inputs))


def hourly_bus_load(
    spark: SparkSession,
    inputs: Inputs,
    months: Sequence[int] = STUDY_MONTHS,
    route: str | None = None,
    last_double_hour: int = LAST_DOUBLE_HOUR,
) -> DataFrame:
    """Estimate riders per bus for each service hour in ``months``, optionally filtered to one route."""
    rides = filter_by_route(read_rides(spark, inputs, months), route)
    return hourly_load(rides, last_double_hour=last_double_hour)


def route_hourly_load(
    spark: SparkSession, inputs: Inputs, last_double_hour: int = LAST_DOUBLE_HOUR
) -> DataFrame:
    """Estimate riders per bus for every route, month of the year and service hour."""
    rides = read_rides(spark, inputs).withColumn("month", month("date"))
    return hourly_load(rides, ["route", "month"], last_double_hour).drop("buses")


def selected_route_report(
    spark: SparkSession,
    inputs: Inputs,
    pattern: str = MAIN_ROUTE,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Report frequency bands, stops, and monthly and weekly trends for routes matching the regex ``pattern``."""
    return route_report(
        filter_by_route_pattern(read_rides(spark, inputs), pattern), edges
    )
