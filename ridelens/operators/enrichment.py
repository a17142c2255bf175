"""The 58-column analysis table: boardings enriched with weather, calendar, usage and popularity features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, row_number, year

from ridelens.functions.dates import calendar_parts
from ridelens.grouping import reduce_by_key
from ridelens.joins import join_lookup
from ridelens.operators.popularity import MIN_ROUTE_USAGES, daily_popularity, route_tier
from ridelens.operators.splits import SEED, TEST_FRACTION, is_sampled
from ridelens.operators.usage import count_sessions, route_day_usage
from ridelens.operators.weather import (
    impute_weekly_mean,
    filter_days_with_weather,
    service_days,
    with_period_means,
)
from ridelens.schemas import ENRICHED, MEASURES
from ridelens.workspace import materialize

RIDE_COLUMNS = ("session_id", "user_id", "route", "date", "start_time", "boarding_stop")
FEATURE_COLUMNS = tuple(name for name in ENRICHED.names if name not in RIDE_COLUMNS)


def deduplicate_rides(rides: DataFrame) -> DataFrame:
    """Deduplicate rides and add ``year`` and ``month``. Each partition is sorted by date and route.

    A broadcast join preserves this order, so identical feature values stay adjacent and compress well. Writing a table
    partitioned by year and month then needs no shuffle or sort of the wide rows.
    """
    keys = ("year", "month", "date", "route", "start_time")
    dedup_window = Window.partitionBy(*dict.fromkeys((*keys, *RIDE_COLUMNS))).orderBy(
        "date"
    )

    def with_year_month(df: DataFrame) -> DataFrame:
        return df.select(
            *RIDE_COLUMNS, year("date").alias("year"), month("date").alias("month")
        )

    def drop_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("copy", row_number().over(dedup_window))
            .filter("copy = 1")
            .drop("copy")
        )

    return reduce_by_key(rides, keys, drop_duplicates, with_year_month, ranged=True)


def route_day_features(
    rides: DataFrame,
    weather: DataFrame,
    min_usages: int | None = MIN_ROUTE_USAGES,
    pool_years: bool = True,
) -> DataFrame:
    """Compute all 52 feature columns per route and date in a single scan of the rides.

    Statistics cover rides with weather data, including duplicates. With ``pool_years``, the same week or month in
    different years is treated as one period. If ``min_usages`` is None, route tiers are null, which avoids the
    distinct session count.
    """
    include_tiers = min_usages is not None
    usage = materialize(
        route_day_usage(
            filter_days_with_weather(rides, weather),
            pool_years,
            with_usages=include_tiers,
        )
    )
    if include_tiers:
        tiers = route_tier(
            usage.select("route", "unique_usages").distinct(), min_usages
        )
    else:
        tiers = usage.select(
            "route", lit(None).cast("string").alias("overall_popularity")
        ).distinct()
    days = impute_weekly_mean(
        with_period_means(
            service_days(usage, weather, "total_sessions_daily"), pool_years
        )
    )
    return (
        daily_popularity(usage, "total_sessions_daily")
        .join(days.withColumns(calendar_parts(col("date"))), "date")
        .join(tiers.drop("unique_usages"), "route")
        .selectExpr("route", "date", *FEATURE_COLUMNS)
    )


def with_features(rides: DataFrame, features: DataFrame) -> DataFrame:
    """Build the enriched table by joining deduplicated rides to route-day features. Rides without weather are dropped.

    Rows are widened only in this lookup join, after all shuffles. Columns missing from ``features`` come from ``rides``.
    """
    passthrough_cols = [
        name for name in FEATURE_COLUMNS if name not in features.columns
    ]
    return join_lookup(
        rides.select(*RIDE_COLUMNS, *passthrough_cols), features, ["route", "date"]
    ).selectExpr(*ENRICHED.names)


def weighted_route_days(
    rides: DataFrame,
    weather: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    already_distinct: bool = False,
) -> DataFrame:
    """Return daily sessions and imputed measures for the weather models, without running :func:`enrich`.

    There is one row per route and date. It represents ``rows`` enriched rows, of which ``training_rows`` fall in the
    training set of a reproducible random split. ``already_distinct`` skips the deduplication shuffle.
    """
    if already_distinct:
        distinct_rides = rides.withColumn("sessions", lit(1))
    else:
        distinct_rides = reduce_by_key(
            rides, ["route", "date"], lambda df: count_sessions(df, *RIDE_COLUMNS)
        )
    daily_counts = materialize(
        distinct_rides.groupBy("route", "date").agg(
            F.sum("sessions").alias("total_sessions_daily"),
            count("*").alias("rows"),
            count_if(~is_sampled(RIDE_COLUMNS, test_fraction, seed)).alias(
                "training_rows"
            ),
        )
    )
    days = impute_weekly_mean(
        with_period_means(service_days(daily_counts, weather, "total_sessions_daily"))
    )
    return materialize(daily_counts.join(days.selectExpr("date", *MEASURES), "date"))
