"""Average boardings per bus, by hour of the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ridelens.functions.clock import hour_of_day
from ridelens.functions.labels import LAST_DOUBLE_HOUR, buses
from ridelens.operators.usage import count_sessions

FIRST_HOUR, LAST_HOUR = 6, 23

# Load reports cover October by default.
STUDY_MONTHS = (10,)


def hourly_load(
    rides: DataFrame, keys: Sequence[str] = (), last_double_hour: int = LAST_DOUBLE_HOUR
) -> DataFrame:
    """Compute ``average_users`` by key and service hour: sessions per bus, averaged over dates with rides in that hour.

    Hours without rides have zero counts and a null average. ``mean_load`` is the unweighted mean over the key's
    non-empty service hours.
    """
    hourly_counts = (
        count_sessions(rides, *keys, _service_hour().alias("hour"), "date")
        .groupBy(*keys, "hour")
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("service_days"))
    )
    in_service = col("hour").isNotNull()
    load = _average_users(last_double_hour)
    entry = when(in_service, struct("hour", struct("sessions", "service_days")))
    counts = try_element_at("by_hour", col("hour"))
    return (
        hourly_counts.groupBy(*keys)
        .agg(
            map_from_entries(collect_list(entry)).alias("by_hour"),
            avg(when(in_service, load)).alias("mean_load"),
        )
        .withColumn("hour", explode(sequence(lit(FIRST_HOUR), lit(LAST_HOUR))))
        .withColumns(
            {
                name: coalesce(counts[name], lit(0))
                for name in ("sessions", "service_days")
            }
        )
        .withColumns(
            {"buses": buses(col("hour"), last_double_hour), "average_users": load}
        )
        .select(
            *keys,
            "hour",
            "sessions",
            "service_days",
            "buses",
            "average_users",
            "mean_load",
        )
    )


def hourly_load_by_group(
    rides: DataFrame, group_column: str, last_double_hour: int = LAST_DOUBLE_HOUR
) -> DataFrame:
    """Break down each route's hourly load by group.

    Service days are counted per route and hour rather than per group, so the group loads sum to the route's load.
    """
    service_rides = rides.withColumn("hour", _service_hour()).filter(
        col("hour").isNotNull()
    )
    daily_counts = count_sessions(service_rides, "route", "hour", group_column, "date")
    route_hour_window = Window.partitionBy("route", "hour")
    return (
        daily_counts.withColumn(
            "day_number", dense_rank().over(route_hour_window.orderBy("date"))
        )
        .withColumn(
            "service_days", F.max("day_number").over(route_hour_window).cast("bigint")
        )
        .groupBy("route", "hour", group_column)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.max("service_days").alias("service_days"),
        )
        .withColumn("average_users", _average_users(last_double_hour))
    )


def _service_hour() -> Column:
    hour = hour_of_day(col("start_time"))
    return when(hour.between(FIRST_HOUR, LAST_HOUR), hour)


def _average_users(last_double_hour: int) -> Column:
    return try_divide(
        "sessions", col("service_days") * buses(col("hour"), last_double_hour)
    )
