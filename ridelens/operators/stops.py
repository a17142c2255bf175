"""Boarding stop inference. A tap identifies only its route, so it is matched to that route's next departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
)

from ridelens.functions.clock import (
    earliest_departure_minute,
    hour_of_day,
    minute_of_day,
)
from ridelens.joins import join_lookup
from ridelens.operators.ranking import exact_quantiles
from ridelens.operators.usage import sessions_and_riders

LEAD_MINUTES = 2


def next_departures(departures: DataFrame) -> DataFrame:
    """Build a lookup of each route's first departure at or after each ``minute`` (at most 1,440 rows per route)."""
    minute = minute_of_day(col("departure_time"))
    first_minute = (
        lag(minute, default=-1).over(
            Window.partitionBy("route").orderBy("departure_time")
        )
        + 1
    )
    return (
        departures.withColumn("first_minute", first_minute)
        .filter(col("first_minute") <= minute)
        .select(
            "route",
            explode(sequence("first_minute", minute)).alias("minute"),
            col("stop_name").alias("boarding_stop"),
            "departure_time",
            "trip_idx",
        )
    )


def match_departures(
    taps: DataFrame,
    departures: DataFrame,
    lead_minutes: int = LEAD_MINUTES,
    how: str = "inner",
) -> DataFrame:
    """Add the ``boarding_stop``, ``departure_time`` and ``trip_idx`` of each tap's next departure.

    This is a forward as-of join. Because it has minute granularity, it runs as an equi-join with
    :func:`next_departures`, where each tap matches at most one row. Also supports streaming DataFrames.
    """
    join_minute = greatest(
        earliest_departure_minute(col("start_time"), lead_minutes), lit(0)
    )
    keyed_taps = taps.drop("boarding_stop").withColumn("minute", join_minute)
    return join_lookup(
        keyed_taps, next_departures(departures), ["route", "minute"], how
    ).drop("minute")


def assign_boarding_stop(
    taps: DataFrame, departures: DataFrame, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Add or overwrite ``boarding_stop``, dropping taps with no timetable sheet or no remaining departure that day."""
    return match_departures(taps, departures, lead_minutes).select(
        *dict.fromkeys([*taps.columns, "boarding_stop"])
    )


def unscheduled_routes(taps: DataFrame, cells: DataFrame) -> DataFrame:
    """Return taps whose route has no matching timetable sheet."""
    return join_lookup(taps, cells.select("route").distinct(), ["route"], "left_anti")


def trip_loads(matched_taps: DataFrame, cells: DataFrame) -> DataFrame:
    """Return total, mean and peak daily taps for every scheduled trip, including trips with no taps."""
    peak_order = struct("taps", -unix_date("start_date"))
    loads = (
        matched_taps.groupBy("route", "trip_idx", "start_date")
        .agg(count("*").alias("taps"))
        .groupBy("route", "trip_idx")
        .agg(
            F.sum("taps").alias("sessions"),
            count("*").alias("service_days"),
            avg("taps").alias("mean_load"),
            F.max("taps").alias("peak_load"),
            max_by("start_date", peak_order).alias("peak_date"),
        )
    )
    trips = cells.select("route", "trip_idx").distinct()
    return trips.join(loads, ["route", "trip_idx"], "left").fillna(
        0, ["sessions", "service_days", "peak_load"]
    )


def wait_quartiles(matched_taps: DataFrame) -> DataFrame:
    """Return the exact quartiles and maximum of the tap-to-departure wait, in seconds, per route and hour."""
    wait_counts = matched_taps.groupBy(
        "route",
        hour_of_day(col("start_time")).alias("hour"),
        (col("departure_time") - col("start_time")).alias("wait"),
    ).agg(count("*").alias("taps"))
    quartiles = exact_quantiles("wait", weight="taps")
    return wait_counts.groupBy("route", "hour").agg(
        F.sum("taps").alias("sessions"),
        *(
            quartiles[i].alias(name)
            for i, name in enumerate(("wait_q25", "wait_median", "wait_q75"))
        ),
        F.max("wait").alias("wait_max"),
    )


def stop_usage(boardings: DataFrame) -> DataFrame:
    """Count sessions and distinct riders per route and stop."""
    return boardings.groupBy("route", "boarding_stop").agg(*sessions_and_riders())
