"""Streaming aggregations that are independent of arrival order and keep fixed-size state per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from ridelens.functions.clock import hour_of_day
from ridelens.functions.labels import DAYPARTS, buses, daypart
from ridelens.operators.cleaning import RIDER_DAY
from ridelens.operators.usage import count_sessions
from ridelens.schemas import BOARDING_COLUMNS


def stop_hour_counts(boardings: DataFrame) -> DataFrame:
    """Return the tap count and latest tap date per route, stop and hour of the day."""
    return boardings.groupBy(
        "route", "boarding_stop", hour_of_day(col("start_time")).alias("hour")
    ).agg(count("*").alias("taps"), F.max("start_date").alias("last_date"))


def daily_usage_increments(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Count the distinct rows (``sessions``) and ``riders`` first seen in the given batch, per route and date."""
    first_seen = F.min("batch").alias("batch")
    is_new = col("batch") == batch_id
    return (
        history_df.groupBy(*BOARDING_COLUMNS)
        .agg(first_seen)
        .groupBy(*RIDER_DAY)
        .agg(count_if(is_new).alias("sessions"), first_seen)
        .groupBy("route", col("start_date").alias("date"))
        .agg(F.sum("sessions").alias("sessions"), count_if(is_new).alias("riders"))
    )


def hourly_sessions(rides: DataFrame) -> DataFrame:
    """Return the session count and sessions per bus for each route, date and hour."""
    counts = count_sessions(
        rides, "route", "date", hour_of_day(col("start_time")).alias("hour")
    )
    return counts.withColumn("users_per_bus", col("sessions") / buses(col("hour")))


def rider_route_totals(rides: DataFrame) -> DataFrame:
    """Return total sessions, sessions per daypart, and the first and last date for each rider and route."""
    return (
        rides.withColumn("daypart", daypart(col("start_time")))
        .groupBy("user_id", "route")
        .agg(
            count("*").alias("sessions"),
            *(count_if(col("daypart") == name).alias(name) for name in DAYPARTS),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def rider_totals(route_totals: DataFrame) -> DataFrame:
    """Roll up :func:`rider_route_totals` per rider. ``main_route`` is the most used; ties go to the first by name."""
    return route_totals.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        count("*").alias("routes_used"),
        min_by("route", struct(-col("sessions"), "route")).alias("main_route"),
        *(F.sum(name).alias(name) for name in DAYPARTS),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
