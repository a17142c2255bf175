"""Rider frequency, usage trend and transfer metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
)

from ridelens.functions.clock import MINUTE
from ridelens.functions.labels import BANDS, BAND_EDGES, frequency_band
from ridelens.functions.numbers import percent
from ridelens.operators.usage import count_sessions


def rider_frequency(
    rides: DataFrame, keys: Sequence[str] = (), edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Count each rider's ``sessions`` per grouping key and assign a frequency ``band``."""
    return count_sessions(rides, *keys, "user_id").withColumn(
        "band", frequency_band(col("sessions"), edges)
    )


def band_shares(frequency_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return rider and session counts and percentages per grouping key and band, including empty bands.

    The denominator of ``rider_pct`` is all riders, including those above the last band. The denominator of
    ``session_pct`` is only the sessions of riders assigned to a band.
    """
    band, sessions = col("band"), col("sessions")
    banded_sessions = F.sum(when(band.isNotNull(), sessions))

    def aggregate_band(order: int, name: str) -> Column:
        rider_count = count_if(band == name)
        session_count = coalesce(F.sum(when(band == name, sessions)), lit(0))
        return struct(
            lit(name).alias("band"),
            lit(order).alias("band_order"),
            rider_count.alias("riders"),
            session_count.alias("sessions"),
            percent(rider_count, count("*"), 2).alias("rider_pct"),
            percent(session_count, banded_sessions, 1).alias("session_pct"),
        )

    band_stats = array(
        *(aggregate_band(order, name) for order, name in enumerate(BANDS, start=1))
    )
    return (
        frequency_df.groupBy(*keys)
        .agg(band_stats.alias("shares"))
        .select(*keys, inline("shares"))
    )


def pooled_trends(rides: DataFrame) -> DataFrame:
    """Return the ride-weighted mean of per-route session totals for each ``month`` and ``week`` of the year."""
    periods = expr(
        "stack(2, 'month', month(date), 'week', weekofyear(date)) AS (grain, period)"
    )
    sessions = col("sessions").cast("double")
    return (
        count_sessions(rides, "route", "date")
        .select("route", "sessions", periods)
        .groupBy("grain", "period", "route")
        .agg(F.sum("sessions").alias("sessions"))
        .groupBy("grain", "period")
        .agg((F.sum(sessions * sessions) / F.sum(sessions)).alias("mean_sessions"))
    )


def route_report(rides: DataFrame, edges: Sequence[int] = BAND_EDGES) -> DataFrame:
    """Summarise frequency bands, stops and trends across all ``rides`` as ``(section, label, amount, pct)`` rows."""
    bands = band_shares(rider_frequency(rides, edges=edges)).selectExpr(
        "stack(2, 'band_riders', band, double(riders), rider_pct, 'band_sessions', band, double(sessions), session_pct)"
        " AS (section, label, amount, pct)"
    )
    stops = count_sessions(rides, "boarding_stop").selectExpr(
        "'stop'", "boarding_stop", "sessions", "NULL"
    )
    trends = pooled_trends(rides).selectExpr(
        "grain", "string(period)", "mean_sessions", "NULL"
    )
    return bands.union(stops).union(trends)


def transfers(rides: DataFrame, within_minutes: int) -> DataFrame:
    """Count transfers for each ordered pair of routes.

    A transfer occurs when a rider's next boarding that day is on a different route and within ``within_minutes``.
    Boardings are deduplicated by rider, route and second, which also bounds the window size for heavily used shared
    passes. Boardings on two routes in the same second don't count as a transfer.
    """
    rider_day_window = Window.partitionBy("user_id", "date").orderBy(
        "start_time", "route"
    )
    gap = lead("start_time").over(rider_day_window) - col("start_time")
    return (
        rides.select("user_id", "date", "start_time", "route")
        .distinct()
        .withColumns({"to_route": lead("route").over(rider_day_window), "gap": gap})
        .filter(
            (col("to_route") != col("route"))
            & col("gap").between(1, within_minutes * MINUTE)
        )
        .groupBy(col("route").alias("from_route"), "to_route")
        .agg(
            count("*").alias("transfers"),
            count_distinct("user_id").alias("riders"),
            (avg("gap") / MINUTE).alias("mean_minutes"),
        )
    )
