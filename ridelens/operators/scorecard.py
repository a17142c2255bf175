"""Per-route scorecard from the enriched table: popularity, busiest stop and hour, and top weather correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from ridelens.functions.clock import hour_of_day
from ridelens.functions.labels import BAND_EDGES
from ridelens.grouping import reduce_by_key
from ridelens.operators.ranking import rank_descending
from ridelens.operators.usage import count_sessions
from ridelens.schemas import MEASURES

_COLUMNS = (
    *(
        "route",
        "overall_popularity",
        "sessions",
        "unique_usages",
        "unique_users",
        "usage_rank",
    ),
    *("top_stop", "peak_hour", "frequent_rider_pct", "top_feature", "correlation"),
)


def scorecard(enriched: DataFrame) -> DataFrame:
    """Return each route's counts, rank, busiest stop and hour, frequent rider share and top correlated measure."""
    sessions = enriched.select("route", "overall_popularity", "session_id")
    sessions = reduce_by_key(
        sessions, ["route", "session_id"], lambda df: df.distinct()
    )
    usages = sessions.groupBy("route", "overall_popularity").agg(
        count("session_id").alias("unique_usages")
    )
    frequent_rider_count = count_if(
        col("sessions").between(BAND_EDGES[-2] + 1, BAND_EDGES[-1])
    )
    rider_stats = (
        count_sessions(enriched, "route", "user_id")
        .groupBy("route")
        .agg(
            F.sum("sessions").alias("sessions"),
            count("*").alias("unique_users"),
            (100 * frequent_rider_count / count("*")).alias("frequent_rider_pct"),
        )
    )
    return (
        rank_descending(usages, "unique_usages", "route")
        .withColumn("usage_rank", col("rank").cast("int"))
        .join(rider_stats, "route")
        .join(_top_value_per_route(enriched, col("boarding_stop"), "top_stop"), "route")
        .join(
            _top_value_per_route(enriched, hour_of_day(col("start_time")), "peak_hour"),
            "route",
        )
        .join(_most_correlated_measure(enriched), "route", "left")
        .select(*_COLUMNS)
    )


def _top_value_per_route(enriched: DataFrame, value: Column, name: str) -> DataFrame:
    counts = count_sessions(enriched, "route", value.alias(name))
    return counts.groupBy("route").agg(
        min_by(name, struct(-col("sessions"), name)).alias(name)
    )


def _most_correlated_measure(enriched: DataFrame) -> DataFrame:
    """Return the measure with the highest signed Pearson correlation with daily sessions for each route.

    Ride-level correlations are computed from pre-aggregated daily rows, weighted by session count.
    """
    days = count_sessions(
        enriched, "route", col("total_sessions_daily").alias("y"), *MEASURES
    )
    long_df = days.unpivot(
        ["route", "y", "sessions"], list(MEASURES), "feature", "x"
    ).dropna(subset="x")
    weight = col("sessions").cast("double")
    window = Window.partitionBy("route", "feature")
    centred = {
        f"d{a}": col(a)
        - F.sum(weight * col(a)).over(window) / F.sum(weight).over(window)
        for a in "xy"
    }
    xy, xx, yy = (
        F.sum(weight * col(f"d{a}") * col(f"d{b}")) for a, b in ("xy", "xx", "yy")
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = when(has_variance, try_divide(xy, sqrt(xx * yy))).alias("correlation")
    corr_df = (
        long_df.withColumns(centred)
        .groupBy("route", "feature")
        .agg(pearson)
        .dropna(subset="correlation")
    )
    order = struct(
        -F.round("correlation", 6), col("feature").alias("top_feature"), "correlation"
    )
    return (
        corr_df.groupBy("route")
        .agg(F.min(order).alias("top"))
        .select("route", "top.top_feature", "top.correlation")
    )
