"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

# 2**13 HyperLogLog buckets take at most 8 KiB and have a standard error of about 1.2%.
SKETCH_PRECISION = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_rider_sketches(
    rides: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return the exact session count and a mergeable HyperLogLog sketch of riders per route and date."""
    return rides.groupBy("route", "date").agg(
        count("*").alias("sessions"),
        hll_sketch_agg("user_id", precision).alias("rider_sketch"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into sessions and approximate riders per route by ``day``, ``week``, ``month`` and ``all``."""
    daily_df = sketches.selectExpr(
        "route", "'day' AS grain", "string(date) AS period", "sessions", "rider_sketch"
    )
    rollup_df = (
        sketches.selectExpr(
            "*",
            "stack(3, 'week', string(weekofyear(date)), 'month', string(month(date)), 'all', 'all') AS (grain, period)",
        )
        .groupBy("route", "grain", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_union_agg("rider_sketch").alias("rider_sketch"),
        )
    )
    estimate = hll_sketch_estimate("rider_sketch")
    return (
        daily_df.unionByName(rollup_df)
        .withColumn("approx_riders", estimate)
        .drop("rider_sketch")
    )


def frequency_quantiles(frequency: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of ``rides`` per rider, with one row per route and percentile."""
    estimates = percentile_approx(
        "sessions", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        frequency.groupBy("route")
        .agg(
            count("*").alias("riders"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("route", "riders", explode("estimates").alias("percent", "rides"))
        .select("route", "percent", "riders", "rides")
    )
