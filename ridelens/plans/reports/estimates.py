"""Approximate aggregations for when exact counts over the full archive are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import sketches
from ridelens.operators.ranking import discrete_quantiles
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import read_rides
from ridelens.sources.sinks import store
from ridelens.sources.tables import Inputs
from ridelens.workspace import output_folder


def approx_unique_riders(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate distinct riders per route and day, week, month and overall, typically to within 1.2%.

    Overwrites ``rider_sketches`` with one sketch per route and day. Daily sketches are merged for longer periods.
    """
    daily_sketches = sketches.daily_rider_sketches(read_rides(spark, inputs))
    return sketches.roll_up_sketches(
        store(
            daily_sketches, f"{output_folder(spark, output, 'sketches')}/rider_sketches"
        )
    )


def approx_popularity_thresholds(
    spark: SparkSession, inputs: Inputs, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Return the daily popularity thresholds as discrete (non-interpolated) quantiles of session counts."""
    daily_counts = count_sessions(read_rides(spark, inputs), "route", "date")
    return discrete_quantiles(daily_counts, "sessions", "sessions", percentiles).toDF(
        "percent", "total_rows", "threshold"
    )


def approx_rider_frequency_quantiles(
    spark: SparkSession,
    inputs: Inputs,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of rides per rider on each route, to help choose the frequency band edges."""
    return sketches.frequency_quantiles(
        count_sessions(read_rides(spark, inputs), "route", "user_id"), percentiles
    )
