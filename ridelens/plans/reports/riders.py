"""Reports on rider frequency, transfers and usage profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelens.functions.labels import BAND_EDGES, DAYPART_EDGES
from ridelens.functions.numbers import percent
from ridelens.operators import profiles
from ridelens.operators.ranking import rank_descending
from ridelens.operators.riders import band_shares, rider_frequency, transfers
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import read_rides
from ridelens.sources.sinks import write_table
from ridelens.sources.tables import Inputs
from ridelens.workspace import materialize, output_folder


def rider_route_frequency(
    spark: SparkSession, inputs: Inputs, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Count rides per rider and route, and assign a frequency band."""
    return rider_frequency(read_rides(spark, inputs), ["route"], edges)


def frequency_band_shares(
    spark: SparkSession, inputs: Inputs, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Compute the share of each route's riders and sessions per frequency band (occasional, regular, frequent)."""
    return band_shares(rider_route_frequency(spark, inputs, edges), ["route"])


def rank_riders_by_usage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank riders by boardings in descending order, with their cumulative share of total ridership."""
    ranked = rank_descending(
        count_sessions(read_rides(spark, inputs), "user_id"), "sessions", "user_id"
    )
    cumulative_pct = percent(col("running_total"), col("grand_total"))
    return ranked.select(
        "user_id",
        "sessions",
        col("rank").alias("usage_rank"),
        cumulative_pct.alias("cumulative_pct"),
    )


def route_transfers(
    spark: SparkSession, inputs: Inputs, within_minutes: int = 90
) -> DataFrame:
    """Report transfers between routes, to identify where connections or a through route would help."""
    return transfers(read_rides(spark, inputs), within_minutes)


def rider_profiles(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    edges: Sequence[int] = DAYPART_EDGES,
) -> DataFrame:
    """Build the feature matrix for segmentation: each rider's boardings per route and per daypart.

    Routes are in code point order. Overwrites ``wide_profiles``, which has one column per route and daypart.
    """
    rides = read_rides(spark, inputs)
    routes = profiles.distinct_values(rides, "route")
    route_profiles = materialize(
        profiles.route_profiles(rides, routes, edges).drop("sessions")
    )
    write_table(
        profiles.expand_count_arrays(route_profiles, route=routes),
        f"{output_folder(spark, output, 'profiles')}/wide_profiles",
    )
    return route_profiles


def rider_stop_profiles(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count each rider's boardings per stop, zero-filled over all stops in code point order.

    Overwrites ``wide_profiles``, which has one column per route, daypart and stop.
    """
    rides = read_rides(spark, inputs)
    routes, stops = (
        profiles.distinct_values(rides, column) for column in ("route", "boarding_stop")
    )
    stop_profiles = materialize(profiles.stop_profiles(rides, stops))
    combined_profiles = profiles.with_stop_counts(
        profiles.route_profiles(rides, routes), stop_profiles
    )
    folder = output_folder(spark, output, "profiles")
    write_table(
        profiles.expand_count_arrays(combined_profiles, route=routes, stop=stops),
        f"{folder}/wide_profiles",
    )
    return stop_profiles
