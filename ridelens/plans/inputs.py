"""Shared readers that load and preprocess the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules, clean_taps
from ridelens.operators.selection import filter_by_months
from ridelens.operators.series import route_days
from ridelens.operators.timetable import normalise_departure_times, resolve_departures
from ridelens.operators.usage import to_rides
from ridelens.operators.weather import prepare_weather
from ridelens.sources.tables import Inputs, read_table

# The two busiest routes, used as defaults by single-route and route-pair reports.
MAIN_ROUTE = "41S Tarnwick"
SECOND_ROUTE = "41N Quillmere"


def read_rides(
    spark: SparkSession, inputs: Inputs, months: Sequence[int] | None = None
) -> DataFrame:
    """Read rides from the boarding archive, optionally filtered to the given months of any year."""
    return filter_by_months(
        to_rides(read_table(spark, inputs, "boardings", months)), months
    )


def read_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read and prepare the daily weather."""
    return prepare_weather(read_table(spark, inputs, "daily_weather"))


def read_route_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return archived session counts and weather per route and date."""
    return route_days(read_rides(spark, inputs), read_weather(spark, inputs))


def read_clean_taps(
    spark: SparkSession, inputs: Inputs, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Read and clean the fare export."""
    return clean_taps(read_table(spark, inputs, "fare_taps"), rules)


def read_departures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the current timetable and resolve it to one stop per route and departure time."""
    # Repartition by route once: every step up to the stop lookup works within a route, so they share this shuffle.
    return resolve_departures(
        normalise_departure_times(
            read_table(spark, inputs, "timetable_cells").repartition("route")
        )
    )
