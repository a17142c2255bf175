"""Infer boarding stops for fare taps and assess the quality of the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import editions, stops
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules
from ridelens.operators.stops import LEAD_MINUTES
from ridelens.operators.timetable import normalise_departure_times, timed_cells
from ridelens.operators.usage import sessions_and_riders
from ridelens.plans.inputs import read_clean_taps, read_departures
from ridelens.plans.preparation.timetables import convert_timetable_workbooks
from ridelens.schemas import BOARDING_COLUMNS
from ridelens.sources.sinks import store
from ridelens.sources.tables import Inputs, read_table
from ridelens.workspace import output_folder


def infer_boarding_stops(
    spark: SparkSession,
    inputs: Inputs,
    lead_minutes: int = LEAD_MINUTES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Assign each cleaned tap the stop of its route's first departure at least ``lead_minutes`` clock minutes later."""
    return _load_matched_taps(spark, inputs, lead_minutes, rules).select(
        *BOARDING_COLUMNS
    )


def stop_boardings(
    spark: SparkSession,
    inputs: Inputs,
    lead_minutes: int = LEAD_MINUTES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate boardings by route and stop, inferred directly from the raw taps and the timetable."""
    return stops.stop_usage(_load_matched_taps(spark, inputs, lead_minutes, rules))


def scheduled_trip_loads(
    spark: SparkSession,
    inputs: Inputs,
    lead_minutes: int = LEAD_MINUTES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the passenger load of each route's scheduled trips, including empty trips."""
    return stops.trip_loads(
        _load_matched_taps(spark, inputs, lead_minutes, rules),
        read_table(spark, inputs, "timetable_cells"),
    )


def boarding_wait_quartiles(
    spark: SparkSession,
    inputs: Inputs,
    lead_minutes: int = LEAD_MINUTES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Compute tap-to-departure wait quartiles per route and hour. Long waits indicate unreliable stop inference."""
    return stops.wait_quartiles(_load_matched_taps(spark, inputs, lead_minutes, rules))


def unscheduled_route_taps(
    spark: SparkSession, inputs: Inputs, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """List route names, including misspellings, whose taps get no stop because no timetable sheet matches."""
    cells = read_table(spark, inputs, "timetable_cells")
    unmatched_taps = stops.unscheduled_routes(
        read_clean_taps(spark, inputs, rules), cells
    )
    return unmatched_taps.groupBy("route").agg(
        *sessions_and_riders(),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    )


def _load_matched_taps(
    spark: SparkSession, inputs: Inputs, lead_minutes: int, rules: CleaningRules
) -> DataFrame:
    return stops.match_departures(
        read_clean_taps(spark, inputs, rules),
        read_departures(spark, inputs),
        lead_minutes,
    )


def match_taps_to_editions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    lead_minutes: int = LEAD_MINUTES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Infer each cleaned tap's stop from the timetable edition valid for its route at the time of the tap.

    Taps before a route's first edition fall back to the current timetable, with a null ``workbook_id``. Overwrites
    ``editions`` (validity periods), ``boarding_stops`` and the outputs of ``convert_timetable_workbooks``.
    """
    folder = output_folder(spark, output, "edition-stops")
    published_timetables = convert_timetable_workbooks(spark, inputs, folder)
    validity_periods = editions.edition_validity_periods(
        published_timetables, read_table(spark, inputs, "timetable_workbooks")
    )
    taps = editions.with_edition(
        read_clean_taps(spark, inputs, rules),
        store(validity_periods, f"{folder}/editions"),
    )
    current_timetable = timed_cells(
        normalise_departure_times(read_table(spark, inputs, "timetable_cells"))
    )
    timetables = published_timetables.unionByName(
        current_timetable, allowMissingColumns=True
    )
    return store(
        editions.match_edition_departures(taps, timetables, lead_minutes),
        f"{folder}/boarding_stops",
    )
