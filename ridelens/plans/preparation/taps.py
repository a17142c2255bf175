"""Clean the fare export and report on dropped records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridelens.grouping import reduce_by_key
from ridelens.operators import cleaning, funnel
from ridelens.operators.cleaning import MIXED_SPELLINGS, STANDARD_RULES, CleaningRules
from ridelens.plans.inputs import read_weather
from ridelens.schemas import CLEAN_TAPS
from ridelens.session import run_concurrently
from ridelens.sources.csv import csv_scan, csv_sink
from ridelens.sources.sinks import store
from ridelens.sources.tables import Inputs, read_malformed_taps, read_table
from ridelens.workspace import output_folder


class UnreadableTapError(ValueError):
    """Raised in strict mode for a malformed line or an unparseable tap date or time."""


def clean_fare_taps(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    strict: bool = False,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Filter to complete taps within service hours, Monday to Saturday, and deduplicate rapid repeat taps.

    Overwrites ``clean_taps`` (CSV) and ``quarantine``, which holds taps with an unparseable date or time and, for CSV
    exports, each malformed ``line``. If ``strict``, any such record fails the job before ``clean_taps`` is written.
    """
    folder = output_folder(spark, output, "clean-taps")
    raw_taps = read_table(spark, inputs, "fare_taps")

    def write_quarantine() -> DataFrame:
        rejected = cleaning.find_unparseable_taps(raw_taps, rules).withColumn(
            "line", lit(None).cast("string")
        )
        if (lines := read_malformed_taps(spark, inputs)) is not None:
            malformed = lines.withColumn("reason", lit("malformed line"))
            rejected = rejected.unionByName(malformed, allowMissingColumns=True)
        return store(rejected, f"{folder}/quarantine")

    def write_clean_taps() -> None:
        csv_sink(cleaning.clean_taps(raw_taps, rules), f"{folder}/clean_taps")

    if not strict:
        run_concurrently(spark, write_clean_taps, write_quarantine)
    elif tap := write_quarantine().first():
        parse_message = f"Tap {tap.object_id} has an {tap.reason} ({tap.start_date!r}, {tap.start_time!r})"
        error_message = (
            parse_message if tap.line is None else f"The line {tap.line!r} is malformed"
        )
        raise UnreadableTapError(f"{error_message}; see {folder}/quarantine")
    else:
        write_clean_taps()
    return csv_scan(spark, f"{folder}/clean_taps", CLEAN_TAPS, quoted_line_breaks=True)


def standardise_tap_export(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = MIXED_SPELLINGS,
) -> DataFrame:
    """Parse an export with mixed date and time formats, and flag the taps that pass cleaning.

    Overwrites ``taps``, which also retains each tap's original strings.
    """
    parsed_taps = cleaning.standardise_taps(
        read_table(spark, inputs, "fare_taps"), rules
    )
    return store(parsed_taps, f"{output_folder(spark, output, 'standard-taps')}/taps")


def repeat_tap_bursts(
    spark: SparkSession, inputs: Inputs, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """List the bursts of repeat taps that cleaning deduplicates, with each burst's length and retained tap."""
    raw_taps = read_table(spark, inputs, "fare_taps")
    find_bursts = partial(cleaning.repeat_bursts, gap_seconds=rules.repeat_seconds)
    return reduce_by_key(
        raw_taps,
        cleaning.ROUTE_DAY,
        find_bursts,
        partial(cleaning.valid_taps, rules=rules),
        split_by="user_id",
    )


def tap_loss_funnel(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Count how many raw taps each preparation rule removes, and how many reach the enriched table.

    Overwrites ``removed_taps`` with the ID and outcome of every removed tap.
    """
    raw_taps = read_table(spark, inputs, "fare_taps")
    cells = read_table(spark, inputs, "timetable_cells")
    outcomes = funnel.tap_outcomes(raw_taps, cells, read_weather(spark, inputs), rules)
    path = f"{output_folder(spark, output, 'tap-funnel')}/removed_taps"
    removed_taps = store(outcomes.filter(col("outcome") != funnel.KEPT), path)
    return funnel.loss_funnel(raw_taps, removed_taps)
