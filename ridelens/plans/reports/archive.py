"""Data profiling reports for the boarding archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import archive
from ridelens.sources.tables import Inputs, read_table


def ridership_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the archive's row count, distinct route, rider and session counts, and time range."""
    return archive.summarize_coverage(read_table(spark, inputs, "boardings"))


def first_and_last_boardings(
    spark: SparkSession, inputs: Inputs, count: int = 11
) -> DataFrame:
    """Return the first and last boardings of each route, to inspect where its records begin and end."""
    return archive.get_first_and_last_boardings(
        read_table(spark, inputs, "boardings"), count
    )


def repeated_session_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate sessions, distinguishing exact duplicate rows from reused session IDs."""
    return archive.find_duplicate_sessions(read_table(spark, inputs, "boardings"))


def distinct_boardings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate the archive on all columns and return each distinct row with its occurrence count."""
    return archive.distinct_rows(read_table(spark, inputs, "boardings"))
