"""Profiling and data quality checks for the boarding archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    row_number,
    when,
)

from ridelens.functions.dates import date_label, is_in_dates, duration_parts
from ridelens.joins import join_lookup
from ridelens.layout import collect_distinct_dates
from ridelens.operators.usage import count_sessions
from ridelens.schemas import BOARDING_COLUMNS
from ridelens.workspace import materialize

_RECORD_ORDER = ("start_date", "start_time", "session_id", "user_id", "boarding_stop")


def distinct_rows(boardings: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return boardings.groupBy(*BOARDING_COLUMNS).agg(count("*").alias("copies"))


def summarize_coverage(boardings: DataFrame) -> DataFrame:
    """Return one row with the row count, date range and distinct counts of rows, routes, riders and sessions.

    Each distinct count scans only its own column. A combined aggregation would shuffle every row once per count.
    """

    def count_distinct(column: str) -> Column:
        return boardings.agg(F.count_distinct(column)).scalar()

    first_date = col("first_date")
    last_date = col("last_date")
    return (
        distinct_rows(boardings)
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("total_rows"),
            count("*").alias("distinct_rows"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
        .select(
            "total_rows",
            "distinct_rows",
            count_distinct("route").alias("routes"),
            count_distinct("user_id").alias("riders"),
            count_distinct("session_id").alias("unique_sessions"),
            date_label(first_date).alias("first_date"),
            date_label(last_date).alias("last_date"),
            *(
                part.alias(name)
                for name, part in duration_parts(
                    datediff(last_date, first_date)
                ).items()
            ),
        )
    )


def get_first_and_last_boardings(boardings: DataFrame, limit: int) -> DataFrame:
    """Return each route's earliest and latest ``limit`` rows, with ``side`` (first or last) and rank (``place``).

    Daily counts identify the candidate dates, so only those dates are read in full and sorted. Spark keeps the top
    ``limit`` rows per route in each task before the shuffle, which bounds the work even if a date is heavily skewed.
    """
    daily_counts = count_sessions(boardings, "route", "start_date")
    directions = {"first": asc, "last": desc}
    for side, direction in directions.items():
        running_total = F.sum("sessions").over(
            Window.partitionBy("route").orderBy(direction("start_date"))
        )
        daily_counts = daily_counts.withColumn(
            f"holds_{side}", running_total - col("sessions") < limit
        )
    candidate_dates = materialize(daily_counts.filter("holds_first OR holds_last"))
    pruned_boardings = boardings.filter(
        is_in_dates("start_date", collect_distinct_dates(candidate_dates, "start_date"))
    )
    candidates = join_lookup(pruned_boardings, candidate_dates, ["route", "start_date"])

    def get_top_rows(side: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("route").orderBy(*map(directions[side], _RECORD_ORDER))
        )
        ranked = (
            candidates.filter(f"holds_{side}")
            .withColumn("place", rank)
            .filter(col("place") <= limit)
        )
        return ranked.select(lit(side).alias("side"), "place", *BOARDING_COLUMNS)

    return get_top_rows("first").unionByName(get_top_rows("last"))


def find_duplicate_sessions(boardings: DataFrame) -> DataFrame:
    """Find duplicate session ids and classify them as ``copied`` (identical rows), ``reused`` (distinct) or ``both``.

    Most sessions occur once, so a count by id filters them out before the more expensive distinct counts.
    """
    duplicate_ids = (
        count_sessions(boardings, "session_id")
        .filter(col("sessions") > 1)
        .select("session_id")
    )
    n_total = col("total_rows")
    n_distinct = col("distinct_rows")
    return (
        distinct_rows(
            join_lookup(boardings, duplicate_ids, ["session_id"], "left_semi")
        )
        .groupBy("session_id")
        .agg(
            F.sum("copies").alias("total_rows"),
            count("*").alias("distinct_rows"),
            F.count_distinct("user_id").alias("riders"),
            F.count_distinct("route").alias("routes"),
        )
        .withColumn(
            "kind",
            when(n_distinct == 1, "copied")
            .when(n_distinct == n_total, "reused")
            .otherwise("both"),
        )
    )
