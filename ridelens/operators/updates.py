"""Incremental processing of new, late and corrected taps that arrive after an export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ridelens.functions.dates import is_in_dates, try_parse_date
from ridelens.grouping import reduce_by_key, repartition_if_large
from ridelens.joins import join_lookup
from ridelens.layout import collect_distinct_dates
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules, clean_taps
from ridelens.schemas import RAW_TAP_COLUMNS

ADDED, REMOVED = "added", "removed"


def latest_versions(taps: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently received record per ``object_id``, breaking ties by highest ``update_id``.

    Exported rows have no ``received_at`` or ``update_id``, so any update supersedes them. Using an aggregate combines
    duplicates before the shuffle, however often a tap is resent, and also supports streaming DataFrames.
    """
    value_cols = [name for name in RAW_TAP_COLUMNS if name != "object_id"]
    latest = F.max(struct("received_at", "update_id", *value_cols)).alias("latest")
    return (
        taps.groupBy("object_id")
        .agg(latest, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            "object_id",
            *(f"latest.{name}" for name in (*value_cols, "update_id", "received_at")),
            *aggregates,
        )
    )


def with_date(taps: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Add a parsed ``date`` column for partitioning raw taps. Unparseable dates become null."""
    return taps.withColumn(
        "date", try_parse_date(col("start_date"), rules.date_formats)
    )


def apply_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each updated tap into the export, keyed on ``object_id``."""
    unchanged = join_lookup(
        raw,
        updates.select("object_id").distinct(),
        ["object_id"],
        "left_anti",
        unique_rows=True,
    )
    return unchanged.unionByName(
        reduce_by_key(updates, ["object_id"], latest_versions).select(*RAW_TAP_COLUMNS)
    )


def get_affected_dates(
    dated_taps: DataFrame, updates: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> list[date]:
    """Return the dates of all versions of the updated taps, including exported ones (dated by :func:`with_date`).

    IDs increase over time and corrections target recent taps, so filtering on the ID range skips most export files.
    """
    updated_ids = updates.select("object_id").distinct()
    in_range = dated_taps.filter(
        col("object_id").between(
            *updates.agg(F.min("object_id"), F.max("object_id")).first()
        )
    )
    exported_dates = join_lookup(
        in_range, updated_ids, ["object_id"], "left_semi", unique_rows=True
    ).select("date")
    return collect_distinct_dates(
        exported_dates.union(with_date(updates, rules).select("date")).dropna(), "date"
    )


def filter_taps_by_dates(dated_taps: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the raw taps for ``dates``. Partition pruning applies if they are partitioned by date."""
    return dated_taps.filter(is_in_dates("date", dates)).select(*RAW_TAP_COLUMNS)


def reclean_dates(
    dated_taps: DataFrame,
    updates: DataFrame,
    dates: Sequence[date],
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Apply updates and clean the taps for ``dates``. Deduplication never spans dates, so no others are needed."""
    return clean_taps(
        apply_updates(filter_taps_by_dates(dated_taps, dates), updates), rules
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows found in only one of two duplicate-free tables, with ``change`` set to ``removed`` or ``added``."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    return (
        repartition_if_large(signed, after.columns)
        .groupBy(*after.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
        .select(
            when(col("_sign") > 0, ADDED).otherwise(REMOVED).alias("change"),
            *after.columns,
        )
    )


def usage_changes(
    stored: DataFrame, recomputed: DataFrame, exported: DataFrame
) -> DataFrame:
    """Return route days whose recomputed counts differ from the stored ones. Days with no taps left get null counts."""
    join_keys = ["route", "date"]
    stored_counts = stored.select(
        *join_keys, struct("sessions", "riders").alias("held")
    )
    return (
        recomputed.join(stored_counts, join_keys, "full")
        .filter(~struct("sessions", "riders").eqNullSafe(col("held")))
        .drop("held")
        .join(exported.select(*join_keys, "sessions_before"), join_keys, "left")
        .fillna(0, ["sessions_before"])
    )
