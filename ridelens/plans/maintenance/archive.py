"""Jobs that append to the boarding archive and reassign its boarding stops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, month, trunc, year

from ridelens.functions.dates import is_in_dates
from ridelens.layout import collect_distinct_dates, spread
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules, clean_taps
from ridelens.operators.stops import (
    LEAD_MINUTES,
    assign_boarding_stop,
    match_departures,
)
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import read_departures
from ridelens.schemas import (
    BOARDING_COLUMNS,
    RAW_TAP_COLUMNS,
    TABLE_SCHEMAS,
    TAP_COLUMNS,
)
from ridelens.sources import files
from ridelens.sources.csv import csv_scan, finish_replacement, replace_csv
from ridelens.sources.sinks import write_table
from ridelens.sources.tables import Inputs, read_table, table_path
from ridelens.workspace import fingerprint, materialize, output_folder


def append_boarding_archive(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Append the export's cleaned taps, with their assigned stops, to ``archive`` exactly once.

    The archive is initialised from ``boardings`` and partitioned by year, month and load. Each load is identified by
    its export's content fingerprint and writes only its own partitions, so rerunning or resuming it is idempotent.
    Taps added by other loads are excluded, so an export may overlap or extend an earlier one.
    """
    path = f"{output_folder(spark, output, 'archive')}/archive"
    archived = read_table(spark, inputs, "boardings").withColumn(
        "origin", lit("archive")
    )
    raw_taps = read_table(spark, inputs, "fare_taps")

    def is_loaded(load_id: str) -> bool:
        return files.exists(spark, f"{path}/_loads/{load_id}")

    def write_load(df: DataFrame, load_id: str) -> None:
        partition_cols = {
            "year": year("start_date"),
            "month": month("start_date"),
            "load": lit(load_id),
        }
        write_table(
            df.withColumns(partition_cols),
            path,
            list(partition_cols),
            only_partitions=True,
        )
        files.write_json_file(
            spark,
            f"{path}/_loads/{load_id}",
            {"application": spark.sparkContext.applicationId},
        )

    def filter_new_taps(taps: DataFrame, load_id: str) -> DataFrame:
        if all(
            load_dir.endswith(load_id)
            for load_dir in files.glob_paths(spark, f"{path}/*/*/load=export-*")
        ):
            return taps
        taps = materialize(taps)
        months = collect_distinct_dates(
            taps.select(trunc("start_date", "month").alias("first_day")), "first_day"
        )
        target_df = spark.read.parquet(path).withColumn(
            "first_day", make_date("year", "month", lit(1))
        )
        loaded_taps = target_df.filter(
            is_in_dates("first_day", months) & ~col("load").isin("archive", load_id)
        )
        return materialize(taps.join(loaded_taps, list(TAP_COLUMNS), "left_anti"))

    if not is_loaded("archive"):
        write_load(archived, "archive")
    if not is_loaded(
        load_id := f"export-{raw_taps.agg(fingerprint(*RAW_TAP_COLUMNS)).first()[0]}"
    ):
        boardings = assign_boarding_stop(
            filter_new_taps(clean_taps(raw_taps, rules), load_id),
            read_departures(spark, inputs),
        )
        write_load(boardings.withColumn("origin", lit("new")), load_id)
    return spark.read.schema(archived.schema).parquet(path).select(*archived.columns)


def preview_stop_changes(
    spark: SparkSession, inputs: Inputs, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Dry-run the reassignment and count boardings by route, old stop and new stop; a null new stop means dropped."""
    archived = read_table(spark, inputs, "boardings").withColumnRenamed(
        "boarding_stop", "old_stop"
    )
    matched = match_departures(
        archived, read_departures(spark, inputs), lead_minutes, how="left"
    )
    return count_sessions(
        matched, "route", "old_stop", col("boarding_stop").alias("new_stop")
    )


def reassign_boarding_stops(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    in_place: bool = False,
    lead_minutes: int = LEAD_MINUTES,
) -> DataFrame:
    """Re-estimate every archived boarding's stop from the current timetable and safely replace the target CSV.

    The target is ``boardings`` in the output directory, copied on the first run, or the input CSV if ``in_place`` is
    set. Boardings with no matching departure are dropped. The previous version is kept as a backup, and the write is
    skipped if no rows would change.
    """
    path = (
        table_path(spark, inputs, "boardings")
        if in_place
        else f"{output_folder(spark, output, 'stops')}/boardings"
    )
    finish_replacement(spark, path)
    if not files.exists(spark, path):
        replace_csv(spread(read_table(spark, inputs, "boardings")), path)
    read_target = partial(
        csv_scan, spark, path, TABLE_SCHEMAS["boardings"], quoted_line_breaks=True
    )
    target_df = read_target().withColumn("old_stop", col("boarding_stop"))
    matched = match_departures(
        target_df, read_departures(spark, inputs), lead_minutes, how="left"
    )
    if not matched.filter("NOT old_stop <=> boarding_stop").isEmpty():
        replace_csv(
            matched.dropna(subset="boarding_stop").select(*BOARDING_COLUMNS), path
        )
    return read_target()
