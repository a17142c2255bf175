"""Incremental updates to the stored timetable from newly published editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ridelens.joins import join_lookup
from ridelens.operators.timetable import (
    TIMETABLE_COLUMNS,
    latest_editions,
    normalise_departure_times,
    timed_cells,
)
from ridelens.sources import files
from ridelens.sources.ledger import Ledger
from ridelens.sources.sinks import timetable_sink
from ridelens.sources.tables import Inputs, read_table
from ridelens.sources.workbooks import HEADER_ROW, unpack_workbooks, workbook_cells
from ridelens.workspace import materialize, output_folder


def upsert_route_timetables(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Overwrite each route's partition in ``timetable`` with its latest published sheet.

    The table is initialised from the current cells. Only routes with an edition newer than the stored one are
    overwritten, so workbooks can arrive out of order, and an unreadable workbook changes nothing. Processed workbooks
    are recorded in ``opened_workbooks`` at the end of each run and skipped by later runs.
    """
    output_dir = output_folder(spark, output, "timetable")
    key_cols = ["workbook_id", "published_at"]
    path = f"{output_dir}/timetable"
    ledger = Ledger(spark, f"{output_dir}/opened_workbooks")
    workbooks = ledger.without_entered(
        read_table(spark, inputs, "timetable_workbooks"), key_cols
    )
    initial_cells = timed_cells(
        normalise_departure_times(read_table(spark, inputs, "timetable_cells"))
    ).withColumns(
        {
            "workbook_id": lit(None).cast("bigint"),
            "published_at": lit(None).cast("timestamp_ntz"),
        }
    )
    if not files.is_complete(spark, path):
        timetable_sink(initial_cells, path)

    def read_target() -> DataFrame:
        return spark.read.schema(initial_cells.schema).parquet(path)

    def parse_workbooks(df: DataFrame) -> DataFrame:
        return timed_cells(
            normalise_departure_times(workbook_cells(unpack_workbooks(df), header_row))
        )

    if workbooks.isEmpty():
        return read_target().select(*TIMETABLE_COLUMNS, "workbook_id")
    edition = struct("published_at", "workbook_id")
    current_editions = read_target().groupBy("route").agg(F.max(edition).alias("held"))
    candidates = latest_editions(parse_workbooks(workbooks), workbooks).join(
        current_editions, "route", "left"
    )
    newer_editions = materialize(
        candidates.filter(col("held").isNull() | (edition > col("held"))).drop("held")
    )
    if not newer_editions.isEmpty():
        # Reparsing the few selected workbooks is far cheaper than persisting the cells of every workbook.
        selected_workbooks = join_lookup(
            workbooks,
            newer_editions.select("workbook_id"),
            ["workbook_id"],
            "left_semi",
        )
        cells = join_lookup(
            parse_workbooks(selected_workbooks),
            newer_editions,
            ["route", "workbook_id"],
        )
        timetable_sink(
            cells.select(*initial_cells.columns), path, only_given_routes=True
        )
    ledger.enter(workbooks.select(*key_cols))
    return read_target().select(*TIMETABLE_COLUMNS, "workbook_id")
