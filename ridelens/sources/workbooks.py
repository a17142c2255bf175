"""Bulk ingestion of timetable workbooks: each sheet is a route, each column a stop and each row a trip."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ridelens.functions.clock import DAY, format_time
from ridelens.layout import spread
from ridelens.sources import xlsx

# Published sheets have a title in row 1 and the stop names in row 2.
HEADER_ROW = 2

_UNPACKED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "route": pa.string(),
        "sheet_row": pa.int32(),
        "stop_idx": pa.int32(),
        "text": pa.string(),
        "is_number": pa.bool_(),
        "file_name": pa.string(),
        "problem": pa.string(),
    }
)


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.xlsx`` file under a folder as one row with the ``timetable_workbooks`` schema.

    ``workbook_id`` is a hash of the file's path, and ``published_at`` is its modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select(
        xxhash64("path").alias("workbook_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("published_at"),
        col("content").alias("xlsx_bytes"),
    )


def unpack_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse workbooks into one row per non-empty cell. A corrupt workbook yields one row with ``problem`` set."""
    partitioned_df = spread(
        workbooks.select("workbook_id", "file_name", "xlsx_bytes"), "workbook_id"
    )
    return partitioned_df.mapInArrow(
        _unpack_batches, from_arrow_schema(_UNPACKED_SCHEMA)
    )


def get_corrupt_workbooks(unpacked_df: DataFrame) -> DataFrame:
    """Return the workbooks that :func:`unpack_workbooks` failed to parse, with their error messages."""
    return unpacked_df.where(col("problem").isNotNull()).select(
        "workbook_id", "file_name", "problem"
    )


def workbook_cells(unpacked_df: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the cells below each stop name as ``timetable_cells`` plus ``workbook_id``. ``header_row`` is 1-based.

    Numbers in [0, 1) are fractions of a day and are formatted as ``HH:mm:ss``; other values are unchanged. Each window
    partition holds one column of one sheet, so its size is bounded by the xlsx row limit.
    """
    row = col("sheet_row")
    text = col("text")
    number = col("number")
    stop_name = F.max(when(row == header_row, text)).over(
        Window.partitionBy("workbook_id", "route", "stop_idx")
    )
    seconds = when(
        (number >= 0) & (number < 1), least(floor(number * DAY + 0.5), lit(DAY - 1))
    )
    return (
        unpacked_df.where(row >= header_row)
        .withColumn("number", when(col("is_number"), text.try_cast("double")))
        .withColumn("seconds", seconds)
        .withColumn("stop_name", stop_name)
        .where((row > header_row) & col("stop_name").isNotNull())
        .select(
            "workbook_id",
            "route",
            (row - (header_row + 1)).alias("trip_idx"),
            "stop_idx",
            "stop_name",
            coalesce(format_time(col("seconds")), text).alias("raw_time"),
        )
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook in zip(*batch.columns):
            workbook_id, file_name, content = (value.as_py() for value in workbook)
            try:
                rows = [
                    (workbook_id, *cell, None, None)
                    for cell in xlsx.iter_non_empty_cells(content)
                ]
            except xlsx.CORRUPT_FILE_ERRORS as error:
                rows = [
                    (
                        workbook_id,
                        None,
                        None,
                        None,
                        None,
                        None,
                        file_name,
                        f"{type(error).__name__}: {error}",
                    )
                ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_UNPACKED_SCHEMA)
