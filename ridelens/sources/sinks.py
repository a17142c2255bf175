"""Parquet sinks for full tables, individual partitions and tables partitioned by route."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    regexp_replace,
    substring,
    xxhash64,
)

from ridelens.grouping import estimate_task_count
from ridelens.session import run_concurrently

ROUTE_PARTITION_COLUMN = "route_folder"


def build_overwrite_writer(
    rows: DataFrame, only_partitions: bool = False
) -> DataFrameWriter:
    """Build a writer for a full or dynamic partition overwrite, with ``_SUCCESS`` markers enabled."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    only_partitions: bool = False,
) -> None:
    """Overwrite a Parquet table, or only the partitions present in ``rows`` if ``only_partitions`` is set.

    Partitioned data is rebalanced first, so small partitions produce one file and skewed ones are split across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    build_overwrite_writer(rows, only_partitions).partitionBy(*partition_by).parquet(
        path
    )


def write_range_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str], split_by: Sequence[str]
) -> None:
    """Like :func:`write_table`, for a partitioned table with roughly the same row count as its source files.

    Each task sorts all of its output, so large tables are repartitioned into fixed-size ranges. Small partitions share
    a range, and larger ones are split on the ``split_by`` columns, which must distinguish rows within a partition.
    """
    if num_tasks := estimate_task_count(rows):
        sort_columns = (*partition_by, *split_by)
        sorted_df = rows.repartitionByRange(
            num_tasks, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        build_overwrite_writer(sorted_df).partitionBy(*partition_by).parquet(path)
    else:
        write_table(rows, path, partition_by)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently with :func:`store`, each to a subdirectory named after the table."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(store, rows, f"{folder}/{name}") for name, rows in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def route_folder(route: Column) -> Column:
    """Build a path-safe partition value for a route, with a hash suffix to avoid collisions between similar names."""
    slug = substring(regexp_replace(route, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat_ws("_", slug, lower(F.hex(xxhash64(route))))


def timetable_sink(
    cells: DataFrame, path: str, only_given_routes: bool = False
) -> DataFrame:
    """Overwrite a table partitioned by route, or only the given routes' partitions, and read it back.

    The exact route name is kept as a data column because long, empty or accented directory names are not portable.
    """
    write_table(
        cells.withColumn(ROUTE_PARTITION_COLUMN, route_folder(col("route"))),
        path,
        [ROUTE_PARTITION_COLUMN],
        only_given_routes,
    )
    return (
        cells.sparkSession.read.schema(cells.schema)
        .parquet(path)
        .drop(ROUTE_PARTITION_COLUMN)
    )
