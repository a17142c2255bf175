"""Helpers that control partitioning and physical execution without changing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CALENDAR_DAYS = date.max.toordinal()


def with_columns_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once.

    Spark inlines a projected expression into every downstream filter that references it, so a date would be reparsed
    for each predicate. Emitting the values from a generator prevents this inlining.
    """
    passthrough = [f"`{name}`" for name in df.columns if name not in exprs]
    return df.select(
        *passthrough,
        inline(array(struct(*(expr.alias(name) for name, expr in exprs.items())))),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def choose_partition_count(
    spark: SparkSession, num_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Choose a partition count for repeatedly scanned data: one per core, subject to the rows-per-task bounds.

    Do not use this for MLlib training data; see ``repartition_deterministically`` in ``operators.splits``.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(parallelism, math.ceil(num_rows / fewest_rows)),
        math.ceil(num_rows / most_rows),
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model or date list. Raise rather than truncate if it exceeds ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"There are more than {limit} {description}, which is more than this job can hold in memory"
        )
    return rows


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The result is bounded by the number of valid dates."""
    return sorted(
        row[0]
        for row in collect_bounded(df.select(column).distinct(), CALENDAR_DAYS, "dates")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local data, such as model parameters, using Arrow so scans need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
