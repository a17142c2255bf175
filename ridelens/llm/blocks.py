"""Helpers for applying NumPy code to a DataFrame's text column in blocks of rows.

A block contains up to 256 KiB of text, or a single longer text. This keeps working arrays in the CPU cache and bounds
worker memory by the longest text rather than by the partition size.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridelens.llm.arrays import lengths_to_bounds

BLOCK_BYTES = 1 << 18

# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
_ROW_BYTES = 32


def sanitize_text(column: str) -> Column:
    """Sanitize a text column for Python, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(column).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate IDs. Sorts by ID, nulls last."""
    key = F.col(id_column)
    return F.struct(
        key.isNull().alias("unnamed"),
        key.alias("id"),
        xxhash64(F.col(text_column)).alias("content"),
    )


def block_slices(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    bounds = lengths_to_bounds(np.asarray(sizes) + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def map_text_blocks(
    df: DataFrame,
    text_column: str,
    schema_ddl: str,
    block_fn: Callable[..., Mapping[str, Any]],
    *extra_columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``block_fn`` to each block and add the columns declared in ``schema_ddl``, without a shuffle.

    ``block_fn`` receives a block of texts and the matching rows of ``extra_columns`` as Arrow arrays, and returns the
    output values keyed by field name. No other columns are serialized to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in block_slices(
                pc.binary_length(columns[0]).to_numpy(), block_bytes
            ):
                values = block_fn(*(column[block] for column in columns))
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = F.struct(
        *(
            col.alias(f"input_{i}")
            for i, col in enumerate([sanitize_text(text_column), *extra_columns])
        )
    )
    return with_struct_fields(
        df, arrow_udf(process_batches, schema)(inputs), schema.names
    )


def with_struct_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Expand a struct into columns, replacing any with the same names. Downstream filters don't re-evaluate it."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, struct)
        .drop(*names)
        .select("*", inline(array(temp_column)))
        .drop(temp_column)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
