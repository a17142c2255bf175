"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lower, shiftright, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "RIDELENS_LOCAL_DIR"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, and use it as the checkpoint directory if none is set.

    The folder must be configured except in local mode, where it falls back to the ``RIDELENS_LOCAL_DIR``
    environment variable and then to a folder under Spark's warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/ridelens-work"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path for the job under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame with :func:`materialize` and return it with the requested global aggregates."""
    checkpointed_df = materialize(rows)
    return (
        checkpointed_df,
        checkpointed_df.agg(*(expr.alias(name) for name, expr in measures.items()))
        .collect()[0]
        .asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression for a short content hash, independent of row order and partitioning."""
    row_hash = xxhash64(*columns)
    # Duplicate rows cancel out in the XOR, so the sum distinguishes datasets that differ in their duplicates.
    aggregates = (count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 48)))
    return lower(F.hex(xxhash64(*aggregates)))
