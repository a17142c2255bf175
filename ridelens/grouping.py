"""High-cardinality aggregation with task sizes that stay bounded as the input grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when, xxhash64

from ridelens.sources import files

TASK_BYTES_SETTING = "spark.ridelens.inputBytesPerTask"
DEFAULT_TASK_BYTES = 4 << 20

_MAX_SAMPLED_FILES = 200
# Approximate size of a tap or boarding record in Parquet.
_ROW_BYTES = 8
_SAMPLED_ROWS_PER_TASK = 200
_SUBKEY = "_subkey"

Transform = Callable[[DataFrame], DataFrame]


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce: Transform,
    prepare: Transform = lambda df: df,
    ranged: bool = False,
    reduce_small_groups: Transform | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Compute ``reduce(prepare(df))``. All rows in a ``reduce`` group must have the same values for ``keys``.

    Spark runs a partial aggregation before shuffling. When most groups have a single row, this saves nothing and each
    task holds its entire split in memory. Large inputs are therefore repartitioned into fixed-size tasks before being
    reduced. Only hot keys, which would fill a task on their own, still use map-side aggregation. They are detected from
    a sample taken before the per-row work in ``prepare``. Set ``ranged`` to use range partitioning.
    ``reduce_small_groups`` is a cheaper equivalent of ``reduce``, used where no group can be very large.

    If all rows in a group also share a ``split_by`` value, hot keys are further partitioned by that column, and only
    its hot values use map-side aggregation. Also grouping by :func:`get_subkey_columns` then avoids an extra shuffle.
    """
    prepared_df = prepare(df)
    num_tasks = estimate_task_count(df)
    if not num_tasks:
        return reduce(prepared_df)

    def shuffle_and_reduce(part_df: DataFrame) -> DataFrame:
        shuffled_df = (
            part_df.repartitionByRange(num_tasks, *keys)
            if ranged
            else part_df.repartition(num_tasks, *keys)
        )
        return (reduce_small_groups or reduce)(shuffled_df)

    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * _ROW_BYTES / _get_bytes_per_task(df))
    hot_key_hashes = _find_hot_keys(
        prepare(df.sample(fraction, seed=0)), key_hash, num_tasks
    )
    if not hot_key_hashes:
        return shuffle_and_reduce(prepared_df)
    is_hot_key = key_hash.isin(hot_key_hashes)
    if not split_by:
        return shuffle_and_reduce(prepared_df.filter(~is_hot_key)).unionByName(
            reduce(prepared_df.filter(is_hot_key))
        )

    def with_subkey(part_df: DataFrame) -> DataFrame:
        return prepare(part_df).withColumn(_SUBKEY, when(is_hot_key, col(split_by)))

    return reduce_by_key(
        df, [*keys, _SUBKEY], reduce, with_subkey, ranged, reduce_small_groups
    ).drop(_SUBKEY)


def get_subkey_columns(df: DataFrame) -> list[str]:
    """Return the subkey column added by :func:`reduce_by_key` to split hot keys, or an empty list if absent."""
    return [_SUBKEY] if _SUBKEY in df.columns else []


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from input file sizes. Return ``None`` if at most one task per core is needed."""
    num_tasks = math.ceil(_estimate_input_bytes(df) / _get_bytes_per_task(df))
    return (
        num_tasks
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large DataFrame into fixed-size tasks before a join or aggregation. Assumes no hot keys."""
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def _get_bytes_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _find_hot_keys(sample_df: DataFrame, key: Column, max_keys: int) -> list[int]:
    counts_df = (
        sample_df.groupBy(key.alias("key"))
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_TASK)
    )
    return [row.key for row in counts_df.orderBy(desc("count"), "key").take(max_keys)]


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size of the input files, extrapolating from a sample when there are many."""
    paths = sorted(df.inputFiles())
    if not paths:
        return 0
    sampled_paths = paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    return len(paths) * fmean(
        files.size(df.sparkSession, unquote(path)) for path in sampled_paths
    )
