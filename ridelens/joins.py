"""Joins between a large DataFrame and a lookup table whose size is only known at runtime."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ridelens.grouping import repartition_if_large
from ridelens.workspace import materialize_measuring

BROADCAST_LIMIT_SETTING = "spark.ridelens.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_MAX_SALTS = 1000
# A stream's hot keys aren't known in advance, so every key is salted with a small number of salts.
_STREAM_SALTS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unique_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (``inner``, ``left``, ``left_semi`` or ``left_anti``), handling skewed keys.

    The lookup is materialized once and its size is estimated. If it fits the broadcast limit, it is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled and hot keys are salted. Set ``unique_rows`` to skip hot key
    detection when the join keys are unique in ``df``.
    """
    lookup_df, metrics = materialize_measuring(
        lookup_df, size=F.sum(_estimate_row_bytes(lookup_df))
    )
    if (metrics["size"] or 0) <= _get_broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    if unique_rows:
        return repartition_if_large(df, keys).join(
            lookup_df.hint("merge"), list(keys), how
        )
    return _salted_join(df, lookup_df, keys, how)


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes.

    The default is lower on small heaps because the driver holds several copies of a broadcast while building it.
    """
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_LIMIT_SETTING, str(min(DEFAULT_BROADCAST_LIMIT, heap_bytes // 16))
        )
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_salts = min(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2),
        _MAX_SALTS,
    )
    key_hash = xxhash64(
        *(col(key).cast(df.schema.toNullable()[key].dataType) for key in keys)
    )
    if df.isStreaming:
        salts_per_key = lit(min(num_salts, _STREAM_SALTS))
    else:
        # Returns at most `num_salts` hashes, including every key with more than one task's share of the rows.
        hot_key_hashes = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], support=1 / num_salts)
            .first()[0]
        )
        salts_per_key = when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
    # Salting by partition ID also distributes exact duplicates and, unlike a random salt, is stable on task retries.
    salt = spark_partition_id() % salts_per_key
    salt_column = f"salt_{uuid.uuid4().hex}"
    replicated_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        df.withColumn(salt_column, salt)
        .join(replicated_df.hint("merge"), [*keys, salt_column], how)
        .drop(salt_column)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's memory footprint in a hash table."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(cast(`{name}` AS string)), 0)")
    return expr(" + ".join(size_exprs))
