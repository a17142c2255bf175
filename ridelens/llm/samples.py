"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64


def draw(key_column: str, seed: int) -> Column:
    """Hash the key and seed to a pseudorandom integer in [0, 2**63) that is independent of partitioning."""
    return shiftrightunsigned(xxhash64(key_column, lit(seed)), 1)


def is_sample_candidate(k: int, population_size: Column) -> Column:
    """Return whether a row's ``draw`` may be among the ``k`` smallest. About ``2 * k`` rows pass this filter."""
    return col("draw") / 2.0**63 * population_size < 2 * k + 50


def bottom_k_sample(df: DataFrame, k: int, population_size: int) -> DataFrame:
    """Return the ``k`` rows with the smallest ``draw``. Only candidates are shuffled, regardless of the task count."""
    return (
        df.filter(is_sample_candidate(k, lit(population_size))).orderBy("draw").limit(k)
    )
