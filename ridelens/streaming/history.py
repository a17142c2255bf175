"""History of the rows a stream has processed, stored in Parquet instead of the state store.

Deduplicating arbitrarily late data requires retaining every row, which would mean unbounded state on the executors.
A table partitioned by month and sorted by date lets each batch scan only the dates it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from ridelens.functions.dates import is_in_dates
from ridelens.joins import join_lookup
from ridelens.layout import collect_distinct_dates
from ridelens.operators.cleaning import RIDER_DAY
from ridelens.sources import files
from ridelens.sources.sinks import build_overwrite_writer


def store_and_load_history(taps: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write a batch of taps to the history and return it with earlier taps for the same rider, route and date.

    The ``batch`` column holds each row's batch ID. Replaying a batch overwrites only its own partitions.
    """
    spark = taps.sparkSession
    partition_cols = {"month": trunc("start_date", "month"), "batch": lit(batch_id)}
    sorted_df = taps.withColumns(partition_cols).sortWithinPartitions(
        *partition_cols, "start_date"
    )
    build_overwrite_writer(sorted_df, only_partitions=True).partitionBy(
        *partition_cols
    ).parquet(path)
    month_paths = [
        folder.rpartition("/")[0]
        for folder in files.glob_paths(spark, f"{path}/month=*/batch={batch_id}")
    ]
    if not month_paths:
        return sorted_df.limit(0)
    history_df = (
        spark.read.schema(sorted_df.schema)
        .option("basePath", path)
        .parquet(*month_paths)
    )
    batch_df = history_df.filter(col("batch") == batch_id)
    if batch_id == 0:
        return batch_df
    prior_df = history_df.filter(
        (col("batch") < batch_id)
        & is_in_dates("start_date", collect_distinct_dates(batch_df, "start_date"))
    )
    return batch_df.unionByName(
        join_lookup(
            prior_df, batch_df.select(*RIDER_DAY).distinct(), RIDER_DAY, "left_semi"
        )
    )
