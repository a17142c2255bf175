"""Ranks, running totals and quantiles computed without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile,
    row_number,
    spark_partition_id,
)

from ridelens.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)


def rank_descending(rows: DataFrame, count: str, tiebreak: str) -> DataFrame:
    """Add ``rank``, ``running_total`` and ``grand_total``, ordering by ``count`` descending, then ``tiebreak``.

    Rows are range-partitioned on both sort keys, so even a long run of equal counts is split. Each partition is ranked
    independently, then offset by the totals of the preceding partitions. Only one totals row per partition is collected.
    """
    sort_keys = (desc(count), asc(tiebreak))
    partitioned_df = materialize(
        rows.repartitionByRange(*sort_keys).withColumn("_range", spark_partition_id())
    )
    totals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range")
        .agg(F.count("*"), F.sum(count))
        .collect()
    }
    sizes, sums = zip(
        *(
            totals.get(partition_id, (0, 0))
            for partition_id in range(max(totals, default=0) + 1)
        )
    )

    def get_partition_offset(amounts: Sequence[int]) -> Column:
        return expr(
            f"array({', '.join(f'{offset}L' for offset in accumulate(amounts, initial=0))})[_range]"
        )

    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumns(
        {
            "rank": get_partition_offset(sizes) + row_number().over(window),
            "running_total": get_partition_offset(sums) + F.sum(count).over(window),
            "grand_total": lit(sum(sums)).cast("bigint"),
        }
    ).drop("_range")


def exact_quantiles(
    value_col: str,
    probabilities: Sequence[float] = QUARTILES,
    weight: str | None = None,
) -> Column:
    """Return an aggregate expression for an array of linearly interpolated quantiles, with ``weight`` as row frequency.

    Memory scales with the number of distinct values rather than rows. This suits low-cardinality data such as seconds
    of the day, daily readings and group sizes (n rows yield at most sqrt(2n) distinct group sizes).
    """
    return percentile(value_col, list(probabilities), col(weight) if weight else 1)


def discrete_quantiles(
    rows: DataFrame, value_col: str, weight: str, percents: Sequence[int]
) -> DataFrame:
    """For each ``percent``, return the ``total`` weight and the lowest value whose cumulative weight reaches that share.

    The windows hold one row per distinct value, so memory scales as in :func:`exact_quantiles`.
    """
    histogram = rows.groupBy(value_col).agg(F.sum(weight).alias("_weight"))
    window = Window.partitionBy("percent")
    return (
        histogram.withColumn("percent", explode(lit(list(percents))))
        .withColumns(
            {
                "total": F.sum("_weight").over(window),
                "_reached": F.sum("_weight").over(window.orderBy(value_col)),
            }
        )
        .filter(col("_reached") * 100 >= col("total") * col("percent"))
        .groupBy("percent", "total")
        .agg(F.min(value_col).alias(value_col))
    )
