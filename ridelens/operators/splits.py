"""Train/test splits, and missing-value imputation using statistics from the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ridelens.operators.ranking import rank_descending

SEED = 28
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

# Spark config keys and defaults for the number of partitions used to fit each model type.
SEGMENT_PARTITIONS = "spark.ridelens.segmentPartitions"
FOREST_PARTITIONS = "spark.ridelens.forestPartitions"
MODEL_PARTITIONS = {SEGMENT_PARTITIONS: 8, FOREST_PARTITIONS: 4}


def is_sampled(
    keys: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that hash-samples ``fraction`` of rows, based only on each row's keys and the seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) < int(fraction * 2**53)


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a reproducible random ``split`` column. Rows with equal keys are assigned to the same split."""
    return df.withColumn("split", _split_label(is_sampled(keys, test_fraction, seed)))


def chronological_split(
    route_days: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column that holds out the latest ``test_fraction`` of each route's dates, rounded down."""
    route_window = Window.partitionBy("route")
    fraction_from_end = row_number().over(route_window.orderBy(desc("date"))) / count(
        "*"
    ).over(route_window)
    return route_days.withColumn(
        "split", _split_label(fraction_from_end <= test_fraction)
    )


def sample_test_dates(
    daily_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for a random ``test_fraction`` of the distinct dates, rounded to the nearest count.

    Dates are ranked by hash because sampling each independently could miss the fraction widely when there are few.
    """
    hashes = daily_df.select(
        "date", shiftrightunsigned(xxhash64(lit(seed), "date"), 32).alias("lot")
    ).distinct()
    ranked = rank_descending(hashes, "lot", "date")
    is_test = col("rank") <= F.round(ranked.agg(count("*")).scalar() * test_fraction)
    return daily_df.join(ranked.select("date", is_test.alias("is_test")), "date")


def compute_medians(
    train_df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Return each column's exact median, optionally weighted by ``weight``, or ``None`` if it has no values."""
    median_exprs = (
        f"percentile({name}, 0.5, {weight or 1}) AS {name}" for name in columns
    )
    return train_df.selectExpr(*median_exprs).first().asDict()


def impute_median(
    df: DataFrame, medians: Mapping[str, float | None], otherwise: float | None = None
) -> DataFrame:
    """Fill nulls with the training medians, falling back to ``otherwise`` for columns whose median is ``None``."""
    fill_values = {
        name: otherwise if median is None else median
        for name, median in medians.items()
    }
    return df.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def imputation_report(
    daily_df: DataFrame, medians: Mapping[str, float | None], weight: str
) -> DataFrame:
    """Report weighted row and null counts, the training median and the mean after imputation per split and feature."""
    median_map = create_map(*(lit(part) for entry in medians.items() for part in entry))
    row_weight, value = col(weight), col("value")
    imputed = coalesce(value, "train_median")
    return (
        daily_df.unpivot(["split", weight], list(medians), "feature", "value")
        .withColumn("train_median", median_map[col("feature")].cast("double"))
        .groupBy("split", "feature")
        .agg(
            F.sum(row_weight).alias("total_rows"),
            F.sum(when(value.isNull(), row_weight).otherwise(0)).alias("missing"),
            F.max("train_median").alias("train_median"),
            (
                F.sum(imputed * row_weight)
                / F.sum(when(imputed.isNotNull(), row_weight))
            ).alias("mean_after"),
        )
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def repartition_deterministically(
    df: DataFrame, config_key: str, *keys: str
) -> DataFrame:
    """Repartition and sort training rows by ``keys``, using the partition count of a ``MODEL_PARTITIONS`` config key.

    MLlib generates random numbers per partition, so the partition count affects a model just as its seed does. It is
    therefore never derived from the core count or the data.
    """
    n_partitions = int(
        df.sparkSession.conf.get(config_key, str(MODEL_PARTITIONS[config_key]))
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
