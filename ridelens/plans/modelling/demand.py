"""Random forest models that predict daily route demand from the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ridelens.joins import join_lookup
from ridelens.operators import forests, splits
from ridelens.operators.enrichment import weighted_route_days
from ridelens.operators.evaluation import forecast_metrics
from ridelens.operators.forests import DEPTH, RANKING_DEPTH, TREES
from ridelens.operators.popularity import daily_popularity
from ridelens.operators.splits import SEED, TEST_FRACTION
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import read_rides, read_route_days, read_weather
from ridelens.schemas import MEASURES
from ridelens.sources.sinks import build_overwrite_writer, store, store_all
from ridelens.sources.tables import Inputs, read_table
from ridelens.workspace import materialize, output_folder


def split_train_test(
    spark: SparkSession,
    inputs: Inputs,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random split of boardings by session, so duplicates and transfers share a split."""
    return splits.train_test_split(
        read_table(spark, inputs, "boardings"), ["session_id"], test_fraction, seed
    )


def impute_training_median(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Split each route's boardings chronologically and impute weather in both splits with the training medians.

    Overwrites ``filled`` with the imputed boardings, partitioned by ``split``, and returns an imputation report.
    """
    days = materialize(
        splits.chronological_split(read_route_days(spark, inputs), test_fraction)
    )
    medians = splits.compute_medians(
        days.filter(col("split") == splits.TRAIN), MEASURES, weight="sessions"
    )
    imputed_days = splits.impute_median(days, medians).drop("sessions")
    imputed_rides = join_lookup(
        read_rides(spark, inputs), imputed_days, ["route", "date"]
    )
    build_overwrite_writer(imputed_rides).partitionBy("split").parquet(
        f"{output_folder(spark, output, 'imputed')}/filled"
    )
    return splits.imputation_report(days, medians, weight="sessions")


def rank_weather_drivers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trees: int = TREES,
    max_depth: int = RANKING_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Rank the 12 weather measures by importance to daily route demand, using two tree ensembles and correlation.

    Overwrites ``ranking``.
    """
    days = weighted_route_days(
        read_rides(spark, inputs), read_weather(spark, inputs), seed=seed
    )
    ranking = forests.weather_importance(days, trees, max_depth, seed)
    return store(
        ranking.coalesce(1),
        f"{output_folder(spark, output, 'weather-ranking')}/ranking",
    )


def forest_demand_regression(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trees: int = TREES,
    max_depth: int = DEPTH,
    seed: int = SEED,
    peak_ratio: float = forests.PEAK_RATIO,
) -> DataFrame:
    """Predict daily route sessions with random forest regression, holding out a random 20% of dates for testing.

    Days above ``peak_ratio`` times their route's 95th percentile are downweighted in training.
    Overwrites ``importances`` and ``test_error``.
    """
    days = splits.sample_test_dates(
        materialize(read_route_days(spark, inputs)), seed=seed
    )
    predictions, importances = forests.regress_demand(
        days, trees, max_depth, seed, peak_ratio
    )
    outputs = {
        "importances": importances.coalesce(1),
        "test_error": forecast_metrics(predictions.filter("is_test"), []),
    }
    store_all(outputs, output_folder(spark, output, "demand-forest"))
    return predictions


def classify_daily_popularity(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trees: int = TREES,
    max_depth: int = DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Predict a route's daily popularity level from weather and weekday, holding out a random 20% of dates for testing.

    Overwrites ``importances`` and ``test_confusion``, the confusion matrix of route days in the test set.
    """
    labelled_days = daily_popularity(
        materialize(count_sessions(read_rides(spark, inputs), "route", "date"))
    )
    days = splits.sample_test_dates(
        labelled_days.join(read_weather(spark, inputs), "date"), seed=seed
    )
    predictions, importances = forests.classify_popularity(days, trees, max_depth, seed)
    confusion_matrix = (
        predictions.filter("is_test")
        .groupBy("actual", "predicted")
        .agg(count("*").alias("route_days"))
    )
    outputs = {
        "importances": importances.coalesce(1),
        "test_confusion": confusion_matrix,
    }
    store_all(outputs, output_folder(spark, output, "popularity-forest"))
    return predictions
