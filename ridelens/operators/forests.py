"""Random forests on daily route data: weather feature importance and demand prediction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from ridelens.functions.labels import POPULARITY_LEVELS
from ridelens.layout import create_local_dataframe
from ridelens.operators.correlation import target_correlation
from ridelens.operators.gini import gini_importances, with_bins
from ridelens.operators.ranking import rank_descending
from ridelens.operators.splits import (
    FOREST_PARTITIONS,
    SEED,
    impute_median,
    repartition_deterministically,
    compute_medians,
)
from ridelens.schemas import MEASURES
from ridelens.session import run_concurrently
from ridelens.workspace import cached, materialize, materialize_measuring

TREES = 100
DEPTH = 6
RANKING_DEPTH = 5
BOOTSTRAP_COPIES = 8
PEAK_RATIO = 3.0
MLLIB_CLASSES = 512

_RANKING_BINS = 16
_MIN_DAYS_PER_LEAF = 5
_TARGET = "total_sessions_daily"
_DEMAND_FEATURES = {
    **{name: name for name in MEASURES},
    "route": "route_level",
    "day_of_week": "day_of_week",
}


class ForestResult(NamedTuple):
    """Predictions as ``(route, date, is_test, actual, predicted)`` and importances as ``(feature, importance)``."""

    predictions: DataFrame
    importances: DataFrame


def weather_importance(
    days: DataFrame, trees: int = TREES, depth: int = RANKING_DEPTH, seed: int = SEED
) -> DataFrame:
    """Rank weather measures by Gini importance for daily sessions, treating each distinct count as a class.

    ``days`` is the output of ``weighted_route_days``. Rides with the same date and count form one weighted example, so
    training cost doesn't grow with the number of rides.

    Two forests are trained. The first trains every tree on all examples and randomizes only the features considered at
    each split. The second draws a bootstrap sample per tree, after splitting each example into ``BOOTSTRAP_COPIES``
    equally weighted copies (one per ride if it has fewer rides). As with a ride-level bootstrap, a busy day is then
    rarely excluded entirely.

    Tree count and depth don't depend on the number of classes. MLlib collects per-class counts for every node, so above
    ``MLLIB_CLASSES`` classes the same forests are trained by ``operators.gini``, which uses its own random draws.
    """
    spark = days.sparkSession
    train_df = days.filter(col("training_rows") > 0)
    medians, (label_index, label_stats), correlations = run_concurrently(
        spark,
        lambda: compute_medians(train_df, MEASURES, "training_rows"),
        lambda: materialize_measuring(
            _build_label_index(train_df), classes=F.count("*")
        ),
        lambda: dict(target_correlation(days, MEASURES, _TARGET, "rows").collect()),
    )
    forest_importances = randomized_importances = [0.0] * len(MEASURES)
    if label_stats["classes"] > 1:
        examples = (
            impute_median(train_df, medians, otherwise=0.0)
            .groupBy("date", _TARGET, *MEASURES)
            .agg(F.sum("training_rows").alias("weight"))
            .join(label_index, _TARGET)
        )
        fit = (
            _fit_with_mllib
            if label_stats["classes"] <= MLLIB_CLASSES
            else _fit_by_class
        )
        forest_importances, randomized_importances = fit(
            examples, label_stats["classes"], trees, depth, seed
        )
    ranked = sorted(
        zip(MEASURES, forest_importances, randomized_importances),
        key=lambda entry: (-entry[1], entry[0]),
    )
    return create_local_dataframe(
        spark,
        [
            (*entry, rank, correlations[entry[0]])
            for rank, entry in enumerate(ranked, start=1)
        ],
        "feature string, forest_importance double, randomized_importance double, forest_rank int, correlation double",
    )


def _fit_with_mllib(
    examples: DataFrame, classes: int, trees: int, depth: int, seed: int
) -> list[list[float]]:
    """Return feature importances from MLlib forests trained with and without bootstrapping."""
    params = dict(
        numTrees=trees,
        maxDepth=depth,
        maxBins=_RANKING_BINS,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )

    def fit_importances(df: DataFrame, bootstrap: bool) -> list[float]:
        estimator = RandomForestClassifier(
            bootstrap=bootstrap, weightCol="weight", **params
        )
        return (
            estimator.fit(_replicate_weighted_rows(df) if bootstrap else df)
            .featureImportances.toArray()
            .tolist()
        )

    features_df = _with_label_metadata(_assemble_features(examples, MEASURES), classes)
    with cached(
        repartition_deterministically(features_df, FOREST_PARTITIONS, "date", "label")
    ) as df:
        return run_concurrently(
            df.sparkSession,
            *(partial(fit_importances, df, bootstrap) for bootstrap in (True, False)),
        )


def _fit_by_class(
    examples: DataFrame, classes: int, trees: int, depth: int, seed: int
) -> list[list[float]]:
    """Compute importances like :func:`_fit_with_mllib`, but keep per-class counts on the executors."""
    binned_df = with_bins(materialize(examples), MEASURES, _RANKING_BINS)
    fit = partial(
        gini_importances,
        binned_df,
        classes,
        len(MEASURES),
        _RANKING_BINS,
        trees,
        depth,
        seed,
    )
    return run_concurrently(
        examples.sparkSession, partial(fit, shares=BOOTSTRAP_COPIES), fit
    )


def regress_demand(
    days: DataFrame,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
    peak_ratio: float = PEAK_RATIO,
) -> ForestResult:
    """Predict ``sessions`` for all days from weather, route and weekday, training on rows where ``is_test`` is false.

    Labels are not clipped. Instead, days above ``peak_ratio`` times their route's 95th percentile are down-weighted to
    bound their contribution to the squared error. Otherwise the trees would overfit an outlier and predict it whenever
    its weather recurs. An infinite ratio gives all days equal weight.
    """
    estimator = RandomForestRegressor(**_demand_forest_params(trees, depth, seed))
    labelled_df = days.withColumn(
        "label", col("sessions").cast("double")
    ).withColumnRenamed("sessions", "actual")
    route_p95 = percentile(when(~col("is_test"), col("label")), 0.95).over(
        Window.partitionBy("route")
    )
    weight = least(try_divide(peak_ratio * route_p95, col("label")), lit(1.0)) ** 2
    return _fit_demand_model(
        labelled_df.withColumn("weight", weight), estimator, col("prediction")
    )


def classify_popularity(
    days: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SEED
) -> ForestResult:
    """Predict the ``daily_popularity`` level using the same features and split as :func:`regress_demand`."""
    levels = lit(list(POPULARITY_LEVELS))
    labelled_df = days.withColumnRenamed("daily_popularity", "actual")
    labelled_df = labelled_df.withColumns(
        {"label": array_position(levels, col("actual")) - 1, "weight": lit(1.0)}
    )
    estimator = RandomForestClassifier(
        **_demand_forest_params(trees, depth, seed),
        probabilityCol="",
        rawPredictionCol="",
    )
    predicted = levels[col("prediction").cast("int")]
    return _fit_demand_model(
        _with_label_metadata(labelled_df, len(POPULARITY_LEVELS)), estimator, predicted
    )


def _demand_forest_params(trees: int, depth: int, seed: int) -> dict:
    # Route is far more predictive than any weather measure, so it must be a candidate at most splits.
    split_params = dict(
        featureSubsetStrategy="0.7", minInstancesPerNode=_MIN_DAYS_PER_LEAF
    )
    return dict(
        numTrees=trees, maxDepth=depth, seed=seed, weightCol="weight", **split_params
    )


def _fit_demand_model(
    days: DataFrame, estimator: Estimator, predicted: Column
) -> ForestResult:
    """Fit the estimator on the training days and generate predictions for all days.

    Routes are target-encoded as the weighted mean of their training labels. This lets a tree separate high-demand and
    low-demand routes in one split, and puts no limit on route cardinality.
    """
    spark = days.sparkSession
    label = when(~col("is_test"), col("label"))
    weight = when(label.isNotNull(), col("weight"))
    route_window = Window.partitionBy("route")
    route_level = try_divide(
        F.sum(weight * label).over(route_window), F.sum(weight).over(route_window)
    )
    features_df = days.withColumns(
        {"route_level": route_level, "day_of_week": weekday("date")}
    )
    days, stats = materialize_measuring(
        features_df, count=F.count(label), least=F.min(label), greatest=F.max(label)
    )
    columns = list(_DEMAND_FEATURES.values())
    importances = [0.0] * len(columns)
    if stats["count"]:
        imputed_df = impute_median(
            days, compute_medians(days.filter("NOT is_test"), columns), otherwise=0.0
        )
        examples = _assemble_features(imputed_df, columns)
        # Prevent leaves made up only of days with near-zero weight.
        fit_params = {
            estimator.minWeightFractionPerNode: (_MIN_DAYS_PER_LEAF - 1)
            / max(stats["count"], 2 * _MIN_DAYS_PER_LEAF)
        }
        with cached(
            repartition_deterministically(
                examples.filter("NOT is_test"), FOREST_PARTITIONS, "route", "date"
            )
        ) as train_df:
            model = estimator.fit(train_df, fit_params)
        importances = model.featureImportances.toArray().tolist()
        # Clip to the label range, which averaging over trees can exceed through floating-point error.
        clipped = least(
            greatest("prediction", lit(stats["least"])), lit(stats["greatest"])
        )
        days = model.transform(examples).withColumn("prediction", clipped)
    else:
        days = days.withColumn("prediction", lit(None).cast("double"))
    return ForestResult(
        materialize(
            days.select(
                "route", "date", "is_test", "actual", predicted.alias("predicted")
            )
        ),
        create_local_dataframe(
            spark,
            list(zip(_DEMAND_FEATURES, importances)),
            "feature string, importance double",
        ),
    )


def _assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def _with_label_metadata(df: DataFrame, count: int) -> DataFrame:
    """Set the number of classes in the label metadata, since MLlib won't infer more than 100."""
    return df.withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": count}})


def _replicate_weighted_rows(examples: DataFrame) -> DataFrame:
    num_copies = least("weight", lit(BOOTSTRAP_COPIES)).cast("int")
    return examples.withColumn(
        "weight", explode(array_repeat(col("weight") / num_copies, num_copies))
    )


def _build_label_index(days: DataFrame) -> DataFrame:
    ranked_df = rank_descending(days.select(_TARGET).distinct(), _TARGET, _TARGET)
    return ranked_df.select(_TARGET, (col("rank") - 1).alias("label"))
