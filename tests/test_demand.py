"""Tests for train/test splits, median imputation and random forest models."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, lit

from ridelens.layout import create_local_dataframe
from ridelens.operators import forests
from ridelens.plans.modelling import demand
from ridelens.schemas import MEASURES
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_boarding,
    collect_sorted_rows,
    run_reference_sql,
    weather_day,
)

DAYS = [MONDAY + timedelta(offset) for offset in range(120)]


def make_demand_tables(extra_on=()):
    """Build tables where demand rises stepwise with max temperature. Snow is always zero and visibility always null."""
    rng = np.random.default_rng(5)
    readings = [
        dict(zip(MEASURES, rng.uniform(0, 30, 12)), snow=0.0, avg_visibility=None)
        for _ in DAYS
    ]
    rides = [
        make_boarding(session=session_id, route=route, day=day)
        for day, reading in zip(DAYS, readings)
        for route, scale in dict(A=3, B=10).items()
        for session_id in range(
            scale * (1 + int(reading["max_temperature"] // 10)) + 50 * (day in extra_on)
        )
    ]
    return dict(
        boardings=rides,
        daily_weather=[
            weather_day(day, **reading) for day, reading in zip(DAYS, readings)
        ],
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_split_is_by_session_and_keeps_test_fraction_per_route_and_month(
    spark, larger_sample
):
    rides = demand.split_train_test(spark, larger_sample).toPandas()
    assert len(rides) == run_reference_sql("ridership_coverage", larger_sample)[1][0][0]
    assert rides.groupby("session_id")["split"].nunique().max() == 1
    months = rides["start_date"].astype(str).str[:7]
    for _, group in [("all", rides), *rides.groupby("route"), *rides.groupby(months)]:
        splits = group.drop_duplicates("session_id")["split"]
        assert (
            abs((splits == "test").sum() - 0.2 * len(splits))
            <= 2 * math.sqrt(len(splits)) + 1
        )


def test_split_respects_seed_and_test_fraction(spark, sample):
    def get_test_ids(**kwargs):
        return set(
            collect_sorted_rows(
                demand.split_train_test(spark, sample, **kwargs).where(
                    "split = 'test'"
                ),
                "session_id",
            )
        )

    assert (
        set()
        == get_test_ids(test_fraction=0)
        < get_test_ids()
        < get_test_ids(test_fraction=0.5)
    )
    assert len(get_test_ids() & get_test_ids(seed=1)) < 0.3 * len(get_test_ids())


def test_imputes_both_splits_with_training_median(spark, tables, output):
    readings = [1.0, 2.0, 3.0, 4.0] + [None] * 5 + [90.0]
    weather = [
        weather_day(day, rain=rain, snow=None) for day, rain in zip(DAYS, readings)
    ]
    inputs = tables(
        boardings=[make_boarding(day=day) for day in DAYS[:10]], daily_weather=weather
    )
    demand.impute_training_median(spark, inputs, output)
    imputed = collect_sorted_rows(
        spark.read.parquet(f"{output}/filled"), "date", "split", "rain", "snow"
    )
    assert [row[1:] for row in imputed[7:]] == [
        ("train", 2.5, None),
        ("test", 2.5, None),
        ("test", 90.0, None),
    ]


def test_informative_feature_ranks_first(spark, tables):
    ranking = (
        demand.rank_weather_drivers(spark, tables(**make_demand_tables()))
        .toPandas()
        .set_index("feature")
    )
    importances = ranking[["forest_importance", "randomized_importance"]]
    assert (
        list(importances.idxmax()) == ["max_temperature"] * 2
        and ranking["forest_rank"]["max_temperature"] == 1
    )
    assert list(importances.sum()) == pytest.approx([1, 1])
    unused = ranking.loc[["avg_visibility", "snow"]]
    assert (
        list(unused["forest_rank"]) == [11, 12] and unused["correlation"].isna().all()
    )
    assert not unused[importances.columns].to_numpy().any()


def route_days(spark, num_routes, num_days, total_expr):
    """Build route-day rows with random weather. ``total_expr`` derives daily totals from weather and route ``size``."""
    weather = (
        f"pmod(xxhash64(id div {num_routes}, '{name}'), 1000) / 1000 AS {name}"
        for name in MEASURES
    )
    keys = (
        f"id % {num_routes} AS size",
        "string(size) AS route",
        f"date_from_unix_date(int(id div {num_routes})) AS date",
    )
    counts = dict.fromkeys(
        ["total_sessions_daily", "sessions", "rows", "training_rows"],
        expr(f"bigint({total_expr})"),
    )
    return (
        spark.range(num_routes * num_days)
        .selectExpr(*keys, *weather)
        .withColumns(counts)
    )


def test_informative_feature_ranks_first_with_many_classes(spark):
    days = route_days(spark, 150, 60, "1 + 4 * size + floor(4 * snow)")
    assert days.select("sessions").distinct().count() == 600
    ranking = forests.weather_importance(days, trees=20).toPandas().set_index("feature")
    assert list(ranking[["forest_importance", "randomized_importance"]].idxmax()) == [
        "snow",
        "snow",
    ]


def test_weighted_daily_importances_match_ride_level_forest(spark):
    days = route_days(
        spark, 2, 300, "5 + size + 2 * floor(2 * rain) + 4 * floor(6 * snow)"
    )
    rides = days.selectExpr(
        *MEASURES, "sessions - 5 AS label", "explode(sequence(1, sessions))"
    )
    forest = RandomForestClassifier(
        numTrees=100, maxDepth=forests.RANKING_DEPTH, maxBins=16, seed=1
    )
    ride_importances = forest.fit(
        VectorAssembler(inputCols=MEASURES, outputCol="features").transform(rides)
    ).featureImportances
    importance_by_feature = dict(
        collect_sorted_rows(
            forests.weather_importance(days), "feature", "forest_importance"
        )
    )
    daily_importances = [importance_by_feature[name] for name in MEASURES]
    assert daily_importances == pytest.approx(
        ride_importances.toArray().tolist(), abs=0.06
    )
    for importances in (daily_importances, ride_importances.toArray()):
        assert [MEASURES[index] for index in np.argsort(importances)[-2:]] == [
            "rain",
            "snow",
        ]


def test_forests_are_deterministic_across_core_counts(spark, cores):
    def fit_forests(num_cores):
        cores(num_cores)
        days = (
            route_days(spark, 30, 300, "1 + size + 9 * rain")
            .withColumn("is_test", lit(False))
            .repartition(num_cores)
        )
        return collect_sorted_rows(
            forests.regress_demand(days, trees=3).predictions
        ), collect_sorted_rows(forests.weather_importance(days, 3))

    for single_core, multi_core in zip(fit_forests(1), fit_forests(6)):
        assert_same_rows(single_core, multi_core)


def test_ranking_is_deterministic_and_correlations_match_reference_sql(
    spark, awkward_tables, setting
):
    ranking = demand.rank_weather_drivers(spark, awkward_tables, trees=5)
    matrix = run_reference_sql("weather_correlation_matrix", awkward_tables)[1]
    expected = [
        (a, value) for a, b, _, value in matrix if a != b == "total_sessions_daily"
    ]
    assert_same_rows(collect_sorted_rows(ranking, "feature", "correlation"), expected)
    setting("spark.sql.shuffle.partitions", "7")
    assert_same_rows(
        demand.rank_weather_drivers(spark, awkward_tables, trees=5).collect(),
        ranking.collect(),
    )


def test_regression_forest_beats_baseline_without_test_leakage(spark, tables, output):
    days = (
        demand.forest_demand_regression(spark, tables(**make_demand_tables()), output)
        .toPandas()
        .sort_values(["route", "date"])
    )
    training = days[~days["is_test"]]
    test = days[days["is_test"]]
    assert len(days) == 240 and test["date"].nunique() == 24 and len(test) == 48
    assert (
        days["predicted"]
        .between(training["actual"].min(), training["actual"].max())
        .all()
    )
    test_rmse = rmse(test["actual"] - test["predicted"])
    assert test_rmse < 0.5 * rmse(
        test["actual"] - test["route"].map(training.groupby("route")["actual"].mean())
    )
    assert spark.read.parquet(f"{output}/test_error").first().rmse == pytest.approx(
        test_rmse
    )
    importances = collect_sorted_rows(
        spark.read.parquet(f"{output}/importances"), "importance", "feature"
    )
    assert {feature for _, feature in importances[-2:]} == {"route", "max_temperature"}
    perturbed = demand.forest_demand_regression(
        spark, tables(**make_demand_tables(extra_on=set(test["date"])))
    )
    assert [
        row[2] for row in collect_sorted_rows(perturbed, "route", "date", "predicted")
    ] == pytest.approx(list(days["predicted"]))


def test_regression_forest_does_not_overfit_outlier_day(spark):
    rng = np.random.default_rng(6)
    readings = rng.uniform(0, 30, (120, 12))
    sessions = rng.poisson(np.arange(10, 90, 10), (120, 8))
    readings[10], sessions[7] = readings[7], 60 * sessions[7]
    rows = [
        (str(route), DAYS[day], day % 5 == 0, int(count), *readings[day])
        for (day, route), count in np.ndenumerate(sessions)
    ]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    days = create_local_dataframe(
        spark,
        rows,
        f"route string, date date, is_test boolean, sessions long, {measures_ddl}",
    )

    def compute_relative_rmse(**kwargs):
        predictions = forests.regress_demand(
            days, trees=20, **kwargs
        ).predictions.toPandas()
        assert predictions["actual"].sum() == sessions.sum()
        test = predictions[predictions["is_test"]]
        route_means = (
            predictions[~predictions["is_test"]].groupby("route")["actual"].mean()
        )
        return rmse(test["actual"] - test["predicted"]) / rmse(
            test["actual"] - test["route"].map(route_means)
        )

    assert compute_relative_rmse() < 1 < compute_relative_rmse(peak_ratio=math.inf)


def test_popularity_classifier_beats_per_route_majority_class(
    spark, larger_sample, output
):
    days = demand.classify_daily_popularity(spark, larger_sample, output).toPandas()
    levels = {
        row[:2]: row[-1]
        for row in run_reference_sql("daily_route_popularity", larger_sample)[1]
    }
    expected = [
        (*row[:2], levels[row[:2]])
        for row in run_reference_sql("route_daily_series", larger_sample)[1]
    ]
    assert_same_rows(
        days[["route", "date", "actual"]].itertuples(index=False), expected
    )
    training = days[~days["is_test"]]
    test = days[days["is_test"]]
    majority_class = training.groupby("route")["actual"].agg(
        lambda labels: labels.mode()[0]
    )
    assert np.mean(test["actual"] == test["predicted"]) > np.mean(
        test["actual"] == test["route"].map(majority_class)
    )
    confusion = {
        row[:2]: row[2]
        for row in collect_sorted_rows(spark.read.parquet(f"{output}/test_confusion"))
    }
    assert confusion == test.groupby(["actual", "predicted"]).size().to_dict()


def test_forests_handle_single_ride(spark, tables):
    inputs = tables(
        boardings=[make_boarding()], daily_weather=[weather_day(MONDAY, default=None)]
    )
    assert collect_sorted_rows(
        demand.forest_demand_regression(spark, inputs), "predicted"
    ) == [(1.0,)]
    assert collect_sorted_rows(
        demand.classify_daily_popularity(spark, inputs), "predicted"
    ) == [("Highly Popular",)]
    assert set(
        collect_sorted_rows(
            demand.rank_weather_drivers(spark, inputs),
            "forest_importance",
            "correlation",
        )
    ) == {(0, None)}
