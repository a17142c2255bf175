"""Tests for Gini feature importance in forests with high-cardinality labels."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from ridelens.layout import create_local_dataframe
from ridelens.operators import forests, gini
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_demand import route_days


def test_grouped_class_importances_match_mllib_decision_tree(spark, monkeypatch):
    monkeypatch.setattr(gini, "_GROUP_CLASSES", 4)
    rng = np.random.default_rng(3)
    points = rng.integers(0, 6, (300, 3)).tolist()
    rows = [
        (a, b, a + b // 2 + noise // 2, rng.uniform(1, 9)) for a, b, noise in points
    ]
    examples = create_local_dataframe(
        spark, rows, "a double, b double, label long, weight double"
    )
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        examples
    )
    expected = (
        DecisionTreeClassifier(maxDepth=3, weightCol="weight")
        .fit(assembled)
        .featureImportances.toArray()
    )
    result = gini.gini_importances(
        gini.with_bins(examples, ["a", "b"], 16), 10, 2, 16, trees=1, depth=3, seed=1
    )
    assert result == pytest.approx(expected.tolist(), abs=1e-9)


def test_importance_is_zero_when_no_tree_can_split(spark):
    examples = spark.range(600).selectExpr("id AS label", "1 AS weight", "2D AS a")
    assert gini.gini_importances(
        gini.with_bins(examples, ["a"], 16), 600, 1, 16, 2, 3, 1, shares=8
    ) == [0]


def test_ranking_with_many_classes_bypasses_mllib_classifier(spark, monkeypatch, cores):
    monkeypatch.delattr(forests, "RandomForestClassifier")

    def rank_features(num_cores):
        cores(num_cores)
        days = route_days(spark, 150, 60, "1 + 4 * size + floor(4 * snow)").repartition(
            num_cores
        )
        return collect_sorted_rows(forests.weather_importance(days, trees=20, depth=2))

    result = rank_features(1)
    assert [row[0] for row in result if row[3] == 1] == ["snow"]
    assert np.sum([row[1:3] for row in result], axis=0) == pytest.approx([1, 1])
    assert_same_rows(rank_features(5), result)
