"""Test the attention network's gradients and its training on document-level labels only."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ridelens.layout import create_local_dataframe
from ridelens.llm import quality, queries
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import assert_same_rows, collect_sorted_rows


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 0.5])
    features = rng.normal(size=(9, 4))
    initial_weights = quality.init_weights(
        4, quality.QualityTrainingConfig(hidden_units=3, attention_units=2)
    )
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }

    def compute_perturbed_loss(name, index, delta):
        perturbed = weights[name].copy()
        perturbed[index] += delta
        scores = quality.forward(
            {**weights, name: perturbed}, features, bag_offsets
        ).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in quality.loss_gradients(
        weights, features, bag_offsets, targets
    ).items():
        numerical_gradient = [
            (
                compute_perturbed_loss(name, index, 1e-6)
                - compute_perturbed_loss(name, index, -1e-6)
            )
            / 2e-6
            for index in np.ndindex(gradient.shape)
        ]
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-7)


def test_attention_locates_single_low_quality_passage(spark):
    rng = random.Random(0)
    texts = []
    noise_midpoints = {}
    for doc_id in range(400):
        passages = [prose(doc_id * 100 + n, 80) for n in range(rng.randint(4, 25))]
        if doc_id % 2:
            # Inject synthetic noise: uppercase words separated by exclamation marks.
            passages[index := rng.randrange(len(passages))] = "!! ".join(
                passages[0].upper().split()
            )
            noise_midpoints[doc_id] = (
                len(" ".join(passages[:index])) + len(passages[index]) / 2
            )
        texts.append(" ".join(passages))
    docs_df = documents(spark, texts)
    model = quality.fit_quality_model(
        docs_df, labels(spark, [(n, 1 - n % 2) for n in range(300)])
    )
    held_out_rows = (
        quality.score_quality(docs_df, model).filter("doc_id >= 300").collect()
    )
    assert all(
        (row.score < 0.3) == (row.doc_id in noise_midpoints) for row in held_out_rows
    )
    for row in (row for row in held_out_rows if row.doc_id in noise_midpoints):
        assert sum(row.attention) == pytest.approx(1)
        assert (
            abs(
                (np.argmax(row.attention) + 0.5) * len(row.text) / len(row.attention)
                - noise_midpoints[row.doc_id]
            )
            < 600
        )


def test_handles_edge_case_texts_and_labels(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, prose(1, 200_000), (None, "no id")])
    fast_config = quality.QualityTrainingConfig(steps=50, max_passages=6)
    labels_df = labels(
        spark, [(n, n % 2) for n in range(12)] + [(1, 0), (2, None), (None, 1), (3, 7)]
    )
    rows_by_id = collect_by_doc_id(
        quality.score_quality(
            docs_df, quality.fit_quality_model(docs_df, labels_df, training=fast_config)
        )
    )
    assert len(rows_by_id) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (
        rows_by_id[0].score == rows_by_id[1].score
        and rows_by_id[8].score == rows_by_id[9].score
    )
    assert len(rows_by_id[10].attention) == len(rows_by_id[10].text) // 512 + 1
    untrained_model = quality.fit_quality_model(docs_df, labels_df.limit(0))
    assert set(
        collect_sorted_rows(quality.score_quality(docs_df, untrained_model), "score")
    ) == {(0.5,)}


def test_predicts_held_out_labels_without_label_leakage(spark, larger_sample):
    labels_df = queries.read(spark, larger_sample, "labels")
    scores_df = queries.quality_scores(spark, larger_sample)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        len(held_out_rows) > 50
        and np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97
    )
    flipped_labels_df = labels_df.withColumn(
        "quality",
        when(queries.held_out(), 1 - col("quality")).otherwise(col("quality")),
    )
    rescored_df = queries.with_quality_scores(
        queries.read(spark, larger_sample, "documents").repartition(5),
        flipped_labels_df,
    )
    assert_same_rows(
        rescored_df.select("doc_id", "score").collect(),
        scores_df.select("doc_id", "score").collect(),
    )
