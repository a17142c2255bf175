"""Gini feature importances for a random forest with thousands of classes.

MLlib collects three counts per class for every node it splits. A split's Gini gain only needs each side's total weight
and sum of squared class weights, both of which are additive over classes. This module groups examples by class and
aggregates the partial sums in Spark, so the driver collects one row per node regardless of the number of classes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    min_by,
    rint,
    struct,
    try_divide,
    when,
)

from ridelens.layout import choose_partition_count
from ridelens.workspace import materialize

_GROUP_CLASSES = 256
_SPLIT_STATS_SCHEMA = (
    "tree int, node long, feature int, cut int, left double, right double,"
    " left_squares double, right_squares double, squares double,"
    " left_most double, left_label long, right_most double, right_label long"
)

# One dict per tree, mapping each split node to (feature, highest left bin). The children of node n are 2n and 2n + 1.
Splits = list[dict[int, tuple[int, int]]]


def with_bins(examples: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Add a ``bins`` array with each feature's quantile bin index, using bins of roughly equal total ``weight``.

    A feature with at most ``bins`` distinct values gets one bin per value. The windows hold one row per distinct value.
    """
    values = examples.unpivot("weight", list(features), "feature", "value")
    weights = values.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
    window = Window.partitionBy("feature")
    mid_quantile = (
        F.sum("weight").over(window.orderBy("value")) - col("weight") / 2
    ) / F.sum("weight").over(window)
    bin_key = when(count("*").over(window) <= bins, col("value")).otherwise(
        floor(mid_quantile * bins)
    )
    edges = (
        weights.withColumn("bin", bin_key)
        .groupBy("feature", "bin")
        .agg(F.max("value").alias("top"))
        .collect()
    )
    above_edge = {
        name: [
            (col(name) > row.top).cast("int") for row in edges if row.feature == name
        ]
        for name in features
    }
    return examples.withColumn(
        "bins", array(*(sum(above_edge[name], lit(0)) for name in features))
    )


def gini_importances(
    examples: DataFrame,
    classes: int,
    features: int,
    bins: int,
    trees: int,
    depth: int,
    seed: int,
    shares: int = 0,
) -> list[float]:
    """Train a forest level by level on ``(label, weight, bins)`` rows and return each feature's Gini importance.

    Each node considers a random subset of sqrt(``features``) features. If ``shares`` is non-zero, each example is split
    into at most that many equally weighted copies, from which every tree draws a bootstrap sample.
    """
    num_groups = math.ceil(classes / _GROUP_CLASSES)
    grouped_df = examples.select(
        "label", "weight", "bins", (col("label") % num_groups).alias("group")
    )
    left, right = F.sum("left"), F.sum("right")
    purity = try_divide(F.sum("left_squares"), left) + try_divide(
        F.sum("right_squares"), right
    )
    gain = purity - F.sum("squares") / (left + right)
    # Round so that floating-point summation order can't break ties or produce a spurious gain.
    rounded_gain = rint(gain / (left + right) * 1e12).alias("gain")
    predictions = [
        min_by(f"{side}_label", struct(-col(f"{side}_most"), f"{side}_label"))
        for side in ("left", "right")
    ]
    candidate = struct(
        "gain", F.hash("tree", "node", "feature"), "feature", "cut", "weight", "decides"
    )
    splits: Splits = [{} for _ in range(trees)]
    split_rows: list[Row] = []
    train_df = materialize(grouped_df).repartition(
        choose_partition_count(examples.sparkSession, num_groups, 1, 8), "group"
    )

    def compute_level_stats(level: int) -> DataFrame:
        def compute_group_stats(group: pd.DataFrame) -> pd.DataFrame:
            return _compute_split_stats(group, splits, level, bins, seed, shares)

        return train_df.groupBy("group").applyInPandas(
            compute_group_stats, _SPLIT_STATS_SCHEMA
        )

    for level in range(depth):
        best_splits = (
            compute_level_stats(level)
            .groupBy("tree", "node", "feature", "cut")
            .agg(
                rounded_gain,
                (left + right).alias("weight"),
                (predictions[0] != predictions[1]).alias("decides"),
            )
            .where(col("gain") > 0)
            .groupBy("tree", "node")
            .agg(F.max(candidate).alias("top"))
            .select(
                "tree",
                "node",
                "top.feature",
                "top.cut",
                col("top.gain") * col("top.weight"),
                "top.decides",
            )
            .collect()
        )
        if not best_splits:
            break
        split_rows += best_splits
        for tree, node, feature, threshold, *_ in best_splits:
            splits[tree][node] = feature, threshold
    return _compute_importances(split_rows, trees, features)


def _compute_importances(
    split_rows: list[Row], trees: int, features: int
) -> list[float]:
    """Aggregate split gains into normalised feature importances.

    As in MLlib, a split is pruned if all leaves below it predict the same class, and trees are weighted equally.
    """
    gains = np.zeros((trees, features))
    required_nodes = set()
    for tree, node, feature, _, gain, predictions_differ in sorted(
        split_rows, reverse=True
    ):
        if predictions_differ or (tree, node) in required_nodes:
            gains[tree, feature] += gain
            required_nodes.add((tree, node // 2))
    gains = gains[gains.any(axis=1)]
    return (
        (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0).tolist()
        if len(gains)
        else [0.0] * features
    )


def _compute_split_stats(
    group: pd.DataFrame, splits: Splits, level: int, bins: int, seed: int, shares: int
) -> pd.DataFrame:
    """Compute partial statistics for every candidate split at ``level`` from a group of complete classes."""
    values = np.stack(group["bins"])
    label = group["label"].to_numpy()
    base_weight = group["weight"].to_numpy(float)
    order = np.lexsort((base_weight, *values.T, label))
    values, base_weight, (classes, label) = (
        values[order],
        base_weight[order],
        np.unique(label[order], return_inverse=True),
    )
    num_features = values.shape[1]
    num_copies = np.minimum(base_weight, shares)
    results = []
    subset_size = math.ceil(math.sqrt(num_features))
    for tree, tree_splits in enumerate(splits):
        rng = np.random.default_rng([seed % 2**64, tree, 0, int(classes[0])])
        weight = (
            base_weight / num_copies * rng.poisson(num_copies)
            if shares
            else base_weight
        )
        row_idx, node = _traverse_tree(
            values, np.flatnonzero(weight), tree_splits, level
        )
        if not len(row_idx):
            continue
        nodes, node = np.unique(node, return_inverse=True)
        subsets = np.stack(
            [
                np.random.default_rng([seed % 2**64, tree, n]).permutation(
                    num_features
                )[:subset_size]
                for n in nodes
            ]
        )
        pairs, pair_idx = np.unique(
            node * len(classes) + label[row_idx], return_inverse=True
        )
        flat_idx = (
            pair_idx[:, None] * subset_size + np.arange(subset_size)
        ) * bins + values[row_idx[:, None], subsets[node]]
        left = np.bincount(
            flat_idx.ravel(),
            weight[row_idx].repeat(subset_size),
            len(pairs) * subset_size * bins,
        )
        left = left.reshape(len(pairs), subset_size, bins).cumsum(axis=2)
        right, (pair_node, pair_class) = left[..., -1:] - left, np.divmod(
            pairs, len(classes)
        )
        offsets = np.searchsorted(pair_node, np.arange(len(nodes)))
        stats = [
            np.add.reduceat(term, offsets)
            for term in (left, right, left**2, right**2, left[..., -1:] ** 2)
        ]
        for side in (left, right):
            max_weight = np.maximum.reduceat(side, offsets)
            majority_labels = np.where(
                side == max_weight[pair_node],
                classes[pair_class, None, None],
                classes[-1],
            )
            stats += max_weight, np.minimum.reduceat(majority_labels, offsets)
        columns = np.broadcast_arrays(
            tree, nodes[:, None, None], subsets[..., None], np.arange(bins), *stats
        )
        results.append([column[..., :-1].ravel() for column in columns])
    return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*results)))))


def _traverse_tree(
    values: np.ndarray, row_idx: np.ndarray, tree_splits: dict, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and node ids of the rows that reach ``depth`` without stopping at an earlier leaf."""
    node = np.ones(len(row_idx), np.int64)
    for _ in range(depth):
        nodes, inverse = np.unique(node, return_inverse=True)
        feature, threshold = (
            np.array([tree_splits.get(n, (-1, 0)) for n in nodes], int)
            .reshape(-1, 2)[inverse]
            .T
        )
        row_idx, node = (
            row_idx[feature >= 0],
            (2 * node + (values[row_idx, feature] > threshold))[feature >= 0],
        )
    return row_idx, node
