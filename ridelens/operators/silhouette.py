"""Silhouette scores (Rousseeuw, 1987) for rider segments, computed in time linear in the number of riders.

A rider's silhouette is ``(b - a) / max(a, b)``, where ``a`` is the mean distance to the rest of their segment and ``b``
is the mean distance to the nearest other segment. A naive implementation compares all pairs of riders, but mean
*squared* distances follow exactly from a segment's mean and variance. For Euclidean distances, each segment is binned
into small cells and the mean distance to a cell is approximated from its moments. There is no sampling: every rider is
scored and belongs to a cell.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from ridelens.layout import create_local_dataframe
from ridelens.operators.points import (
    GroupSums,
    Moments,
    group_sums,
    least,
    map_points,
    nearest,
    squared_distances,
)
from ridelens.operators.profiles import RiderPoints
from ridelens.operators.segments import (
    count_distinct_points,
    fit_kmeans,
    segment_moments,
)
from ridelens.operators.splits import SEED

OVERALL_CLUSTER_ID = -1

# A cell combines a shell (a log-scale bin of distance from the segment's anchor) with one of a fixed number of
# directions. A rider's direction is determined by the feature in which they exceed the anchor most.
_SHELLS_PER_DOUBLING = 4
_SHELLS = 256
_DIRECTIONS = 64
_CELLS_PER_SEGMENT = _SHELLS * _DIRECTIONS

# Number of rider-to-cell distances computed per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 100_000


def squared_silhouettes(points: RiderPoints, anchors: np.ndarray) -> DataFrame:
    """Return each rider's ``cluster``, ``neighbour`` segment and exact ``silhouette`` using squared distances."""
    moments = segment_moments(points, anchors)

    def score_batch(batch: np.ndarray) -> tuple:
        cluster = nearest(batch, anchors)
        if len(moments.groups) < 2:
            return cluster, [None] * len(batch), [None] * len(batch)
        sq_dists = np.column_stack(
            [np.square(batch - mean).sum(axis=1) for mean in moments.means]
        )
        own_idx = np.searchsorted(moments.groups, cluster)
        inter_dists, silhouette = _compute_silhouettes(
            sq_dists + moments.variances.sum(axis=1), own_idx, moments.sizes
        )
        return cluster, moments.groups[least(inter_dists, batch)], silhouette

    return map_points(
        points.rows.select("user_id", "point"),
        score_batch,
        "cluster int, neighbour int, silhouette double",
    )


def mean_silhouettes(points: RiderPoints, models: Sequence[np.ndarray]) -> DataFrame:
    """Approximate mean Euclidean silhouettes for several sets of anchors in two shared passes over the data.

    Returns ``(model, cluster, riders, silhouette)``, where cluster -1 covers all riders. Means are typically within
    0.002 of the exact value overall and within 0.02 per segment.
    """
    stride = max(map(len, models)) * _CELLS_PER_SEGMENT

    def get_cell_ids(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                i * stride + _assign_cells(batch, anchors)
                for i, anchors in enumerate(models)
            ]
        )

    cell_sums = group_sums(
        points.rows, points.dimensions, get_cell_ids, len(models) * stride
    )
    non_empty = np.unique(
        cell_sums.places // (1 + 2 * points.dimensions) // _CELLS_PER_SEGMENT
    )
    segments_by_model = [
        non_empty[non_empty * _CELLS_PER_SEGMENT // stride == i]
        for i in range(len(models))
    ]

    def score_batch(batch: np.ndarray) -> list:
        columns = []
        for cell_ids, segments in zip(get_cell_ids(batch), segments_by_model):
            columns += [
                cell_ids % stride // _CELLS_PER_SEGMENT,
                _cell_silhouettes(batch, cell_ids, segments, cell_sums),
            ]
        return columns

    indices = range(len(models))
    scores = map_points(
        points.rows.select("point"),
        score_batch,
        ", ".join(f"c{i} int, s{i} double" for i in indices),
    )
    return (
        scores.selectExpr(
            f"stack({len(models)}, {', '.join(f'{i}, c{i}, s{i}' for i in indices)}) AS (model, own, s)"
        )
        .groupBy("model", "own")
        .agg(count("*").alias("riders"), F.sum("s").alias("total"))
        .withColumn("cluster", explode(array("own", lit(OVERALL_CLUSTER_ID))))
        .groupBy("model", "cluster")
        .agg(
            F.sum("riders").alias("riders"),
            (F.sum("total") / F.sum("riders")).alias("silhouette"),
        )
    )


def select_k(
    points: RiderPoints, k_values: Sequence[int] = range(2, 11), seed: int = SEED
) -> DataFrame:
    """Fit and score each ``k`` above 1 and below the number of distinct points, and flag the best silhouette."""
    n_distinct = count_distinct_points(points)
    k_values = sorted(k for k in set(k_values) if 1 < k < n_distinct)
    rows = []
    if k_values:
        fits = fit_kmeans(points, k_values, seed)
        means = mean_silhouettes(points, [fit.centres for fit in fits]).filter(
            col("cluster") == OVERALL_CLUSTER_ID
        )
        scores = [row.silhouette for row in sorted(means.collect())]
        best_k = k_values[scores.index(max(scores))]
        for k, fit, score in zip(k_values, fits, scores):
            rows.append(
                (k, points.count, fit.centres.tolist(), fit.inertia, score, k == best_k)
            )
    schema = "k int, riders bigint, centres array<array<double>>, inertia double, silhouette double, is_best boolean"
    return create_local_dataframe(points.rows.sparkSession, rows, schema)


def _assign_cells(batch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    cluster = nearest(batch, anchors)
    offsets = batch - anchors[cluster]
    shell = (
        np.log2(1 + np.linalg.norm(offsets, axis=1)) * _SHELLS_PER_DOUBLING
    ).astype(int)
    return (cluster * _SHELLS + shell) * _DIRECTIONS + offsets.argmax(
        axis=1
    ) % _DIRECTIONS


def _cell_silhouettes(
    batch: np.ndarray, cell_ids: np.ndarray, segments: np.ndarray, cell_sums: GroupSums
) -> Sequence:
    """Approximate silhouettes from cell moments, materialising only one segment's cells at a time."""
    if len(segments) < 2:
        return [None] * len(batch)
    mean_dists = np.empty((len(batch), len(segments)))
    sizes = np.empty(len(segments), int)
    for column, segment in enumerate(segments):
        cells = cell_sums.moments(
            segment * _CELLS_PER_SEGMENT, (segment + 1) * _CELLS_PER_SEGMENT
        )
        sizes[column], step = cells.sizes.sum(), 1 + _BLOCK_SIZE // len(cells.groups)
        for rows in (
            slice(start, start + step) for start in range(0, len(batch), step)
        ):
            mean_dists[rows, column] = (
                _distance_sums(batch[rows], cell_ids[rows], cells).sum(axis=1)
                / sizes[column]
            )
    return _compute_silhouettes(
        mean_dists, np.searchsorted(segments, cell_ids // _CELLS_PER_SEGMENT), sizes
    )[1]


def _distance_sums(
    batch: np.ndarray, cell_ids: np.ndarray, cells: Moments
) -> np.ndarray:
    """Approximate the sum of distances from each point to the riders in each cell.

    The mean squared distance is exact, but its square root overestimates the mean distance. The bias correction
    assumes that squared distances are log-normal, with the variance implied by the cell's spread.
    """
    means, variances = cells.means, cells.variances
    mean_sq_dist = squared_distances(batch, means) + variances.sum(axis=1)
    projected_var = (
        batch**2 @ variances.T
        - 2 * batch @ (means * variances).T
        + (means**2 * variances).sum(axis=1)
    )
    sq_dist_var = 4 * projected_var.clip(0) + 2 * (variances**2).sum(axis=1)
    # A rider's own cell includes a zero self-distance; the remaining distances vary only if there are at least two.
    own_cell_idx = np.nonzero(cell_ids[:, None] == cells.groups)
    size = cells.sizes[own_cell_idx[1]]
    sq_dist_var[own_cell_idx] *= (size - 2).clip(0) / size
    bias_factor = np.sqrt(np.sqrt(1 + sq_dist_var / np.maximum(mean_sq_dist**2, 1e-30)))
    mean_sq_dist[own_cell_idx] *= (size - 1) / size
    return np.sqrt(mean_sq_dist / bias_factor) * cells.sizes


def _compute_silhouettes(
    mean_dists: np.ndarray, own_idx: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rider's mean distances to the other segments and their silhouette score.

    ``mean_dists`` holds the mean distance to every segment, including the rider's zero self-distance.
    """
    own_entries = (np.arange(len(mean_dists)), own_idx)
    size = sizes[own_idx]
    within = mean_dists[own_entries] * size / np.maximum(size - 1, 1)
    inter_dists = mean_dists.copy()
    inter_dists[own_entries] = np.inf
    between = inter_dists.min(axis=1)
    denom = np.maximum(within, between)
    return inter_dists, np.divide(
        between - within,
        denom,
        out=np.zeros(len(mean_dists)),
        where=(size > 1) & (denom > 0),
    )
