"""Vectorised operations on Arrow batches of rider points, using one matrix product for distances to all centres."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of non-zero sums collected to the driver. This also bounds the derived data sent to every task.
MAX_SUM_ENTRIES = 30_000_000

# Up to this many partial sums are collected directly, avoiding a shuffle per iteration.
_SMALL_SUMS_THRESHOLD = 100_000

# Distances within this relative tolerance are treated as ties, to absorb floating-point error.
_TIE_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """Size and per-feature mean and variance of each non-empty group, sorted by group id."""

    groups: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def only(self, selection: np.ndarray) -> Moments:
        return Moments(*(values[selection] for values in self))


class GroupSums(NamedTuple):
    """Sufficient statistics for :class:`Moments`, stored sparsely because most riders use only a few routes.

    ``places`` holds the sorted flat indices of a matrix's non-zero entries, and ``totals`` their values. The matrix has
    one row per group: the group size, then the per-feature sums, then the per-feature sums of squares.
    """

    dimensions: int
    places: np.ndarray
    totals: np.ndarray

    def moments(self, start: int, end: int) -> Moments:
        """Compute dense moments for the group ids in ``[start, end)``."""
        width = 1 + 2 * self.dimensions
        selection = slice(*np.searchsorted(self.places, [start * width, end * width]))
        groups, row = np.unique(self.places[selection] // width, return_inverse=True)
        sums = np.zeros((len(groups), width))
        sums[row, self.places[selection] % width] = self.totals[selection]
        means, mean_squares = np.hsplit(sums[:, 1:] / sums[:, :1], 2)
        return Moments(
            groups,
            sums[:, 0].astype(np.int64),
            means,
            (mean_squares - means**2).clip(0),
        )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    return (
        _squared_norms(points)[:, None]
        - 2 * (points @ centres.T)
        + _squared_norms(centres)
    ).clip(0)


def least(distances: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the column index of each point's minimum squared distance, breaking ties by lowest index."""
    min_dist = distances.min(axis=1)
    return (
        distances
        <= (min_dist + _TIE_TOLERANCE * (min_dist + _squared_norms(points)))[:, None]
    ).argmax(axis=1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return least(squared_distances(points, centres), points)


def map_points(
    df: DataFrame, func: Callable[[np.ndarray], Sequence], schema: str
) -> DataFrame:
    """Replace ``point`` with the columns in the DDL ``schema``, computed by ``func`` from each batch's point matrix."""
    base_schema = df.drop("point").schema
    added_schema = StructType.fromDDL(schema)
    base_names = base_schema.names
    added_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = map(pa.array, func(_to_matrix(batch)), added_types.values())
            yield pa.record_batch(
                [*batch.select(base_names).columns, *values],
                names=[*base_names, *added_types],
            )

    return df.mapInArrow(map_batches, StructType([*base_schema, *added_schema]))


def group_moments(
    df: DataFrame,
    dimensions: int,
    assign_groups: Callable[[np.ndarray], np.ndarray],
    max_groups: int,
) -> Moments:
    """Compute dense moments for a small number of groups; see :func:`group_sums`."""
    return group_sums(df, dimensions, assign_groups, max_groups).moments(0, max_groups)


def group_sums(
    df: DataFrame,
    dimensions: int,
    assign_groups: Callable[[np.ndarray], np.ndarray],
    max_groups: int,
) -> GroupSums:
    """Aggregate points by the group ids from ``assign_groups``, which returns one row of ids per grouping.

    Each task pre-aggregates its own points, so skewed group sizes add no cost. The values are integers, so the sums
    don't depend on partitioning or row order.
    """
    width = 1 + 2 * dimensions

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            points = _to_matrix(batch)
            row, feature = np.nonzero(points)
            point_idx = np.concatenate([np.arange(len(points)), row, row])
            offsets = np.concatenate(
                [np.zeros(len(points), int), 1 + feature, 1 + dimensions + feature]
            )
            values = np.concatenate(
                [np.ones(len(points)), points[row, feature], points[row, feature] ** 2]
            )
            parts = [
                sums,
                *(
                    (ids[point_idx] * width + offsets, values)
                    for ids in np.atleast_2d(assign_groups(points))
                ),
            ]
            sums = _sum_by_index(*map(np.concatenate, zip(*parts)))
        yield pa.record_batch(list(sums), names=["place", "total"])

    sums_df = df.select("point").mapInArrow(
        compute_partial_sums, "place bigint, total double"
    )
    if df.rdd.getNumPartitions() * max_groups * width > _SMALL_SUMS_THRESHOLD:
        sums_df = (
            sums_df.groupBy("place")
            .agg(F.sum("total").alias("total"))
            .limit(MAX_SUM_ENTRIES + 1)
        )
    indices, totals = _sum_by_index(
        *(column.to_numpy() for column in sums_df.toArrow().columns)
    )
    if len(indices) > MAX_SUM_ENTRIES:
        raise ValueError(
            f"Summarising points of {dimensions} features takes more than {MAX_SUM_ENTRIES} sums"
        )
    return GroupSums(dimensions, indices, totals)


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    return unique_indices, np.bincount(inverse, values).astype(float)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
