"""Rider segmentation using seeded MLlib k-means, or deterministic k-means with stable cluster IDs across runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, xxhash64

from ridelens.functions.numbers import percent
from ridelens.joins import join_lookup
from ridelens.layout import collect_bounded, create_local_dataframe
from ridelens.operators.points import (
    MAX_SUM_ENTRIES,
    Moments,
    group_moments,
    map_points,
    nearest,
)
from ridelens.operators.profiles import RiderPoints, point_features
from ridelens.operators.splits import (
    SEED,
    SEGMENT_PARTITIONS,
    repartition_deterministically,
)
from ridelens.operators.usage import count_sessions, rank_stops
from ridelens.session import run_concurrently
from ridelens.workspace import cached

SEGMENTS = 8
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class SegmentModel:
    """Fitted segments, indexed by cluster ID.

    Riders are assigned to the nearest of the ``anchors``; ``centres`` are the resulting segment means. The two are
    equal once k-means has converged.
    """

    routes: list[str]
    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def label(self, df: DataFrame) -> DataFrame:
        """Replace each ``point`` with its ``cluster`` and its Euclidean ``distance`` to that segment's centre."""

        def assign_clusters(points: np.ndarray) -> tuple[Sequence, Sequence]:
            if not len(self.anchors):
                return [None] * len(points), [None] * len(points)
            cluster = nearest(points, self.anchors)
            return cluster, np.linalg.norm(points - self.centres[cluster], axis=1)

        return map_points(df, assign_clusters, "cluster int, distance double")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per segment and feature."""
        rows = (
            (cluster, *feature, size, value)
            for cluster, (size, centre) in enumerate(zip(self.sizes, self.centres))
            for feature, value in zip(point_features(self.routes), centre)
        )
        return create_local_dataframe(
            spark,
            rows,
            "cluster int, kind string, feature string, riders bigint, centre double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> SegmentModel:
        """Load a model from :meth:`to_table` output, using the stored centres as anchors."""
        rows = collect_bounded(table, MAX_SUM_ENTRIES, "entries in the segment centres")
        routes = sorted({row.feature for row in rows if row.kind == "route"})
        sizes = dict(sorted({(row.cluster, row.riders) for row in rows}))
        entries = {(row.cluster, row.kind, row.feature): row.centre for row in rows}
        centres = np.array(
            [
                [entries[cluster, *feature] for feature in point_features(routes)]
                for cluster in sizes
            ]
        )
        return cls(routes, centres, centres, np.array(list(sizes.values())))


class KMeansFit(NamedTuple):
    """Result of a seeded k-means fit: cluster centres and inertia (within-cluster sum of squared distances)."""

    centres: np.ndarray
    inertia: float


class KMeansState(NamedTuple):
    """Iteration state of the deterministic k-means, stored in plain lists so that it is JSON-serialisable."""

    iteration: int
    anchors: list[list[float]]
    centres: list[list[float]]
    sizes: list[int]

    def model(self, routes: list[str]) -> SegmentModel:
        return SegmentModel(
            routes,
            np.array(self.anchors),
            np.array(self.centres),
            np.array(self.sizes, int),
        )


def count_distinct_points(points: RiderPoints) -> int:
    """Count the distinct points, an upper bound on the number of segments."""
    return points.rows.agg(count_distinct(xxhash64("point"))).first()[0]


def fit_kmeans(
    points: RiderPoints, k_values: Sequence[int], seed: int = SEED
) -> list[KMeansFit]:
    """Fit MLlib k-means concurrently for each of ``k_values``, sharing one cached copy of the points."""
    spark = points.rows.sparkSession
    ordered = repartition_deterministically(points.rows, SEGMENT_PARTITIONS, "user_id")

    def fit(features: DataFrame, k: int) -> KMeansFit:
        if k == 1 or points.all_equal:
            moments = group_moments(
                points.rows,
                points.dimensions,
                lambda batch: np.zeros(len(batch), int),
                1,
            )
            return KMeansFit(
                moments.means, float(moments.variances.sum() * points.count)
            )
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS).fit(features)
        if len(model.clusterCenters()) < k:
            # Extreme outliers can dominate the default two initialisation steps; k steps find k distinct centres.
            model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, initSteps=k).fit(
                features
            )
        return KMeansFit(np.array(model.clusterCenters()), model.summary.trainingCost)

    # VectorAssembler uses a sparse vector when that is smaller, which is the case for nearly every rider.
    vectors = ordered.select(array_to_vector("point").alias("dense"))
    sized_vectors = vectors.withMetadata(
        "dense", {"ml_attr": {"num_attrs": points.dimensions}}
    )
    assembled = (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(sized_vectors)
        .drop("dense")
    )
    with cached(assembled) as features:
        return run_concurrently(spark, *(partial(fit, features, k) for k in k_values))


def segment_moments(points: RiderPoints, anchors: np.ndarray) -> Moments:
    """Assign riders to their nearest anchor and compute the moments of each segment."""
    return group_moments(
        points.rows, points.dimensions, partial(nearest, centres=anchors), len(anchors)
    )


def fit_seeded_segments(
    points: RiderPoints, k: int = SEGMENTS, seed: int = SEED
) -> SegmentModel:
    """Fit k-means and number the segments from 0 by descending size, breaking ties by smallest ``user_id``."""
    if not points.count:
        return KMeansState(0, [], [], []).model(points.routes)
    anchors = fit_kmeans(points, [k], seed)[0].centres
    moments = segment_moments(points, anchors)
    min_user_ids = np.zeros(len(moments.groups), int)
    if len(set(moments.sizes)) < len(moments.sizes):
        labels = map_points(
            points.rows, lambda batch: [nearest(batch, anchors)], "cluster int"
        )
        min_user_ids = [
            user_id
            for _, user_id in sorted(labels.groupBy("cluster").min("user_id").collect())
        ]
    ranked = moments.only(np.lexsort((min_user_ids, -moments.sizes)))
    return SegmentModel(
        points.routes, anchors[ranked.groups], ranked.means, ranked.sizes
    )


def main_route_start(points: RiderPoints, k: int = SEGMENTS) -> KMeansState:
    """Group riders by their most used route and initialise centres at the means of the ``k`` largest groups."""
    n_routes = len(points.routes)
    groups = group_moments(
        points.rows,
        points.dimensions,
        lambda batch: batch[:, :n_routes].argmax(axis=1),
        n_routes,
    )
    largest = groups.only(np.argsort(-groups.sizes, kind="stable")[:k])
    return KMeansState(0, [], largest.means.tolist(), largest.sizes.tolist())


def iterate_kmeans(
    points: RiderPoints, state: KMeansState, max_iterations: int = MAX_ITERATIONS
) -> Iterator[KMeansState]:
    """Run Lloyd's algorithm until convergence or ``max_iterations``, yielding the state after each iteration.

    An empty segment keeps its centre. This loop is needed because MLlib's DataFrame k-means supports neither custom
    initial centres nor stopping and resuming.
    """
    with cached(points.rows):
        while state.iteration < max_iterations and state.centres != state.anchors:
            centres, sizes = np.array(state.centres), np.zeros(len(state.centres), int)
            moments = segment_moments(points, centres)
            centres[moments.groups], sizes[moments.groups] = (
                moments.means,
                moments.sizes,
            )
            state = KMeansState(
                state.iteration + 1, state.centres, centres.tolist(), sizes.tolist()
            )
            yield state


def cluster_summary(labels: DataFrame) -> DataFrame:
    """Return each segment's riders, sessions and percentage of all sessions. Expects one labelled row per rider."""
    segments = labels.groupBy("cluster").agg(
        count("*").alias("riders"), F.sum("sessions").alias("sessions")
    )
    totals = segments.agg(
        struct(F.sum("riders").alias("riders"), F.sum("sessions").alias("sessions"))
    ).scalar()
    return segments.withColumn("totals", totals).select(
        *segments.columns,
        percent(col("sessions"), col("totals.sessions"), 2).alias("session_pct"),
        col("totals.riders").alias("total_riders"),
        col("totals.sessions").alias("total_sessions"),
    )


def cluster_projection(
    points: RiderPoints, model: SegmentModel, x: str, y: str
) -> DataFrame:
    """Project riders and their segment centres onto two route or daypart features. Unknown features default to 0."""
    names = [name for _, name in point_features(model.routes)]

    def rider_value(feature: str) -> Column:
        return (
            col("point")[names.index(feature)]
            if feature in names
            else lit(0).cast("bigint")
        )

    def centre_value(feature: str) -> Column:
        values = [
            float(centre[names.index(feature)]) if feature in names else 0.0
            for centre in model.centres
        ]
        return lit(values).cast("array<double>")[col("cluster")]

    labelled = model.label(
        points.rows.select(
            "user_id", rider_value(x).alias("x"), rider_value(y).alias("y"), "point"
        )
    )
    return labelled.drop("distance").withColumns(
        {"centre_x": centre_value(x), "centre_y": centre_value(y)}
    )


def attach_segments(rides: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each ride to its rider's ``cluster``, dropping rides of unlabelled riders."""
    return join_lookup(rides, labels.select("user_id", "cluster"), ["user_id"]).select(
        *rides.columns, "cluster"
    )


def segment_stops(rides: DataFrame, labels: DataFrame, sizes: np.ndarray) -> DataFrame:
    """Return sessions, riders, stop rank and mean sessions (over all segment riders) per segment and stop."""
    segment_size = lit(sizes.tolist()).cast("array<bigint>")[col("cluster")]
    usage = (
        attach_segments(count_sessions(rides, "user_id", "boarding_stop"), labels)
        .groupBy("cluster", "boarding_stop")
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("riders"))
    )
    return rank_stops(
        usage.withColumn("mean_per_rider", col("sessions") / segment_size), "cluster"
    )
