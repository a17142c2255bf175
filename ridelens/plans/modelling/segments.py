"""Rider segmentation using seeded k-means, with segments numbered by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelens.operators import profiles, segments, silhouette
from ridelens.operators.profiles import RiderPoints, rider_points
from ridelens.operators.segments import SEGMENTS, SegmentModel
from ridelens.operators.selection import filter_in
from ridelens.operators.splits import SEED
from ridelens.plans.inputs import MAIN_ROUTE, SECOND_ROUTE, read_rides
from ridelens.session import run_concurrently
from ridelens.sources.sinks import store_all
from ridelens.sources.tables import Inputs
from ridelens.workspace import materialize, output_folder


def segment_riders(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster riders into ``k`` segments by route and daypart usage.

    Overwrites ``labels``, ``centres``, ``summary`` (riders and share of sessions per segment) and ``profiles`` (each
    rider's segment and counts per route, daypart and stop).
    """
    return write_segments(
        read_rides(spark, inputs), output_folder(spark, output, "segments"), k, seed
    )


def write_segments(
    rides: DataFrame, folder: str, k: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster the riders in ``rides`` and write the tables listed in :func:`segment_riders`."""
    spark = rides.sparkSession
    (points, model), stops = run_concurrently(
        spark,
        lambda: _fit_segments(rides, k, seed),
        lambda: profiles.distinct_values(rides, "boarding_stop"),
    )
    labelled = materialize(model.label(profiles.with_profile(points)))
    labels = labelled.select("user_id", "sessions", "cluster", "distance")
    rider_profiles = profiles.with_stop_counts(
        labelled.drop("distance"), profiles.stop_profiles(rides, stops)
    )
    outputs = {
        "labels": labels,
        "profiles": profiles.expand_count_arrays(
            rider_profiles, route=points.routes, stop=stops
        ),
        "centres": model.to_table(spark).coalesce(1),
        "summary": segments.cluster_summary(labels),
    }
    return store_all(outputs, folder)["labels"]


def choose_segment_count(
    spark: SparkSession,
    inputs: Inputs,
    counts: Sequence[int] = range(2, 11),
    seed: int = SEED,
) -> DataFrame:
    """Evaluate candidate segment counts and select the one with the best silhouette score."""
    return silhouette.select_k(rider_points(read_rides(spark, inputs)), counts, seed)


def segment_centres(
    spark: SparkSession,
    inputs: Inputs,
    include: Sequence[int] | None = None,
    exclude: Sequence[int] = (),
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the segment centroids (mean boardings per route and daypart), optionally filtered by cluster ID."""
    _, model = _fit_segments(read_rides(spark, inputs), k, seed)
    return filter_in(model.to_table(spark), col("cluster"), include, exclude)


def segment_summary(
    spark: SparkSession, inputs: Inputs, k: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each segment's rider count and share of total sessions."""
    points, model = _fit_segments(read_rides(spark, inputs), k, seed)
    return segments.cluster_summary(model.label(points.rows))


def segment_projection(
    spark: SparkSession,
    inputs: Inputs,
    x: str = SECOND_ROUTE,
    y: str = MAIN_ROUTE,
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Project riders and their centroids onto two route or daypart features to inspect cluster separation."""
    return segments.cluster_projection(
        *_fit_segments(read_rides(spark, inputs), k, seed), x, y
    )


def rider_squared_silhouette(
    spark: SparkSession, inputs: Inputs, k: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Compute the exact silhouette score of each rider using squared distances."""
    points, model = _fit_segments(read_rides(spark, inputs), k, seed)
    return silhouette.squared_silhouettes(points, model.anchors)


def _fit_segments(
    rides: DataFrame, k: int, seed: int
) -> tuple[RiderPoints, SegmentModel]:
    points = rider_points(rides)
    return points, segments.fit_seeded_segments(points, k, seed)
