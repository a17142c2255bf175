"""Deterministic rider segmentation with stable cluster IDs, and the reports that reference them.

All jobs checkpoint the model in their ``output`` directory. Jobs with the same directory reuse one fitted model, and
the month-filtered reports also reuse its labels, as long as the archive files are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelens.operators import segments
from ridelens.operators.bus_load import STUDY_MONTHS, hourly_load, hourly_load_by_group
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules
from ridelens.operators.profiles import (
    RiderPoints,
    to_points,
    rider_points,
    route_profiles,
)
from ridelens.operators.segments import (
    MAX_ITERATIONS,
    SEGMENTS,
    KMeansState,
    SegmentModel,
)
from ridelens.operators.selection import filter_in, filter_by_months, filter_by_route
from ridelens.operators.silhouette import mean_silhouettes
from ridelens.operators.usage import to_rides
from ridelens.plans.inputs import read_clean_taps, read_rides
from ridelens.sources import files
from ridelens.sources.sinks import store, store_all, write_table
from ridelens.sources.tables import Inputs, input_fingerprint
from ridelens.workspace import output_folder

# Default cluster IDs for cohort reports.
STUDY_COHORT = (1, 2)


def converge_rider_segments(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    k: int = SEGMENTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Segment riders with k-means, initialised deterministically from their most used routes.

    Overwrites ``labels`` and ``centres`` (with the feature names). Each iteration is checkpointed under ``progress``,
    and a run on the same boardings resumes from the latest checkpoint.
    """
    output_dir = output_folder(spark, output, "cohorts")
    points, model = _run_resumable_kmeans(
        read_rides(spark, inputs), output_dir, k, max_iterations
    )
    outputs = {
        "labels": model.label(points.rows.drop("sessions")),
        "centres": model.to_table(spark).coalesce(1),
    }
    return store_all(outputs, output_dir)["labels"]


def segment_silhouette(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute the mean Euclidean silhouette score per segment and overall (reported as cluster -1)."""
    points, model = _run_resumable_kmeans(read_rides(spark, inputs), output)
    return mean_silhouettes(points, [model.anchors]).drop("model")


def cohort_boardings(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    clusters: Sequence[int] | None = STUDY_COHORT,
    leave_out_clusters: Sequence[int] = (),
    months: Sequence[int] | None = STUDY_MONTHS,
    leave_out_months: Sequence[int] = (),
) -> DataFrame:
    """Return boardings filtered by rider segment and month. ``None`` selects all segments or months."""
    cohort = filter_in(
        _load_labels(spark, inputs, output),
        col("cluster"),
        clusters,
        leave_out_clusters,
    )
    cohort_rides = segments.attach_segments(
        filter_by_months(read_rides(spark, inputs, months), None, leave_out_months),
        cohort,
    )
    return cohort_rides.withColumnRenamed("date", "start_date")


def cohort_hourly_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    clusters: Sequence[int] | None = STUDY_COHORT,
    months: Sequence[int] | None = STUDY_MONTHS,
    route: str | None = None,
) -> DataFrame:
    """Estimate riders per bus in each service hour for the selected segments, optionally filtered to one route."""
    boardings = cohort_boardings(spark, inputs, output, clusters, months=months)
    return hourly_load(filter_by_route(to_rides(boardings), route))


def segment_hourly_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    months: Sequence[int] = STUDY_MONTHS,
) -> DataFrame:
    """Break down each route's hourly bus load by segment for the selected months."""
    labelled_rides = segments.attach_segments(
        read_rides(spark, inputs, months), _load_labels(spark, inputs, output)
    )
    return hourly_load_by_group(labelled_rides, "cluster")


def segment_stop_usage(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Report boarding stop usage for each rider segment."""
    rides = read_rides(spark, inputs)
    points, model = _run_resumable_kmeans(rides, output)
    return segments.segment_stops(rides, model.label(points.rows), model.sizes)


def score_new_riders(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Assign the fare export's riders to the segments fitted on the archive, and include their previous segment.

    Overwrites ``centres`` and scores with the model reloaded from that table.
    """
    output_dir = output_folder(spark, output, "cohorts")
    points, fitted_model = _run_resumable_kmeans(read_rides(spark, inputs), output_dir)
    saved_model = SegmentModel.from_table(
        store(fitted_model.to_table(spark).coalesce(1), f"{output_dir}/centres")
    )
    scored = saved_model.label(
        to_points(
            route_profiles(read_clean_taps(spark, inputs, rules), saved_model.routes)
        )
    )
    previous_labels = fitted_model.label(points.rows).select(
        "user_id", col("cluster").alias("previous_cluster")
    )
    return scored.join(previous_labels.hint("merge"), "user_id", "left")


def _run_resumable_kmeans(
    rides: DataFrame,
    output: str | None,
    k: int = SEGMENTS,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[RiderPoints, SegmentModel]:
    """Fit k-means with checkpoints keyed by the points' fingerprint, so it never resumes from another dataset's."""
    spark = rides.sparkSession
    points = rider_points(rides)
    checkpoint_dir = (
        f"{output_folder(spark, output, 'cohorts')}/progress/{points.fingerprint}-{k}"
    )
    checkpoints = files.glob_paths(spark, f"{checkpoint_dir}/iteration-*.json")[
        :max_iterations
    ]
    initial_state = (
        KMeansState(**files.read_json_file(spark, checkpoints[-1]))
        if checkpoints
        else segments.main_route_start(points, k)
    )
    state = initial_state
    for state in segments.iterate_kmeans(points, initial_state, max_iterations):
        files.write_json_file(
            spark,
            f"{checkpoint_dir}/iteration-{state.iteration:06d}.json",
            state._asdict(),
        )
    return points, state.model(points.routes)


def _load_labels(spark: SparkSession, inputs: Inputs, output: str | None) -> DataFrame:
    output_dir = output_folder(spark, output, "cohorts")
    if not files.is_complete(
        spark,
        path := f"{output_dir}/riders/{input_fingerprint(spark, inputs, ['boardings'])}",
    ):
        points, model = _run_resumable_kmeans(read_rides(spark, inputs), output_dir)
        write_table(model.label(points.rows).select("user_id", "cluster"), path)
    return spark.read.schema("user_id bigint, cluster int").parquet(path)
