"""Test rider segmentation against brute-force, in-memory reference implementations."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from ridelens.operators import segments as segment_operators
from ridelens.operators.profiles import rider_points
from ridelens.operators.silhouette import select_k
from ridelens.plans.modelling import cohorts, segments
from ridelens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    run_reference_sql,
)


def load_rider_matrix(folder):
    """Return the sorted rider IDs and the corresponding feature matrix."""
    profiles = sorted(run_reference_sql("rider_profiles", folder)[1])
    return [row[0] for row in profiles], np.array(
        [[*row[1], *row[2:]] for row in profiles], float
    )


def pairwise_distances(points, others):
    return np.column_stack([np.linalg.norm(points - other, axis=1) for other in others])


def compute_centroids(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )


def compute_silhouettes(distance_matrix, labels):
    """Compute each rider's silhouette score and nearest other cluster from a pairwise distance matrix."""
    scores = []
    for row, label in zip(distance_matrix, labels):
        b, neighbour = min(
            (row[labels == other].mean(), other)
            for other in np.unique(labels)
            if other != label
        )
        peer_count = np.sum(labels == label) - 1
        a = row[labels == label].sum() / max(peer_count, 1)
        scores.append(((b - a) / max(a, b) if peer_count else 0, neighbour))
    return np.array(scores).T


def reference_kmeans(points, max_iterations=300):
    main_routes = points[:, :-3].argmax(axis=1)
    top_routes = sorted(
        set(main_routes), key=lambda route: (-np.sum(main_routes == route), route)
    )[:8]
    centroids = np.array(
        [points[main_routes == route].mean(axis=0) for route in top_routes]
    )
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = pairwise_distances(points, centroids).round(9).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def collect_arrays_by_rider(df, *columns):
    return [
        np.array(values)
        for values in zip(*collect_sorted_rows(df, "user_id", *columns))
    ][1:]


def make_clustered_riders():
    """Build boardings for three clusters of 30, 20 and 10 riders, each with a distinct route and time."""
    groups = [("A", "8:00", 30), ("B", "13:00", 20), ("C", "19:00", 10)]
    return [
        make_boarding(user=100 * group + rider, route=route, time=time)
        for group, (route, time, size) in enumerate(groups)
        for rider in range(size)
        for _ in range(40 + rider % 10)
    ]


@pytest.fixture(scope="module")
def seeded(spark, larger_sample, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("segments"))
    return folder, *collect_arrays_by_rider(
        segments.segment_riders(spark, larger_sample, folder),
        "cluster",
        "distance",
        "sessions",
    )


@pytest.fixture(scope="module")
def cohort_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cohorts"))


def test_seeded_segments_converge_and_are_numbered_by_size(
    spark, larger_sample, seeded
):
    folder, labels, distances, sessions = seeded
    _, points = load_rider_matrix(larger_sample)
    centroid_distances = pairwise_distances(points, compute_centroids(points, labels))
    sizes = list(np.bincount(labels))
    assert len(sizes) == 8 and sizes == sorted(sizes, reverse=True)
    assert list(labels) == list(centroid_distances.argmin(axis=1))
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert list(sessions) == list(points[:, :-3].sum(axis=1))
    profiles = (
        spark.read.parquet(f"{folder}/profiles").toPandas().sort_values("user_id")
    )
    assert list(profiles["cluster"]) == list(labels)
    assert list(profiles.filter(regex="^stop_").sum(axis=1)) == list(sessions)


def test_seeded_segment_reports_match_labels(spark, larger_sample, seeded):
    folder, labels, _, sessions = seeded
    _, points = load_rider_matrix(larger_sample)
    summary_df = segments.segment_summary(spark, larger_sample)
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        spark.read.parquet(f"{folder}/summary")
    )
    for cluster, rider_count, ride_count, share, *totals in collect_sorted_rows(
        summary_df
    ):
        assert (rider_count, ride_count) == (
            np.sum(labels == cluster),
            sessions[labels == cluster].sum(),
        )
        assert (share, *totals) == (
            round(100 * ride_count / sessions.sum(), 2),
            len(labels),
            sessions.sum(),
        )

    routes = sorted(
        row[0] for row in run_reference_sql("route_popularity_tiers", larger_sample)[1]
    )
    features = [*routes, "morning", "midday", "evening"]
    centroids = compute_centroids(points, labels)
    centroid_rows = collect_sorted_rows(
        segments.segment_centres(spark, larger_sample, [1, 2, 5], [2]),
        "cluster",
        "feature",
        "centre",
    )
    assert_same_rows(
        centroid_rows,
        [(n, *entry) for n in (1, 5) for entry in zip(features, centroids[n].tolist())],
    )

    projection_df = segments.segment_projection(
        spark, larger_sample, x=routes[3], y="No such route"
    )
    x, y, centre_x, centre_y = collect_arrays_by_rider(
        projection_df, "x", "y", "centre_x", "centre_y"
    )
    assert list(x) == list(points[:, 3]) and centre_x == pytest.approx(
        centroids[labels, 3]
    )
    assert not y.any() and not centre_y.any()


def test_squared_silhouettes_are_exact(spark, larger_sample, seeded):
    _, points = load_rider_matrix(larger_sample)
    scores_df = segments.rider_squared_silhouette(spark, larger_sample)
    labels, *actual = collect_arrays_by_rider(
        scores_df, "cluster", "silhouette", "neighbour"
    )
    assert list(labels) == list(seeded[1])
    assert np.array(actual) == pytest.approx(
        compute_silhouettes(pairwise_distances(points, points) ** 2, labels), abs=1e-9
    )


def test_segment_count_is_capped_by_distinct_points_and_ties_break_by_rider_id(
    spark, tables
):
    inputs = tables(
        boardings=[
            make_boarding(user=user, route=route)
            for user, route in enumerate("BACCCAB")
        ]
    )
    assert list(
        collect_arrays_by_rider(segments.segment_riders(spark, inputs), "cluster")[0]
    ) == [1, 2, 0, 0, 0, 2, 1]
    assert collect_sorted_rows(
        segments.choose_segment_count(spark, inputs), "k", "is_best"
    ) == [(2, True)]
    identical_inputs = tables(boardings=[make_boarding(user=1), make_boarding(user=2)])
    assert collect_sorted_rows(
        segments.rider_squared_silhouette(spark, identical_inputs)
    ) == [(1, 0, None, None), (2, 0, None, None)]
    assert collect_sorted_rows(cohorts.segment_silhouette(spark, identical_inputs)) == [
        (-1, 2, None),
        (0, 2, None),
    ]


def test_extreme_outliers_do_not_reduce_segment_count(spark, tables):
    counts = [20_000, 600, *range(1, 9)]
    inputs = tables(
        boardings=[
            make_boarding(user=user)
            for user, count in enumerate(counts)
            for _ in range(count)
        ]
    )
    assert segments.segment_summary(spark, inputs).count() == 8


def test_recovers_synthetic_clusters(spark, tables):
    inputs = tables(boardings=make_clustered_riders())
    assert collect_sorted_rows(
        segments.choose_segment_count(spark, inputs, range(2, 6)).where("is_best"), "k"
    ) == [(3,)]
    assert (
        list(
            collect_arrays_by_rider(
                segments.segment_riders(spark, inputs, k=3), "cluster"
            )[0]
        )
        == [0] * 30 + [1] * 20 + [2] * 10
    )


@pytest.mark.parametrize("inputs", ["larger_sample", "awkward_tables"])
def test_k_sweep_matches_reference_inertia_and_silhouette(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    _, points = load_rider_matrix(folder)
    sweep = sorted(segments.choose_segment_count(spark, folder).collect())
    distance_matrix = pairwise_distances(points, points)
    assert [(row.k, len(row.centres), row.riders) for row in sweep] == [
        (k, k, len(points)) for k in range(2, 11)
    ]
    assert [row for row in sweep if row.is_best] == [
        max(sweep, key=lambda row: row.silhouette)
    ]
    for row in sweep:
        centroid_distances = pairwise_distances(points, np.array(row.centres))
        assert row.inertia == pytest.approx(np.sum(centroid_distances.min(axis=1) ** 2))
        assert row.silhouette == pytest.approx(
            compute_silhouettes(distance_matrix, centroid_distances.argmin(axis=1))[
                0
            ].mean(),
            abs=0.005,
        )


@pytest.mark.parametrize("inputs", ["sample", "larger_sample", "awkward_tables"])
def test_deterministic_segments_and_silhouettes_match_reference(
    spark, request, inputs, cohort_folder
):
    folder = request.getfixturevalue(inputs)
    _, points = load_rider_matrix(folder)
    labels, centroids = reference_kmeans(points)
    actual_labels, distances = collect_arrays_by_rider(
        cohorts.converge_rider_segments(spark, folder, cohort_folder),
        "cluster",
        "distance",
    )
    assert list(actual_labels) == list(labels)
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )
    scores = compute_silhouettes(pairwise_distances(points, points), labels)[0]
    overall, *per_cluster = collect_sorted_rows(
        cohorts.segment_silhouette(spark, folder, cohort_folder)
    )
    assert overall == pytest.approx((-1, len(points), scores.mean()), abs=0.005)
    assert per_cluster == [
        pytest.approx((n, np.sum(labels == n), scores[labels == n].mean()), abs=0.025)
        for n in set(labels)
    ]


def test_stopped_run_resumes_from_last_iteration(
    spark, larger_sample, output, monkeypatch
):
    _, points = load_rider_matrix(larger_sample)
    unconverged_df = cohorts.converge_rider_segments(
        spark, larger_sample, output, max_iterations=2
    )
    labels, centroids = reference_kmeans(points, 2)
    assert collect_arrays_by_rider(unconverged_df, "distance")[0] == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).glob("progress/*/*.json")
    }
    monkeypatch.delattr(segment_operators, "main_route_start")
    resumed_df = cohorts.converge_rider_segments(spark, larger_sample, output)
    assert (
        list(collect_arrays_by_rider(resumed_df, "cluster")[0])
        == list(reference_kmeans(points)[0])
        != list(labels)
    )
    assert len(checkpoint_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )


def test_cohort_reports_match_labels(spark, sample, cohort_folder):
    rider_ids, points = load_rider_matrix(sample)
    cluster_by_rider = dict(zip(rider_ids, reference_kmeans(points)[0].tolist()))
    rides = [
        (*ride, cluster_by_rider[ride.user_id])
        for ride in read_table(spark, sample, "boardings").collect()
    ]
    october_rides = [ride for ride in rides if ride[3].month == 10]
    cohort_df = cohorts.cohort_boardings(spark, sample, cohort_folder)
    assert_same_rows(
        cohort_df.collect(), [ride for ride in october_rides if ride[6] in (1, 2)]
    )
    other_cohort_df = cohorts.cohort_boardings(
        spark, sample, cohort_folder, None, [0], None, [10]
    )
    assert_same_rows(
        other_cohort_df.collect(),
        [ride for ride in rides if ride[3].month != 10 and ride[6] != 0],
    )

    hourly_counts = Counter(
        (ride[2], ride[4] // 3600, ride[6]) for ride in october_rides
    )
    day_counts = Counter(
        key[:2]
        for key in {(ride[2], ride[4] // 3600, ride[3]) for ride in october_rides}
    )
    expected = [
        (
            *key,
            n,
            day_counts[key[:2]],
            n / day_counts[key[:2]] / (2 if key[1] <= 18 else 1),
        )
        for key, n in hourly_counts.items()
    ]
    assert_same_rows(
        cohorts.segment_hourly_load(spark, sample, cohort_folder).collect(), expected
    )

    hourly_load = collect_sorted_rows(
        cohorts.cohort_hourly_load(spark, sample, cohort_folder),
        "hour",
        "sessions",
        "service_days",
    )
    dates_by_hour = {
        hour: [
            ride[3]
            for ride in october_rides
            if ride[6] in (1, 2) and ride[4] // 3600 == hour
        ]
        for hour in range(24)
    }
    assert hourly_load == [
        (hour, len(dates_by_hour[hour]), len(set(dates_by_hour[hour])))
        for hour in range(6, 24)
    ]

    ride_counts = Counter((ride[6], ride[5]) for ride in rides)
    cluster_sizes = Counter(cluster_by_rider.values())
    rider_counts = Counter(
        key[:2] for key in {(ride[6], ride[5], ride[1]) for ride in rides}
    )
    ranks = {
        key: sum(
            other[0] == key[0]
            and (-ride_counts[other], other) <= (-ride_counts[key], key)
            for other in ride_counts
        )
        for key in ride_counts
    }
    expected = [
        (*key, n, rider_counts[key], n / cluster_sizes[key[0]], ranks[key])
        for key, n in ride_counts.items()
    ]
    assert_same_rows(
        cohorts.segment_stop_usage(spark, sample, cohort_folder).collect(), expected
    )


def test_new_riders_are_scored_with_saved_centroids(spark, tables, output):
    historical_boardings = [
        make_boarding(user=1, route="morning"),
        make_boarding(user=2, route="B", time="13:00"),
    ]
    taps = raw_taps("13:00", user=1, route="B") + raw_taps(
        "8:00", "9:00", user=3, route="Unknown", first_id=2
    )
    taps += raw_taps("6:30", user=4, route="Unknown", first_id=4)
    scored_df = cohorts.score_new_riders(
        spark, tables(boardings=historical_boardings, fare_taps=taps), output
    )
    assert_same_rows(
        scored_df.collect(),
        [(1, 1, 0, 0.0, 1), (3, 2, 1, 2**0.5, None), (4, 1, 0, 2**0.5, None)],
    )
    assert spark.read.parquet(f"{output}/centres").count() == 2 * 5
    unscored_df = cohorts.score_new_riders(spark, tables(fare_taps=taps[:1]))
    assert collect_sorted_rows(unscored_df) == [(1, 1, None, None, None)]


def make_skewed_rides(spark, num_riders, num_routes):
    """Generate rides mostly on each rider's favourite route, with favourites skewed towards a few routes."""
    favourite_route_expr = (
        f"int({num_routes} * pow(pmod(xxhash64(user_id), 1000) / 1000, 3))"
    )
    trips_df = spark.range(num_riders).selectExpr(
        "id AS user_id", "explode(sequence(0, pmod(xxhash64(id, 1), 12))) AS trip"
    )
    return trips_df.selectExpr(
        "user_id",
        f"string(if(trip % 4 = 3, pmod(xxhash64(user_id, trip), {num_routes}), {favourite_route_expr})) AS route",
        "int(3600 * (6 + pmod(xxhash64(user_id, trip % 2), 17))) AS start_time",
    )


def test_segments_are_independent_of_core_count(spark, cores):
    def fit_labels(num_cores):
        cores(num_cores)
        points = rider_points(make_skewed_rides(spark, 45_000, 6))
        return collect_sorted_rows(
            segment_operators.fit_seeded_segments(points, k=4).label(points.rows),
            "user_id",
            "cluster",
        )

    assert fit_labels(1) == fit_labels(6)


def test_silhouette_is_within_tolerance_with_500_routes(spark):
    points = rider_points(make_skewed_rides(spark, 2500, 500))
    matrix = np.array([row.point for row in points.rows.collect()], float)
    squared_norms = np.square(matrix).sum(axis=1)
    distance_matrix = np.sqrt(
        squared_norms[:, None] + squared_norms - 2 * matrix @ matrix.T
    )
    assert len(points.routes) == 500
    for row in select_k(points, [2, 10]).collect():
        exact_scores = compute_silhouettes(
            distance_matrix,
            pairwise_distances(matrix, np.array(row.centres)).argmin(axis=1),
        )[0]
        assert row.silhouette == pytest.approx(exact_scores.mean(), abs=0.005)


def test_reports_reuse_stored_labels(spark, sample, output, monkeypatch):
    first_result = collect_sorted_rows(
        cohorts.cohort_hourly_load(spark, sample, output)
    )
    monkeypatch.delattr(cohorts, "rider_points")
    assert (
        collect_sorted_rows(cohorts.cohort_hourly_load(spark, sample, output))
        == first_result
    )
