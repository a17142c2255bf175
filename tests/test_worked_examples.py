"""Test report jobs on small datasets against manually calculated expected values."""

from datetime import date, timedelta

import pytest

from ridelens.cli import jobs
from ridelens.operators.deliveries import HEADER
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    weather_day,
)

JOBS = jobs()
TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    MONDAY + timedelta(days) for days in range(1, 5)
)


@pytest.fixture
def run(spark, tables):
    return lambda job_name, options=None, **table_rows: JOBS[job_name](
        spark, tables(**table_rows), **(options or {})
    )


def rides(count, **overrides):
    """Build `count` boarding rows, each with a distinct session ID and user ID."""
    return [
        make_boarding(session=index, user=index, **overrides) for index in range(count)
    ]


def test_groups_repeat_taps_into_bursts(run):
    taps = raw_taps("8:00", "8:04", "8:08", "8:13", "9:00", "9:00")
    assert collect_sorted_rows(run("repeat_tap_bursts", fare_taps=taps)) == [
        (1, "A", MONDAY, 28800, 29280, 480, 3, 3),
        (1, "A", MONDAY, 32400, 32400, 0, 2, 6),
    ]


def test_reports_wait_times_trip_loads_stop_boardings_and_unscheduled_taps(run):
    # Taps occur 100, 200, 300 and 400 seconds before the 8:10:30 bus. On Tuesday, one rider boards the same trip at its next stop.
    tap_times = ["8:08:50", "8:07:10", "8:05:30", "8:03:50"]
    taps = [
        tap
        for user, time in enumerate(tap_times)
        for tap in raw_taps(time, user=user, first_id=user)
    ]
    taps += raw_taps("9:00", day="2021-03-02", first_id=8) + raw_taps(
        "9:00", route="a", first_id=9
    )
    table_rows = dict(
        fare_taps=taps,
        timetable_cells=make_timetable_cells(
            "A", Mill=["8:10:30", "10:00"], Quay=["9:05", "11:00"]
        ),
    )
    expected_waits = [("A", 8, 4, 175, 250, 325, 400), ("A", 9, 1, 300, 300, 300, 300)]
    assert (
        collect_sorted_rows(run("boarding_wait_quartiles", **table_rows))
        == expected_waits
    )
    expected_loads = [("A", 0, 5, 2, 2.5, 4, MONDAY), ("A", 1, 0, 0, None, 0, None)]
    assert (
        collect_sorted_rows(run("scheduled_trip_loads", **table_rows)) == expected_loads
    )
    assert collect_sorted_rows(run("stop_boardings", **table_rows)) == [
        ("A", "Mill", 4, 4),
        ("A", "Quay", 1, 1),
    ]
    assert collect_sorted_rows(run("unscheduled_route_taps", **table_rows)) == [
        ("a", 1, 1, MONDAY, MONDAY)
    ]


def test_previews_stop_reassignments(run):
    existing_boardings = [
        *rides(2, time="08:00"),
        make_boarding(time="08:30"),
        make_boarding(time="22:00"),
    ]
    result_df = run(
        "preview_stop_changes",
        boardings=existing_boardings,
        timetable_cells=make_timetable_cells("A", Mill=["8:10"], Quay=["8:40"]),
    )
    assert collect_sorted_rows(result_df) == [
        ("A", "Mill", None, 1),
        ("A", "Mill", "Mill", 2),
        ("A", "Mill", "Quay", 1),
    ]


def test_file_audit_detects_malformed_and_duplicate_files(run):
    lines = [
        "1,2,3,A,2021-03-02,8:00",
        "2,2,3,A,2021/03/01,",
        '3,2,3,"A,2021-03-01,8:00',
        "4,x,3,A,2021-03-05,8:00",
    ]
    csv_text = "\r\n".join([HEADER, "", *lines])
    files = [
        (1, "a", csv_text),
        (2, "b", csv_text),
        (3, "c", ""),
        (4, "d", "\n".join(lines)),
    ]
    assert collect_sorted_rows(run("tap_file_audit", tap_files=files)) == [
        (1, True, 4, 1, 1, 2, MONDAY, TUESDAY, None),
        (2, True, 4, 1, 1, 2, MONDAY, TUESDAY, 1),
        (3, False, 0, 0, 0, 0, None, None, None),
        (4, False, 3, 0, 0, 0, None, None, None),
    ]


def test_reports_repeated_sessions_coverage_and_duplicate_counts(run):
    later_date = MONDAY + timedelta(800)
    rows = (
        [make_boarding(1)] * 2
        + [make_boarding(2), make_boarding(2, route="B")]
        + [make_boarding(3)] * 2
        + [make_boarding(3, user=2)]
    )
    rows.append(make_boarding(4, day=later_date))
    assert collect_sorted_rows(run("repeated_session_audit", boardings=rows)) == [
        (1, 2, 1, 1, 1, "copied"),
        (2, 2, 2, 1, 2, "reused"),
        (3, 3, 2, 2, 1, "both"),
    ]
    expected_coverage = (8, 6, 2, 2, 4, "01-Mar-2021", "10-May-2023", 2, 2, 10)
    assert collect_sorted_rows(run("ridership_coverage", boardings=rows)) == [
        expected_coverage
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(run("distinct_boardings", boardings=rows))
    ] == [2, 1, 1, 2, 1, 1]


def test_first_and_last_boardings(run):
    rows = [
        make_boarding(session=minute, time=f"08:{minute}") for minute in range(10, 25)
    ]
    assert collect_sorted_rows(
        run("first_and_last_boardings", boardings=rows), "side", "place", "session_id"
    ) == [
        *(("first", rank, 9 + rank) for rank in range(1, 12)),
        *(("last", rank, 25 - rank) for rank in range(1, 12)),
    ]


def test_detects_weekly_usage_dips(run):
    sessions_by_week = {
        (2020, 39): 2,
        (2021, 39): 1,
        (2021, 40): 2,
        (2021, 41): 2,
        (2021, 43): 1,
    }
    rows = [
        ride
        for week, count in sessions_by_week.items()
        for ride in rides(count, day=date.fromisocalendar(*week, 1))
    ]
    expected_dips = [("A", 40, 2, 3, True, False), ("A", 41, 2, 2, False, True)]
    assert (
        collect_sorted_rows(run("weekly_usage_dips", boardings=rows)) == expected_dips
    )


def test_route_monthly_trend(run):
    rows = (
        rides(1, day=date(2020, 1, 6))
        + rides(3, day=date(2020, 12, 1))
        + rides(2, day=date(2021, 1, 4)) * 2
    )
    assert collect_sorted_rows(run("route_monthly_trend", boardings=rows)) == [
        ("A", 2020, 1, "Jan-2020", 1, 1, 5, None),
        ("A", 2020, 12, "Dec-2020", 3, 3, 3, None),
        ("A", 2021, 1, "Jan-2021", 4, 2, 5, 1),
    ]


@pytest.mark.parametrize(
    "pool_years, expected",
    [
        (
            True,
            [(1, 1, 4, 3, 2.0, 5.0), (5, 3, 2, 2, 5.2, 4.0), (5, 3, 4, 3, 5.2, 5.0)],
        ),
        (
            False,
            [(1, 1, 1, 1, 2.0, 2.0), (5, 3, 2, 2, 5.2, 4.0), (5, 3, 3, 3, 5.2, 6.0)],
        ),
    ],
)
def test_pool_years_controls_aggregation_across_years(run, pool_years, expected):
    # The last two dates fall in ISO week 53 of 2020; the first and last fall in January of different years.
    rides_by_date = {date(2020, 1, 6): 1, date(2020, 12, 31): 2, date(2021, 1, 1): 3}
    rows = [
        ride for day, count in rides_by_date.items() for ride in rides(count, day=day)
    ]
    weather_rows = [
        weather_day(day, rain=2.0 * count) for day, count in rides_by_date.items()
    ]
    result_df = run(
        "export_enriched_report",
        {"pool_years": pool_years},
        boardings=rows,
        daily_weather=weather_rows,
    )
    usage_columns = (
        f"{metric}_{period}"
        for period in ("weekly", "monthly")
        for metric in ("total_sessions", "unique_users")
    )
    daily_rows = collect_sorted_rows(
        result_df.select(
            "date", *usage_columns, "avg_weekly_rain", "avg_monthly_rain"
        ).distinct()
    )
    assert [row[1:] for row in daily_rows] == expected


def test_reports_seasonal_usage_by_tier_and_top_routes(run):
    # The median of 2, 3 and 6 distinct sessions is 3.
    rows = (
        rides(6, route="A")
        + rides(2, route="A", day=date(2021, 7, 1))
        + rides(4, route="A", day=TUESDAY)
    )
    rows += (
        rides(3, route="B")
        + rides(2, route="C")
        + rides(1, route="D")
        + rides(1, route="E")
    )
    assert collect_sorted_rows(
        run("tier_season_usage", {"min_usages": 2}, boardings=rows)
    ) == [
        ("Highly Popular", "Summer", 1, 2, 2, 1, 2),
        ("Highly Popular", "Winter", 1, 10, 6, 2, 5),
        ("Less Popular", "Winter", 1, 2, 2, 1, 2),
        ("Moderately Popular", "Winter", 1, 3, 3, 1, 3),
        ("Untiered", "Winter", 2, 2, 1, 2, 1),
    ]
    assert collect_sorted_rows(run("top_routes", boardings=rows)) == [
        (1, "A", 6),
        (2, "B", 3),
    ]


def test_reports_wet_day_ridership_weather_gaps_and_period_means(run):
    daily_inputs = {
        MONDAY: (3, 0.0, 0.0),
        TUESDAY: (5, 0.0, 0.0),
        WEDNESDAY: (2, 4.0, 0.0),
        THURSDAY: (1, 4.0, 1.0),
    }
    daily_inputs[FRIDAY] = (6, None, 1.0)
    table_rows = dict(
        boardings=[
            ride
            for day, (count, *_) in daily_inputs.items()
            for ride in rides(count, day=day)
        ],
        daily_weather=[
            weather_day(day, rain=rain, snow=snow)
            for day, (_, rain, snow) in daily_inputs.items()
        ],
    )
    table_rows["boardings"] += rides(1, day=date(2021, 4, 1))
    expected_condition_stats = [
        ("dry", 2, 4, 1),
        ("rain", 1, 2, 0.5),
        ("snow", 1, 1, 0.25),
        ("unknown", 1, 6, 1.5),
    ]
    assert collect_sorted_rows(run("wet_day_ridership", **table_rows)) == [
        ("A", "Winter", *stats) for stats in expected_condition_stats
    ]
    expected_gaps = [
        (FRIDAY, "incomplete", 1, 6, 6),
        (date(2021, 4, 1), "absent", 12, 1, 1),
    ]
    assert collect_sorted_rows(run("weather_gap_report", **table_rows)) == expected_gaps
    # Three of the eleven rides with a non-null rain reading had 4 mm of rain.
    rain_means_df = run("period_weather_means", **table_rows).filter("feature = 'rain'")
    assert collect_sorted_rows(rain_means_df) == [
        ("month", 3, "rain", 11, 1.09),
        ("week", 9, "rain", 11, 1.09),
    ]


def test_weather_correlations_are_weighted_by_ride_or_by_day(run):
    # Over the six rides, the centered sums of squares are 4/3 for rain and 10/3 for sessions; the cross-product sum is -2/3.
    daily_inputs = {MONDAY: (1, 0.0), TUESDAY: (2, 1.0), WEDNESDAY: (3, 0.0)}
    table_rows = dict(
        boardings=[
            ride
            for day, (count, _) in daily_inputs.items()
            for ride in rides(count, day=day)
        ],
        daily_weather=[
            weather_day(day, rain=rain_mm, max_temperature=10.0 - count)
            for day, (count, rain_mm) in daily_inputs.items()
        ],
    )
    matrix = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run("weather_correlation_matrix", **table_rows))
    }
    assert len(matrix) == 169 and matrix["rain", "total_sessions_daily"] == (
        6,
        pytest.approx(-(0.1**0.5)),
    )
    assert matrix["total_sessions_daily", "max_temperature"] == (6, pytest.approx(-1))
    assert matrix["snow", "snow"] == (6, None)
    daily_corr = dict(
        collect_sorted_rows(
            run("route_weather_correlation", **table_rows), "feature", "correlation"
        )
    )
    assert (daily_corr["rain"], daily_corr["max_temperature"], daily_corr["snow"]) == (
        pytest.approx(0),
        pytest.approx(-1),
        None,
    )


def test_counts_transfers_between_routes(run):
    trips = [
        (1, "A", "08:00"),
        (1, "B", "08:20"),
        (1, "A", "10:00"),
        (2, "A", "09:00"),
        (2, "B", "10:30"),
    ]
    trips += [
        (3, "A", "07:00"),
        (3, "B", "07:00"),
        (4, "B", "07:00"),
        (4, "B", "07:10"),
    ]
    rows = [
        make_boarding(user=user, route=route, time=time) for user, route, time in trips
    ]
    assert collect_sorted_rows(run("route_transfers", boardings=rows)) == [
        ("A", "B", 2, 2, 55)
    ]


def test_reports_frequency_bands_rankings_and_rider_profiles(run):
    rows = [make_boarding(user=1)] * 21 + [
        make_boarding(user=2, time="18:00", stop="Quay")
    ] * 2
    rows += [
        make_boarding(user=3, time="06:30", stop="Quay"),
        make_boarding(user=3, time="12:00"),
    ]
    assert collect_sorted_rows(run("frequency_band_shares", boardings=rows)) == [
        ("A", "0-20", 1, 2, 4, 66.67, 16),
        ("A", "20-50", 2, 1, 21, 33.33, 84),
        ("A", "50+", 3, 0, 0, 0, 0),
    ]
    expected_rider_ranks = [(1, 21, 1, 84.0), (2, 2, 2, 92.0), (3, 2, 3, 100.0)]
    assert_same_rows(
        run("rank_riders_by_usage", boardings=rows).collect(), expected_rider_ranks
    )
    assert collect_sorted_rows(run("rider_profiles", boardings=rows)) == [
        (1, [21], 21, 0, 0),
        (2, [2], 0, 0, 2),
        (3, [2], 0, 1, 0),
    ]
    expected_stop_profiles = [
        (1, [21, 0], 1, "Mill"),
        (2, [0, 2], 1, "Quay"),
        (3, [1, 1], 2, "Mill"),
    ]
    assert (
        collect_sorted_rows(run("rider_stop_profiles", boardings=rows))
        == expected_stop_profiles
    )
    expected_stop_ranks = [("A", "Mill", 22, 88.0, 1), ("A", "Quay", 3, 12.0, 2)]
    assert_same_rows(
        run("route_stop_ranking", boardings=rows).collect(), expected_stop_ranks
    )


def test_baseline_forecasts_on_linear_trend(run):
    days = [MONDAY + timedelta(offset) for offset in range(15)]
    rows = [ride for count, day in enumerate(days, 1) for ride in rides(count, day=day)]
    result_df = run(
        "baseline_forecasts",
        {"steps": 2},
        boardings=rows,
        daily_weather=[weather_day(day) for day in days],
    )
    assert collect_sorted_rows(result_df, "model", "actual", "predicted") == [
        ("double_difference", 14, 14),
        ("double_difference", 15, 15),
        ("last_value", 14, 13),
        ("last_value", 15, 13),
        ("seasonal", 14, 2),
        ("seasonal", 15, 3),
    ]
