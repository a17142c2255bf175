"""Tests for cleaning, stop inference and enrichment against hand-computed results."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.layout import create_local_dataframe
from ridelens.operators.cleaning import CleaningRules, debounce_taps
from ridelens.operators.stops import assign_boarding_stop
from ridelens.operators.timetable import unpivot_timetable
from ridelens.plans.preparation.enrichment import enrich_boardings, impute_daily_weather
from ridelens.plans.preparation.stops import infer_boarding_stops
from ridelens.plans.preparation.taps import (
    UnreadableTapError,
    clean_fare_taps,
    tap_loss_funnel,
)
from ridelens.plans.preparation.timetables import (
    repair_timetable_clock,
    route_departures,
)
from ridelens.schemas import ENRICHED
from tests.support import (
    MONDAY,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    list_data_files,
    weather_day,
)


def read_csv_lines(folder):
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_debounce_keeps_last_tap_per_burst_and_splits_on_five_minute_gap(
    spark, tables, output
):
    cleaned = clean_fare_taps(
        spark,
        tables(fare_taps=raw_taps("8:00", "8:04", "8:08", "8:13", "8:13")),
        output,
    )
    assert collect_sorted_rows(cleaned, "session_id") == [(3,), (5,)]
    assert read_csv_lines(f"{output}/clean_taps") == [
        "session_id,user_id,route,start_date,start_time",
        "3,1,A,2021-03-01,08:08:00",
        "5,1,A,2021-03-01,08:13:00",
    ]


def test_service_hours_are_inclusive_and_configurable(spark, tables):
    times = ("05:59:59", "06:00:00", "23:00:00", "23:00:01")
    inputs = tables(
        fare_taps=raw_taps(*times) + raw_taps("12:00", day="2021-03-07", first_id=5)
    )
    assert collect_sorted_rows(clean_fare_taps(spark, inputs), "session_id") == [
        (2,),
        (3,),
    ]
    rules = CleaningRules("05:00", "22:00", closed_weekdays=(), repeat_seconds=1)
    assert collect_sorted_rows(
        clean_fare_taps(spark, inputs, rules=rules), "session_id"
    ) == [(1,), (2,), (5,)]


def test_malformed_taps_are_quarantined_or_raise_in_strict_mode(spark, tables, output):
    inputs = tables(
        fare_taps=raw_taps("8:00", "25:00", None)
        + raw_taps("9:00", day="2021-02-30", first_id=4)
    )
    assert clean_fare_taps(spark, inputs, output).count() == 1
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "object_id", "reason"
    )
    assert quarantined == [(2, "unreadable time"), (4, "unreadable date")]
    files_before = list_data_files(f"{output}/clean_taps")
    with pytest.raises(UnreadableTapError, match="Tap 2 has an unreadable time"):
        clean_fare_taps(spark, inputs, output, strict=True)
    assert list_data_files(f"{output}/clean_taps") == files_before
    assert (
        clean_fare_taps(
            spark, tables(fare_taps=raw_taps("8:00", "9:00", "")), output, strict=True
        ).count()
        == 2
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 1), st.integers(0, 1500)),
        min_size=3,
        max_size=40,
    )
)
def test_debounce_matches_python_reference(spark, taps):
    sorted_taps = sorted((user, time, session) for session, user, time in taps)
    retained_taps = [
        tap
        for tap, next_tap in zip(sorted_taps, sorted_taps[1:])
        if next_tap[0] != tap[0] or next_tap[1] - tap[1] >= 300
    ]
    schema = "session_id bigint, user_id bigint, start_time int, route string, start_date date"
    actual = debounce_taps(
        create_local_dataframe(spark, [(*tap, "A", MONDAY) for tap in taps], schema)
    )
    assert (
        collect_sorted_rows(actual, "user_id", "start_time", "session_id")
        == retained_taps + sorted_taps[-1:]
    )


def test_clock_repair_converts_to_pm_only_after_column_reaches_noon(spark, tables):
    times_by_stop = dict(
        A=["11:45", "--", "12:15", "12:45", "1:15"],
        B=["11:45", "1:15"],
        C=["12:15", "13:15", "2:15"],
    )
    repaired = repair_timetable_clock(
        spark, tables(timetable_cells=make_timetable_cells("R", **times_by_stop))
    )
    hours = [
        row[2] and row[2] / 3600
        for row in collect_sorted_rows(
            repaired, "stop_idx", "trip_idx", "departure_time"
        )
    ]
    assert hours == [11.75, None, 12.25, 12.75, 13.25, 11.75, 1.25, 12.25, 13.25, 14.25]


def test_unpivot_drops_null_and_empty_cells(spark):
    schema = "route string, trip_idx int, `Mill St.` string, `Qu``ay` string"
    grid = create_local_dataframe(
        spark, [("R", 0, "8:00", None), ("R", 1, "", "9:10")], schema
    )
    cells = unpivot_timetable(grid, ["Mill St.", "Qu`ay"])
    assert collect_sorted_rows(cells) == [
        ("R", 0, 0, "Mill St.", "8:00"),
        ("R", 1, 1, "Qu`ay", "9:10"),
    ]


def test_departure_time_ties_resolve_to_rightmost_stop(spark, tables):
    inputs = tables(
        timetable_cells=make_timetable_cells("R", Z=["8:10", "8:10"], B=["08:10:00"])
    )
    assert collect_sorted_rows(route_departures(spark, inputs)) == [
        ("R", 29400, "B", 1, 0, 3)
    ]


def test_stop_inference_requires_two_minute_lead_from_tap_minute(spark, tables):
    taps = [
        raw_taps(time, user=n, first_id=n)[0]
        for n, time in enumerate(["8:08:59", "8:09:00", "8:19:00"])
    ]
    inputs = tables(
        fare_taps=taps,
        timetable_cells=make_timetable_cells("A", Mill=["8:10"], Quay=["8:20"]),
    )
    assert collect_sorted_rows(
        infer_boarding_stops(spark, inputs), "user_id", "boarding_stop"
    ) == [(0, "Mill"), (1, "Quay")]
    assert infer_boarding_stops(spark, inputs, lead_minutes=1).count() == 3


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(0, 400) | st.integers(86000, 86399), min_size=1, max_size=12)
)
def test_stop_inference_matches_brute_force_search(spark, departures):
    times = [*range(0, 500, 7), *range(85800, 86400, 7)]
    candidates = {
        time: [
            departure for departure in departures if departure >= time // 60 * 60 + 120
        ]
        for time in times
    }
    schema = "route string, departure_time int, stop_name string, trip_idx int"
    actual = assign_boarding_stop(
        create_local_dataframe(
            spark, [("A", time) for time in times], "route string, start_time int"
        ),
        create_local_dataframe(
            spark,
            [("A", departure, str(departure), 0) for departure in departures],
            schema,
        ),
    )
    assert collect_sorted_rows(actual) == [
        ("A", time, str(min(candidates[time]))) for time in times if candidates[time]
    ]


def test_loss_funnel_records_reason_for_every_removed_tap(spark, tables, output):
    taps = raw_taps(None, "soon", "5:00", "8:00", "8:01", "22:00")
    taps += raw_taps("8:00", day="2021-03-07", first_id=7) + raw_taps(
        "8:00", route="B", first_id=8
    )
    taps += raw_taps("8:00", day="2021-03-02", first_id=9)
    cells = make_timetable_cells("A", Mill=["9:00"])
    inputs = tables(
        fare_taps=taps, timetable_cells=cells, daily_weather=[weather_day(MONDAY)]
    )
    funnel = collect_sorted_rows(
        tap_loss_funnel(spark, inputs, output), "stage", "taps", "remaining"
    )
    assert funnel == [(stage, 1, max(9 - stage, 1)) for stage in range(1, 10)]
    assert dict(collect_sorted_rows(spark.read.parquet(f"{output}/removed_taps"))) == {
        1: "incomplete",
        2: "unreadable",
        3: "out_of_hours",
        4: "repeat",
        6: "no_departure",
        7: "sunday",
        8: "no_sheet",
        9: "no_weather",
    }


def test_missing_weather_is_imputed_with_boarding_weighted_mean(spark, tables):
    days = [MONDAY + timedelta(offset) for offset in range(3)]
    inputs = tables(
        boardings=[make_boarding(day=day) for day in [days[0]] * 3 + days[1:]],
        daily_weather=[
            weather_day(day, rain=rain, snow=None)
            for day, rain in zip(days, [10.0, 20.0, None])
        ],
    )
    actual = collect_sorted_rows(
        impute_daily_weather(spark, inputs), "date", "rain", "filled", "still_missing"
    )
    assert actual == [
        (days[0], 10.0, 0, 1),
        (days[1], 20.0, 0, 1),
        (days[2], 12.5, 1, 1),
    ]


def test_enrichment_counts_duplicates_aggregates_across_years_and_drops_days_without_weather(
    spark, tables, output
):
    days = [date(2022, 3, 9), date(2023, 3, 8)]
    rides = [make_boarding(day=days[0])] * 2 + [
        make_boarding(user=2, day=days[1]),
        make_boarding(user=3, day=date(2022, 3, 10)),
    ]
    enriched = enrich_boardings(
        spark, tables(boardings=rides, daily_weather=map(weather_day, days)), output
    )
    usage_columns = (
        "total_sessions_daily",
        "total_sessions_weekly",
        "unique_users_monthly",
        "overall_popularity",
    )
    assert collect_sorted_rows(enriched, "date", *usage_columns) == [
        (days[0], 2, 3, 2, None),
        (days[1], 1, 3, 2, None),
    ]
    assert enriched.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ENRICHED
    ]
    assert read_csv_lines(f"{output}/enriched")[0] == ",".join(ENRICHED.names)
