"""Hand-computed test cases for timetable editions, year boundaries, mixed formats and reports on stored output."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from ridelens.plans.maintenance.enriched import refresh_enriched_archive
from ridelens.plans.modelling.forecasts import forecast_selected_routes
from ridelens.plans.preparation.stops import match_taps_to_editions
from ridelens.plans.preparation.taps import standardise_tap_export
from ridelens.plans.reports.scorecard import route_scorecard
from ridelens.schemas import MEASURES
from ridelens.sources.csv import DATE_FORMATS_SETTING, csv_sink
from ridelens.sources.tables import read_table
from tests.support import (
    MONDAY,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    list_data_files,
    weather_day,
    workbook,
)


def test_tap_matches_stop_in_effective_edition(spark, tables, output):
    def make_edition(workbook_id, published_at, stop, time):
        return (
            workbook_id,
            "book.xlsx",
            published_at,
            workbook({"A": [["Title"], [stop], [time]]}),
        )

    initial_ts = datetime(2021, 3, 1, 9)
    revised_ts = datetime(2021, 3, 3, 12)
    # The last workbook is intentionally corrupt.
    workbooks = [
        make_edition(1, initial_ts, "Tie", "11:00"),
        make_edition(2, initial_ts, "Quay", "10:00"),
        make_edition(3, revised_ts, "Park", "11:30"),
    ]
    workbooks.append((4, "cut.xlsx", datetime(2021, 3, 2), b"PK"))
    taps = raw_taps("8:50", "9:00", "10:30") + raw_taps(
        "9:00", day="2021-03-02", first_id=4
    )
    taps += raw_taps("9:00", day="2021-03-03", first_id=5) + raw_taps(
        "9:00", day="2021-06-01", first_id=6
    )
    inputs = tables(
        fare_taps=taps,
        timetable_workbooks=workbooks,
        timetable_cells=make_timetable_cells("A", Mill=["11:00"]),
    )
    result = collect_sorted_rows(
        match_taps_to_editions(spark, inputs, output),
        "session_id",
        "workbook_id",
        "boarding_stop",
    )
    assert result == [
        (1, None, "Mill"),
        (2, 2, "Quay"),
        (4, 2, "Quay"),
        (5, 2, "Quay"),
        (6, 3, "Park"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/editions")) == [
        ("A", initial_ts, 2, revised_ts),
        ("A", revised_ts, 3, None),
    ]


def test_new_taps_rewrite_only_month_partitions_overlapping_their_week(
    spark, tables, output
):
    days = [
        date(2020, 1, 1),
        date(2020, 11, 30),
        date(2020, 12, 1),
        date(2020, 12, 31),
        date(2021, 1, 1),
    ]

    def run_refresh(taps):
        boardings = [make_boarding(day=day) for day in days[:4]] * 2
        weather = [weather_day(day, rain=float(day.day)) for day in days]
        inputs = tables(
            boardings=boardings,
            fare_taps=taps,
            daily_weather=weather,
            timetable_cells=make_timetable_cells("A", Q=["11:00"]),
        )
        columns = (
            "date",
            "week_year",
            "total_sessions_weekly",
            "total_sessions_monthly",
            "avg_weekly_rain",
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                refresh_enriched_archive(spark, inputs, output), *columns
            )
        ]

    unchanged_rows = [(2020, 2, 2, 1), (2020, 4, 2, 15.5), (2020, 4, 4, 15.5)]
    assert run_refresh([]) == [*unchanged_rows, (2020, 2, 4, 31)]
    files_before = list_data_files(f"{output}/enriched")
    new_taps = raw_taps("9:00", day="2021-01-01")
    assert run_refresh(new_taps) == [
        *unchanged_rows,
        (2020, 3, 4, 21),
        (2020, 3, 1, 21),
    ]
    files_after = list_data_files(f"{output}/enriched")
    assert {str(Path(name).parent) for name in files_before & files_after} == {
        "year=2020/month=1",
        "year=2020/month=11",
    }
    for marker_file in Path(output).glob("enriched/_merged/*"):
        marker_file.unlink()
    assert (
        len(run_refresh(new_taps)) == 5
        and list_data_files(f"{output}/enriched") == files_after
    )


def test_scorecard_is_identical_for_parquet_and_csv_input(spark, tables, output):
    taps = raw_taps("8:00") + raw_taps(
        "8:00", "9:00", day="2021-03-02", first_id=2, user=2
    )
    taps += raw_taps(
        *(f"{6 + n // 10}:{n % 10 * 6:02}" for n in range(51)), route="B", first_id=9
    )
    cells = make_timetable_cells(
        "A", Mill=["8:30"], Quay=["9:30"]
    ) + make_timetable_cells("B", Park=["11:30"])
    weather = [
        weather_day(MONDAY, rain=1.0, snow=1.0),
        weather_day(MONDAY + timedelta(1), rain=3.0, snow=2.0),
    ]
    result = collect_sorted_rows(
        route_scorecard(
            spark,
            tables(fare_taps=taps, timetable_cells=cells, daily_weather=weather),
            output,
        )
    )
    expected = [
        ("A", None, 3, 3, 2, 2, "Mill", 8, 0, "rain", pytest.approx(1)),
        ("B", None, 51, 51, 1, 1, "Park", 6, 100, None, None),
    ]
    csv_sink(spark.read.parquet(f"{output}/enriched"), f"{output}/text")
    assert (
        result
        == expected
        == collect_sorted_rows(route_scorecard(spark, {}, enriched=f"{output}/text"))
    )


def test_parses_mixed_date_and_time_formats(spark, tables, tmp_path, setting):
    raw_values = [
        ("6/8/2021", "12:30 AM"),
        (" 08-jun-2021", "12:30 pm "),
        ("2021-06-08", "12:30:00 PM"),
    ]
    raw_values += [("2/30/2021", "13:05 PM"), (None, "08:05:09 PM")]
    taps = [(tap_id, 1, 1, "A", *raw) for tap_id, raw in enumerate(raw_values)]
    result = collect_sorted_rows(standardise_tap_export(spark, tables(fare_taps=taps)))
    day = date(2021, 6, 8)
    parsed_values = [
        (day, 1800, False),
        (day, 45000, False),
        (day, 45000, True),
        (None, None, False),
        (None, 72309, False),
    ]
    assert result == [(*tap, *parsed) for tap, parsed in zip(taps, parsed_values)]

    setting(DATE_FORMATS_SETTING, "d.M.yyyy|M/d/yyyy")
    (tmp_path / "daily_weather.csv").write_text(
        ",".join(["date", *MEASURES, "sunrise_hhmm\n6/8/2021"]) + "," * 13
    )
    assert read_table(spark, str(tmp_path), "daily_weather").first().weather_date == day


def test_forecasts_pooled_mean_of_routes_matching_pattern(spark, tables):
    days = [MONDAY + timedelta(offset) for offset in range(130)]
    rides = [
        make_boarding(n, route=route, day=day)
        for day in days
        for n, route in enumerate(["41N", *["41S"] * 3, "7"])
    ]
    inputs = tables(boardings=rides, daily_weather=[weather_day(day) for day in days])
    result = collect_sorted_rows(
        forecast_selected_routes(spark, inputs, pattern="^41"),
        "date",
        "actual",
        "predicted",
        "accuracy",
    )
    assert result == [
        (day, 2.5, pytest.approx(2.5, abs=1e-4), 100) for day in days[100:]
    ]
