"""Tests for table maintenance jobs: idempotency, failure recovery and out-of-order batches."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ridelens.operators.updates import filter_taps_by_dates
from ridelens.plans.maintenance import tap_updates, timetables
from ridelens.plans.maintenance.archive import (
    append_boarding_archive,
    reassign_boarding_stops,
)
from ridelens.plans.maintenance.tap_updates import (
    reclean_updated_taps,
    refresh_route_daily_usage,
    upsert_tap_updates,
)
from ridelens.plans.maintenance.timetables import upsert_route_timetables
from ridelens.sources import files
from tests import awkward
from tests.support import (
    MONDAY,
    assert_matches_reference_sql,
    assert_same_rows,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    run_reference_sql,
    list_data_files,
    workbook,
)

EXPORT = [
    *raw_taps("8:00", "8:02"),
    *raw_taps("9:00", day="2021-03-02", first_id=3),
    *raw_taps("9:00", day="2021-03-03", first_id=4),
    *raw_taps("9:00", day="2021-03-04", first_id=5),
]


def update(update_id, object_id, day, time):
    return (
        update_id,
        datetime(2022, 3, update_id),
        *raw_taps(time, day=day, first_id=object_id)[0],
    )


# Moving tap 2 means tap 1 is no longer a repeat, moving tap 3 empties its date, and tap 4 is only reformatted.
UPDATES = [
    update(1, 2, "2021-03-01", "10:00"),
    update(2, 3, "2021-03-05", "9:00"),
    update(3, 4, "2021/03/03", "09:00:00"),
]


def test_upsert_handles_out_of_order_partial_and_replayed_batches(
    spark, awkward_tables, tables, output
):
    table_rows = awkward.tables()
    partial_updates = [
        version
        for version in table_rows["tap_updates"]
        if version[1].day > 12 and version[0] % 2
    ]
    upsert_tap_updates(
        spark,
        tables(fare_taps=table_rows["fare_taps"], tap_updates=partial_updates),
        output,
    )
    max(Path(output).glob("raw_taps/*/_SUCCESS")).unlink()
    upsert_tap_updates(spark, awkward_tables, output)
    files_before = list_data_files(output)
    assert_matches_reference_sql(
        upsert_tap_updates(spark, awkward_tables, output),
        "upsert_tap_updates",
        awkward_tables,
    )
    assert list_data_files(output) == files_before


def test_recleaning_rewrites_only_changed_date_partitions(spark, tables, output):
    assert reclean_updated_taps(spark, tables(fare_taps=EXPORT), output).isEmpty()
    files_before = list_data_files(output)
    inputs = tables(fare_taps=EXPORT, tap_updates=UPDATES)
    changes = collect_sorted_rows(
        reclean_updated_taps(spark, inputs, output), "change", "session_id"
    )
    assert changes == [
        ("added", 1),
        ("added", 2),
        ("added", 3),
        ("removed", 2),
        ("removed", 3),
    ]
    files_after = list_data_files(output)
    unchanged_partitions = {
        Path(name).parent.name
        for name in files_before & files_after
        if name.startswith("clean_taps")
    }
    assert unchanged_partitions == {"start_date=2021-03-03", "start_date=2021-03-04"}
    assert (
        collect_sorted_rows(
            reclean_updated_taps(spark, inputs, output), "change", "session_id"
        )
        == changes
    )
    assert list_data_files(output) == files_after

    next(Path(output).glob("clean_taps/start_date=2021-03-01/part-*")).unlink()
    reclean_updated_taps(spark, inputs, output)
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/clean_taps"), "session_id", "start_date"
    )
    assert [(session, day.day) for session, day in stored_rows] == [
        (1, 1),
        (2, 1),
        (3, 5),
        (4, 3),
        (5, 4),
    ]


def test_recleaning_retry_reports_changes_after_post_write_failure(
    spark, tables, output
):
    inputs = tables(fare_taps=EXPORT, tap_updates=UPDATES)
    original_write = tap_updates.write_table

    def write_then_fail(*args, only_partitions=False):
        original_write(*args, only_partitions=only_partitions)
        if only_partitions:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tap_updates, "write_table", write_then_fail)
        reclean_updated_taps(spark, inputs, output)
    assert_matches_reference_sql(
        reclean_updated_taps(spark, inputs, output), "reclean_updated_taps", inputs
    )


@pytest.mark.parametrize("job", [reclean_updated_taps, refresh_route_daily_usage])
def test_incremental_runs_prune_unaffected_date_partitions(spark, tables, output, job):
    job(spark, tables(fare_taps=EXPORT), output)
    expected = run_reference_sql(
        job.__name__, tables(fare_taps=EXPORT, tap_updates=UPDATES)
    )[1]
    assert_same_rows(
        job(spark, tables(tap_updates=UPDATES), output).collect(), expected
    )
    monday_taps = filter_taps_by_dates(
        spark.read.parquet(f"{output}/exported_taps"), [MONDAY]
    )
    # Corrupt another date's file so the read fails unless that partition is pruned.
    next(Path(output).glob("exported_taps/date=2021-03-04/part-*")).write_bytes(
        b"unreadable"
    )
    assert collect_sorted_rows(monday_taps, "object_id") == [(1,), (2,)]


def test_daily_usage_refresh_applies_updates_and_deletes_empty_days(
    spark, tables, output
):
    def refresh_usage(updates):
        usage = refresh_route_daily_usage(
            spark, tables(fare_taps=EXPORT, tap_updates=updates), output
        )
        return {
            row.date.day: (row.sessions, row.sessions_before) for row in usage.collect()
        }

    expected = {1: (2, 1), 3: (1, 1), 4: (1, 1), 5: (1, 0)}
    assert refresh_usage(UPDATES) == expected
    files_before = list_data_files(output)
    assert refresh_usage(UPDATES) == expected
    assert list_data_files(output) == files_before
    assert refresh_usage([*UPDATES, update(4, 3, "2021-03-02", "9:00")]) == {
        1: (2, 1),
        2: (1, 1),
        3: (1, 1),
        4: (1, 1),
    }


def test_archive_append_is_idempotent_and_preserves_existing_files(
    spark, tables, output
):
    def append_and_count(taps):
        existing_boardings = [
            make_boarding(),
            make_boarding(),
            make_boarding(day=date(2020, 1, 6)),
        ]
        inputs = tables(
            boardings=existing_boardings,
            fare_taps=taps,
            timetable_cells=make_timetable_cells("A", Quay=["11:00"]),
        )
        return dict(
            append_boarding_archive(spark, inputs, output)
            .groupBy("origin")
            .count()
            .collect()
        )

    assert append_and_count(EXPORT) == {"archive": 3, "new": 4}
    files_before = list_data_files(output)
    assert {str(Path(name).parents[1]) for name in files_before} == {
        "archive/year=2020/month=1",
        "archive/year=2021/month=3",
    }
    assert append_and_count(EXPORT[::-1]) == {"archive": 3, "new": 4}
    assert append_and_count(raw_taps("7:00", first_id=9)) == {"archive": 3, "new": 5}
    assert list_data_files(output) > files_before
    for load_marker in Path(output).glob("archive/_loads/export-*"):
        load_marker.unlink()
    assert append_and_count(EXPORT) == {"archive": 3, "new": 5}


def test_overlapping_exports_append_only_new_taps(spark, tables, output):
    for times in (["7:00", "8:00"], ["7:00", "8:00", "9:00"], ["7:00"]):
        inputs = tables(
            fare_taps=raw_taps(*times),
            timetable_cells=make_timetable_cells("A", Quay=["11:00"]),
        )
        archive = append_boarding_archive(spark, inputs, output)
    assert collect_sorted_rows(archive, "session_id", "origin") == [
        (1, "new"),
        (2, "new"),
        (3, "new"),
    ]


@pytest.mark.parametrize("renames_before_the_stop", [0, 1])
def test_in_place_reassignment_recovers_from_failure_and_is_idempotent(
    spark, tables, tmp_path, renames_before_the_stop
):
    csv_path = tmp_path / "boardings.csv"
    original_csv = "session_id,user_id,route,start_date,start_time,boarding_stop\n"
    original_csv += (
        "1,1,A,2021-03-01,08:08:59,Old\n" * 2 + "2,1,A,2021-03-01,08:09:00,Old\n"
    )
    csv_path.write_text(original_csv)
    inputs = {
        "boardings": csv_path,
        "*": tables(timetable_cells=make_timetable_cells("A", Mill=["8:10"])),
    }
    original_rename = files.rename
    remaining_renames = [True] * renames_before_the_stop

    def failing_rename(*args):
        if not remaining_renames:
            raise OSError("stopped for the test")
        remaining_renames.pop()
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", failing_rename)
        reassign_boarding_stops(spark, inputs, in_place=True)
    assert (
        collect_sorted_rows(
            reassign_boarding_stops(spark, inputs, in_place=True), "boarding_stop"
        )
        == [("Mill",)] * 2
    )
    files_before = list_data_files(tmp_path)
    assert reassign_boarding_stops(spark, inputs, in_place=True).count() == 2
    assert list_data_files(tmp_path) == files_before
    assert [
        backup.read_text() for backup in tmp_path.glob("boardings.csv.before-*")
    ] == [original_csv]


def test_timetable_upsert_replaces_entire_route_only_for_newer_edition(
    spark, tables, output
):
    cells = [
        cell
        for route in "ABC"
        for cell in make_timetable_cells(route, Old=["7:00", "--"], Older=["7:30"])
    ]

    def make_edition(workbook_id, day, **times):
        content = workbook(
            {route: [["Title"], ["New"], [time]] for route, time in times.items()}
        )
        return workbook_id, "book.xlsx", datetime(2022, 1, day), content

    def run_upsert(*workbooks):
        inputs = tables(timetable_cells=cells, timetable_workbooks=workbooks)
        return collect_sorted_rows(
            upsert_route_timetables(spark, inputs, output),
            "route",
            "stop_name",
            "workbook_id",
        )

    assert len(run_upsert()) == 6
    files_before = list_data_files(f"{output}/timetable")
    # Truncate the latest workbook to simulate a corrupt file.
    truncated = (
        *make_edition(9, 9, B="9:00")[:3],
        make_edition(9, 9, B="9:00")[3][:100],
    )
    editions = [
        make_edition(1, 5, A="8:00"),
        make_edition(2, 5, A="8:10", C="--"),
        make_edition(3, 2, A="8:20", D="9:00"),
        truncated,
    ]
    unchanged_rows = [
        (route, stop, None) for route in "BC" for stop in ("Old", "Older")
    ]
    assert run_upsert(*editions) == [("A", "New", 2), *unchanged_rows, ("D", "New", 3)]
    files_after = list_data_files(f"{output}/timetable")
    assert len(files_before & files_after) == 2
    assert (
        run_upsert(*editions)
        == run_upsert(make_edition(4, 1, A="6:00"))
        == [("A", "New", 2), *unchanged_rows, ("D", "New", 3)]
    )
    assert list_data_files(f"{output}/timetable") == files_after
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(timetables, "unpack_workbooks")
        assert run_upsert(*editions) == [
            ("A", "New", 2),
            *unchanged_rows,
            ("D", "New", 3),
        ]
