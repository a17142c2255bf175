"""Tests for a route with many timetable editions per day."""

from datetime import datetime, timedelta

from ridelens import joins
from ridelens.layout import create_local_dataframe
from ridelens.operators import editions
from ridelens.schemas import CLEAN_TAPS
from tests.support import MONDAY, collect_sorted_rows


def test_lookups_have_at_most_one_row_per_edition(spark, monkeypatch):
    row_counts = []
    original_materialize = joins.materialize_measuring

    def materialize_spy(lookup, **measures):
        row_counts.append(lookup.count())
        return original_materialize(lookup, **measures)

    monkeypatch.setattr(joins, "materialize_measuring", materialize_spy)
    workbooks = [
        (n, datetime(2021, 3, 1, 8) + timedelta(minutes=10 * n)) for n in range(32)
    ]
    departures = {
        n: [28_800 + 600 * n + offset for offset in (119, 120, 300, 599)]
        for n, _ in workbooks
    }
    cells = [
        (n, "A", trip, 0, f"at {time}", time)
        for n in departures
        for trip, time in enumerate(departures[n])
    ]
    schema = "workbook_id long, route string, trip_idx int, stop_idx int, stop_name string, departure_time int"
    sheets = create_local_dataframe(spark, cells, schema)
    tap_times = range(28_800, 48_000, 50)
    publications = create_local_dataframe(
        spark, workbooks, "workbook_id long, published_at timestamp_ntz"
    )
    taps = create_local_dataframe(
        spark,
        [(1, 1, "A", MONDAY, tap_time) for tap_time in (28_799, *tap_times)],
        CLEAN_TAPS.toDDL(),
    )
    taps = editions.with_edition(
        taps, editions.edition_validity_periods(sheets, publications)
    )
    expected = []
    for tap_time in tap_times:
        edition = (tap_time - 28_800) // 600
        expected += [
            (tap_time, edition, f"at {time}")
            for time in departures[edition]
            if time >= tap_time // 60 * 60 + 120
        ][:1]
    matched = editions.match_edition_departures(taps, sheets)
    assert (
        collect_sorted_rows(matched, "start_time", "workbook_id", "boarding_stop")
        == expected
    )
    # The extra row is the current timetable, which is the fallback for the first tap.
    assert max(row_counts) == len(workbooks) + 1
