"""Tests for matching taps to stops in the effective timetable edition, checked against a brute-force lookup."""

from collections import defaultdict
from datetime import datetime, time, timedelta

from ridelens.plans.preparation.stops import match_taps_to_editions
from ridelens.plans.preparation.timetables import convert_timetable_workbooks
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_sql


def test_sample_taps_match_next_departure_in_effective_edition(spark, sample):
    workbooks = spark.read.parquet(f"{sample}/timetable_workbooks.parquet")
    published_at = dict(collect_sorted_rows(workbooks, "workbook_id", "published_at"))
    departures = defaultdict(lambda: defaultdict(list))
    for cell in convert_timetable_workbooks(spark, sample).collect():
        sort_key = cell.departure_time, -cell.stop_idx, -cell.trip_idx, cell.stop_name
        departures[cell.route][cell.workbook_id].append(sort_key)
    for route, departure, stop, *_ in run_reference_sql("route_departures", sample)[1]:
        departures[route][None].append((departure, 0, 0, stop))

    expected = []
    for session, user, route, day, seconds in run_reference_sql(
        "clean_fare_taps", sample
    )[1]:
        tapped_at = datetime.combine(day, time()) + timedelta(seconds=seconds)
        prior_editions = [
            edition
            for edition in departures[route]
            if edition is not None and published_at[edition] <= tapped_at
        ]
        edition = max(
            prior_editions,
            key=lambda edition: (published_at[edition], edition),
            default=None,
        )
        if candidates := [
            cell
            for cell in departures[route][edition]
            if cell[0] >= seconds // 60 * 60 + 120
        ]:
            expected.append(
                (
                    session,
                    user,
                    route,
                    day,
                    seconds,
                    edition,
                    min(candidates)[0],
                    min(candidates)[-1],
                )
            )
    assert len({row[5] for row in expected}) > 1
    assert_same_rows(match_taps_to_editions(spark, sample).collect(), expected)
