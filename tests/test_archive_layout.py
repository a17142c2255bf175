"""Tests that the enriched archive is partitioned and sorted before the feature join widens its rows."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelens.operators.enrichment import (
    deduplicate_rides,
    route_day_features,
    with_features,
)
from ridelens.plans.inputs import read_rides, read_weather
from ridelens.plans.maintenance.enriched import refresh_enriched_archive
from tests.support import (
    MONDAY,
    assert_matches_reference_sql,
    make_boarding,
    raw_taps,
    make_timetable_cells,
    weather_day,
)

DAYS = [MONDAY + timedelta(offset) for offset in range(40)]


@pytest.fixture
def inputs(tables):
    rides = [
        make_boarding(n, n % 9, "AB"[n % 3 % 2], DAYS[n * 7 % 40]) for n in range(300)
    ]
    taps = raw_taps("8:00", day="2021-04-02") + raw_taps(
        "8:00", day="2021-06-01", first_id=2
    )
    weather = [
        weather_day(day, rain=float(day.day))
        for day in [*DAYS, MONDAY.replace(month=6)]
    ]
    return tables(
        boardings=rides * 2,
        fare_taps=taps,
        daily_weather=weather,
        timetable_cells=make_timetable_cells("A", Q=["9:00"]),
    )


def test_archive_files_are_sorted_by_date_and_route(spark, inputs, output, as_large):
    as_large(inputs, "boardings", 1)
    assert_matches_reference_sql(
        refresh_enriched_archive(spark, inputs, output),
        "refresh_enriched_archive",
        inputs,
    )
    for path in Path(output, "enriched").rglob("part-*"):
        sort_keys = [
            (row["date"], row["route"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_month_ordering_needs_no_sort_or_shuffle_after_feature_join(
    spark, inputs, as_large, capsys
):
    as_large(inputs, "boardings")
    rides = read_rides(spark, inputs)
    features = route_day_features(rides, read_weather(spark, inputs), None).drop(
        "year", "month"
    )
    with_features(deduplicate_rides(rides), features).sortWithinPartitions(
        "year", "month"
    ).explain()
    plan_after_join, join_node, _ = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert join_node and not re.search("Sort|Exchange", plan_after_join)
