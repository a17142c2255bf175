"""Tests for the ridership study stages on large inputs."""

from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from ridelens.cli import jobs
from ridelens.operators import forests
from tests.support import (
    MONDAY,
    assert_matches_reference_sql,
    collect_sorted_rows,
    make_timetable_cells,
    weather_day,
)

DAYS = [MONDAY + timedelta(offset) for offset in range(6)]


@pytest.fixture
def inputs(tables):
    rides = [
        (user, route, str(day), "8:00")
        for day in DAYS
        for route in "AB"
        for user in range(4 * day.day)
    ]
    return tables(
        fare_taps=[
            (object_id, object_id // 2, *ride) for object_id, ride in enumerate(rides)
        ],
        timetable_cells=make_timetable_cells("A", Mill=["9:00"])
        + make_timetable_cells("B", Quay=["9:00"]),
        daily_weather=[weather_day(day, rain=float(day.day)) for day in DAYS],
    )


def test_weather_ranking_avoids_collecting_per_class_counts(
    spark, inputs, output, monkeypatch
):
    monkeypatch.setattr(forests, "MLLIB_CLASSES", 2)
    monkeypatch.delattr(forests, "RandomForestClassifier")
    jobs()["run_ridership_study"](spark, inputs, output, "weather_ranking")
    ranking = spark.read.parquet(str(Path(output, "weather_ranking"))).filter(
        "forest_importance > 0"
    )
    assert collect_sorted_rows(
        ranking, "feature", "forest_importance", "randomized_importance"
    ) == [("rain", 1, 1)]


def test_preparation_writes_each_route_day_contiguously(
    spark, inputs, output, as_large
):
    as_large(inputs, "fare_taps")
    enriched = jobs()["prepare_ridership_from_raw"](spark, inputs, output)
    assert_matches_reference_sql(enriched, "prepare_ridership_from_raw", inputs)
    group_keys = [
        route_day
        for route_day, _ in groupby(enriched.select("date", "route").collect())
    ]
    assert len(group_keys) == len(set(group_keys)) == 2 * len(DAYS)
