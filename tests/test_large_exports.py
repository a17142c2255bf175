"""Tests for cleaning large fare exports."""

from collections import Counter

import pytest

from ridelens.cli import jobs
from ridelens.plans.inputs import read_clean_taps
from tests.support import assert_matches_reference_sql, raw_taps, make_timetable_cells


@pytest.mark.parametrize("tasks", [6, 12])
def test_cleaning_scales_partitions_with_input_and_avoids_aggregation(
    spark, tables, as_large, capsys, tasks
):
    times = "8:00", "8:00", "8:04:59", "8:09:59", "9:00", "9:00"
    inputs = tables(
        fare_taps=[
            tap
            for n in range(50)
            for tap in raw_taps(*times, route=f"R{n}", first_id=6 * n)
        ]
    )
    as_large(inputs, "fare_taps", tasks)
    taps = read_clean_taps(spark, inputs)
    taps.explain()
    assert (
        "Aggregate" not in capsys.readouterr().out
        and taps.rdd.getNumPartitions() == tasks
    )
    assert_matches_reference_sql(taps, "clean_fare_taps", inputs)


def test_hot_key_taps_are_partially_aggregated_before_shuffle(
    spark, tables, as_large, capsys
):
    inputs = tables(
        fare_taps=raw_taps(*["8:00"] * 500, "9:00")
        + raw_taps("8:00", "8:01", route="B", first_id=600)
    )
    as_large(inputs, "fare_taps")
    read_clean_taps(spark, inputs).explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "partial_max" in plan
    assert_matches_reference_sql(
        jobs()["clean_fare_taps"](spark, inputs), "clean_fare_taps", inputs
    )


@pytest.mark.parametrize("name", ["repeat_tap_bursts", "tap_loss_funnel"])
def test_repeat_tap_reports_match_reference_on_large_export(
    spark, awkward_tables, as_large, name
):
    as_large(awkward_tables, "fare_taps")
    assert_matches_reference_sql(
        jobs()[name](spark, awkward_tables), name, awkward_tables
    )


def test_recleaning_updated_dates_skips_pre_aggregation(
    spark, awkward_tables, as_large, capsys
):
    as_large(awkward_tables, "fare_taps")
    changes = jobs()["reclean_updated_taps"](spark, awkward_tables)
    changes.explain()
    assert "partial_max" not in capsys.readouterr().out
    assert_matches_reference_sql(changes, "reclean_updated_taps", awkward_tables)


def test_stop_inference_shuffles_taps_once(spark, awkward_tables, as_large, capsys):
    as_large(awkward_tables, "fare_taps")
    boardings = jobs()["infer_boarding_stops"](spark, awkward_tables)
    boardings.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_matches_reference_sql(boardings, "infer_boarding_stops", awkward_tables)


def make_skewed_day():
    """Build one day of taps with 300 riders on one route and a single rider on another."""
    hot_route_taps = [
        tap
        for n in range(300)
        for tap in raw_taps("8:00", "8:00", "8:04", "8:30", user=n, first_id=4 * n)
    ]
    return hot_route_taps + raw_taps("8:00", "8:01", route="B", first_id=2000)


def test_skewed_route_day_is_evenly_partitioned_without_pre_aggregation(
    spark, tables, as_large, capsys
):
    cells = make_timetable_cells(
        "A", Mill=["8:10"], Quay=["9:00"]
    ) + make_timetable_cells("B", Quay=["9:00"])
    inputs = tables(fare_taps=make_skewed_day(), timetable_cells=cells)
    as_large(inputs, "fare_taps")
    boardings = jobs()["infer_boarding_stops"](spark, inputs)
    boardings.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
    rows_per_partition = Counter(boardings.selectExpr("spark_partition_id()").collect())
    assert list(rows_per_partition.values()) == pytest.approx([601 / 6] * 6, rel=0.2)
    assert_matches_reference_sql(boardings, "infer_boarding_stops", inputs)


def test_burst_report_shuffles_skewed_route_day_once(spark, tables, as_large, capsys):
    inputs = tables(fare_taps=make_skewed_day())
    as_large(inputs, "fare_taps")
    bursts = jobs()["repeat_tap_bursts"](spark, inputs)
    bursts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_matches_reference_sql(bursts, "repeat_tap_bursts", inputs)


@pytest.mark.parametrize("name", ["clean_fare_taps", "repeat_tap_bursts"])
def test_hot_key_in_skewed_route_day_does_not_affect_other_riders(
    spark, tables, as_large, name
):
    inputs = tables(
        fare_taps=make_skewed_day() + raw_taps(*["8:02"] * 500, user=7, first_id=3000)
    )
    as_large(inputs, "fare_taps")
    assert_matches_reference_sql(jobs()[name](spark, inputs), name, inputs)
