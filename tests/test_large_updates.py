"""Tests for incremental updates to the cleaned taps of a large export."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelens.joins import BROADCAST_LIMIT_SETTING
from ridelens.operators.updates import apply_updates
from ridelens.plans.maintenance.tap_updates import (
    reclean_updated_taps,
    refresh_route_daily_usage,
)
from ridelens.sources.tables import read_table
from tests.support import assert_matches_reference_sql, raw_taps, list_data_files

RECEIVED = datetime(2021, 3, 9, 12)


@pytest.fixture
def inputs(tables):
    """Create inputs with a high-volume Monday and a correction for every Tuesday tap."""
    monday_taps = [
        tap for n in range(900) for tap in raw_taps("8:00", user=n, first_id=n)
    ]
    tuesday_taps = [
        tap
        for n in range(300)
        for tap in raw_taps("8:00", user=n, day="2021-03-02", first_id=900 + n)
    ]
    corrections = [
        (update_id, RECEIVED, *tap[:-1], "9:00")
        for update_id, tap in enumerate(tuesday_taps)
    ]
    return tables(fare_taps=monday_taps + tuesday_taps, tap_updates=corrections)


def max_partition_rows(df):
    return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())


def test_skewed_dates_are_written_and_diffed_across_multiple_tasks(
    spark, inputs, output, as_large
):
    as_large(inputs, "fare_taps")
    changes = reclean_updated_taps(spark, inputs, output)
    for partition_dir in (
        "exported_taps/date=2021-03-01",
        "clean_taps/start_date=2021-03-01",
    ):
        row_counts = [
            pq.read_metadata(path).num_rows
            for path in Path(output, partition_dir).glob("part-*")
        ]
        assert sum(row_counts) == 900 and max(row_counts) < 300
    assert max_partition_rows(changes) < 200
    assert_matches_reference_sql(changes, "reclean_updated_taps", inputs)
    files_before = list_data_files(output)
    assert_matches_reference_sql(
        reclean_updated_taps(spark, inputs, output), "reclean_updated_taps", inputs
    )
    assert list_data_files(output) == files_before


def test_updates_over_broadcast_limit_are_applied_in_fixed_size_partitions(
    spark, inputs, setting, as_large
):
    as_large(inputs, "tap_updates")
    setting(BROADCAST_LIMIT_SETTING, "0")
    updated_taps = apply_updates(
        read_table(spark, inputs, "fare_taps"), read_table(spark, inputs, "tap_updates")
    )
    assert max_partition_rows(updated_taps) < 200
    assert Counter(row.start_time for row in updated_taps.collect()) == {
        "8:00": 900,
        "9:00": 300,
    }


@pytest.mark.parametrize("job", [reclean_updated_taps, refresh_route_daily_usage])
def test_edge_case_updates_match_reference_on_large_input(
    spark, awkward_tables, setting, as_large, job
):
    as_large(awkward_tables, "tap_updates")
    setting(BROADCAST_LIMIT_SETTING, "0")
    assert_matches_reference_sql(
        job(spark, awkward_tables), job.__name__, awkward_tables
    )
