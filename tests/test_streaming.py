"""Test that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ridelens.operators.deliveries import HEADER
from ridelens.streaming import jobs
from ridelens.streaming.feeds import TriggerConfig
from tests import awkward
from tests.support import (
    assert_matches_reference_sql,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    write_table,
)

STREAM_SOURCES = {
    "stream_tap_files": "tap_files",
    "stream_clean_taps": "fare_taps",
    "stream_stop_taps": "fare_taps",
    "stream_route_daily_usage": "boardings",
    "stream_hourly_load": "boardings",
    "stream_rider_profiles": "boardings",
    "stream_tap_upserts": "tap_updates",
}


def delete_checkpoint_commit(output, batch_id):
    """Delete a batch's commit files to simulate a crash between the sink write and the checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output, "checkpoint/commits", name).unlink()


@pytest.mark.parametrize("name, table", STREAM_SOURCES.items())
def test_restart_preserves_exactly_once_semantics(
    spark, awkward_tables, tmp_path, output, name, table
):
    rows = awkward.tables()[table]
    random.Random(3).shuffle(rows)
    job = getattr(jobs, name)
    inputs = {"*": awkward_tables, table: tmp_path / "landing"}
    write_table(tmp_path / "landing/0.parquet", table, rows[::2])
    job(spark, inputs, output)
    delete_checkpoint_commit(output, 0)
    write_table(tmp_path / "landing/1.parquet", table, rows[1::2])
    assert_matches_reference_sql(job(spark, inputs, output), name, awkward_tables)


def test_late_taps_are_deduplicated_across_batches(spark, tmp_path, output):
    def process_taps(*times, first_id):
        write_table(
            tmp_path / f"landing/{first_id}.parquet",
            "fare_taps",
            raw_taps(*times, first_id=first_id),
        )
        return collect_sorted_rows(
            jobs.stream_clean_taps(spark, {"fare_taps": tmp_path / "landing"}, output),
            "session_id",
        )

    assert process_taps("soon", first_id=0) == []
    assert process_taps("8:00", "9:00", first_id=1) == [(1,), (2,)]
    assert process_taps("8:04:59", "8:55:01", first_id=3) == [(2,), (3,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "object_id", "reason"
    ) == [(0, "unreadable time")]


def test_single_export_file_is_processed_in_multiple_micro_batches(
    spark, sample, output
):
    jobs.stream_tap_upserts(spark, sample, output, TriggerConfig(state_partitions=2))
    assert len(list(Path(output).glob("checkpoint/state/0/[0-9]*"))) == 2
    assert len(list(Path(output).glob("changed_taps/*-batch-*"))) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_csv_files_are_ingested_on_arrival(spark, tmp_path, output):
    (landing_dir := tmp_path / "landing").mkdir()
    assert jobs.stream_tap_files(spark, {"tap_files": landing_dir}, output).isEmpty()
    for index, header in enumerate([HEADER, "Id", HEADER]):
        (landing_dir / f"{index}.csv").write_text(
            f"{header}\n{index},2,3,A,2021-03-01,8:00\n"
        )
    assert collect_sorted_rows(
        jobs.stream_tap_files(spark, {"tap_files": landing_dir}, output), "object_id"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "reason"
    ) == [("bad_header",)]


def test_polling_stream_runs_until_stopped(spark, tmp_path, output):
    (landing_dir := tmp_path / "landing").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_hourly_load,
            spark,
            {"boardings": landing_dir},
            output,
            TriggerConfig(poll_seconds=1),
        )
        deadline = time.monotonic() + 120
        for batch_id in range(2):
            write_table(tmp_path / "next.parquet", "boardings", [make_boarding()])
            (tmp_path / "next.parquet").rename(landing_dir / f"{batch_id}.parquet")
            commit_path = Path(output, f"checkpoint/commits/{batch_id}")
            while not (
                commit_path.exists() or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        assert collect_sorted_rows(
            future.result(), "hour", "sessions", "users_per_bus"
        ) == [(8, 2, 1.0)]
