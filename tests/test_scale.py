"""Tests for scalability properties: bounded group sizes, size-checked broadcasts and efficient query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from ridelens.cli import jobs
from ridelens.joins import BROADCAST_LIMIT_SETTING, join_lookup
from ridelens.layout import collect_bounded
from ridelens.operators.ranking import rank_descending
from ridelens.operators.usage import route_day_usage
from ridelens.plans.inputs import read_rides
from ridelens.workspace import LOCAL_FOLDER_ENV_VAR, output_folder, shared_folder
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)

JOBS = jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_limit_falls_back_to_equivalent_shuffle_join(
    spark, setting, plan_of, how
):
    df = spark.range(0, 900, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 ELSE nullif(id % 50, 1) END AS key"
    )
    lookup = spark.range(60).selectExpr(
        "int(id % 40) AS key", "repeat('x', 100) || id AS value"
    )
    broadcast = join_lookup(df, lookup, ["key"], how)
    setting(BROADCAST_LIMIT_SETTING, "5000")
    shuffled = join_lookup(df, lookup, ["key"], how)
    assert "BroadcastHashJoin" in plan_of(broadcast) and "Broadcast" not in plan_of(
        shuffled
    )
    assert (
        collect_sorted_rows(shuffled)
        == collect_sorted_rows(broadcast)
        == collect_sorted_rows(df.join(lookup, "key", how))
    )


def test_duplicate_rows_are_salted_across_partitions(spark, setting, no_broadcasts):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    df = spark.range(0, 64_000, 1, 64).selectExpr("if(id % 2 = 0, 7, id) AS key")
    joined = join_lookup(df, spark.range(64_000).toDF("key"), ["key"])
    rows_per_partition = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 64_000 and max(rows_per_partition) < 10_000


@pytest.mark.parametrize(
    "name",
    [
        "enrich_boardings",
        "tap_loss_funnel",
        "refresh_route_daily_usage",
        "stream_stop_taps",
    ],
)
def test_jobs_match_reference_with_broadcasts_disabled(
    spark, awkward_tables, no_broadcasts, name
):
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_tables), name, awkward_tables
    )


def test_large_tie_group_is_ranked_across_partitions(spark, setting, plan_of):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "9")
    ranked = rank_descending(
        spark.range(1000).selectExpr("id", "if(id < 990, 1L, 5L) AS n"), "n", "id"
    )
    expected = [(index + 1, 990 + index, 5 * index + 5) for index in range(10)]
    expected += [(11 + index, index, 51 + index) for index in range(990)]
    assert collect_sorted_rows(ranked, "rank", "id", "running_total") == expected
    assert "SinglePartition" not in plan_of(ranked)


@pytest.mark.parametrize(
    "name",
    [
        "stop_boardings",
        "repeat_tap_bursts",
        "route_period_usage",
        "daily_route_popularity",
        "route_hourly_load",
    ]
    + [
        "selected_route_report",
        "tap_file_audit",
        "weather_correlation_matrix",
        "baseline_forecasts",
    ],
)
def test_relational_jobs_avoid_python_udfs_and_nested_loop_joins(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan_of(JOBS[name](spark, sample))
    )


def test_taps_are_parsed_once_and_not_shuffled_for_stop_lookup(spark, sample, plan_of):
    plan = plan_of(JOBS["infer_boarding_stops"](spark, sample))
    assert plan.count("RLIKE") == 2
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)


def test_report_plans_use_column_pruning_and_pushdown(spark, sample, plan_of):
    assert "ReadSchema: struct<session_id:bigint,route:string>" in plan_of(
        JOBS["top_routes"](spark, sample)
    )
    assert "EqualTo(route,A)" in plan_of(
        JOBS["hourly_bus_load"](spark, sample, route="A")
    )
    assert "Exchange" not in plan_of(JOBS["split_train_test"](spark, sample))
    assert re.search(
        r"row_number\(\), 11, Partial",
        plan_of(JOBS["first_and_last_boardings"](spark, sample)),
    )


def test_single_month_report_prunes_other_archive_partitions(
    spark, sample, output, plan_of
):
    JOBS["append_boarding_archive"](spark, sample, output).write.parquet(
        f"{output}/flat"
    )
    # Corrupt the September files so the read fails unless that partition is pruned.
    for path in Path(output).glob("archive/year=2020/month=9/*/part-*"):
        path.write_bytes(b"unreadable")
    report = JOBS["hourly_bus_load"](spark, {"boardings": f"{output}/archive"})
    assert re.search(r"PartitionFilters: \[.*month", plan_of(report))
    assert_same_rows(
        report.collect(),
        JOBS["hourly_bus_load"](spark, {"boardings": f"{output}/flat"}).collect(),
    )


def test_enrichment_computes_all_statistics_in_one_scan(spark, sample, plan_of):
    statistics = route_day_usage(read_rides(spark, sample), with_usages=True)
    assert plan_of(statistics).count("ReadSchema") == 1
    assert "ReadSchema" not in plan_of(JOBS["enrich_boardings"](spark, sample))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "routes")) == 3
    with pytest.raises(ValueError, match="more than 3 routes"):
        collect_bounded(spark.range(4), 3, "routes")


def test_intermediate_results_use_configured_shared_folder(monkeypatch):
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert output_folder(cluster_session, None, "job").startswith("hdfs:///shared/job-")
    monkeypatch.delenv(LOCAL_FOLDER_ENV_VAR, raising=False)
    assert (
        shared_folder(
            make_fake_session("local[2]", {"spark.sql.warehouse.dir": "/tables"})
        )
        == "/tables/ridelens-work"
    )
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, "/scratch")
    assert shared_folder(make_fake_session("local[2]", {})) == "/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
