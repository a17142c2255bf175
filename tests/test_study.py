"""Test the multi-stage ridership study pipeline and the CLI."""

import shutil
from pathlib import Path

import pytest

from ridelens import cli
from ridelens.plans.study import prepare_ridership_from_raw, run_ridership_study
from ridelens.schemas import SchemaError
from tests.support import (
    MONDAY,
    assert_matches_reference_sql,
    make_boarding,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    list_data_files,
    weather_day,
)


def find_rewritten_stages(files_before, folder):
    return {Path(name).parts[0] for name in list_data_files(folder) - files_before}


def test_restart_reruns_only_incomplete_or_stale_stages(spark, awkward_tables, output):
    assert (
        run_ridership_study(
            spark, awkward_tables, output, stage="boarding_stops"
        ).count()
        == 1
    )
    files_before = list_data_files(output)
    assert find_rewritten_stages(set(), output) == {
        "clean_taps",
        "timetable",
        "boarding_stops",
    }
    Path(output, "boarding_stops/_finished.json").unlink()
    next(Path(output).glob("boarding_stops/part-*")).write_text("cut off for the test")
    enriched_df = prepare_ridership_from_raw(spark, awkward_tables, output)
    assert_matches_reference_sql(
        enriched_df, "prepare_ridership_from_raw", awkward_tables
    )
    assert find_rewritten_stages(files_before, output) == {"boarding_stops", "enriched"}
    assert_matches_reference_sql(
        spark.read.parquet(f"{output}/clean_taps"), "clean_fare_taps", awkward_tables
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{output}/boarding_stops"),
        "infer_boarding_stops",
        awkward_tables,
    )

    for pattern, expected_stages in [
        ("41N", {"route_report"}),
        ("41N", set()),
        ("41S", {"route_report"}),
    ]:
        files_before = list_data_files(output)
        run_ridership_study(spark, awkward_tables, output, "route_report", pattern)
        assert find_rewritten_stages(files_before, output) == expected_stages


def test_completed_stage_reruns_when_input_changes(spark, tables, output):
    inputs = tables(fare_taps=raw_taps("8:00"))
    assert collect_sorted_rows(
        run_ridership_study(spark, inputs, output, "clean_taps")
    ) == [("clean_taps", 1)]
    shutil.copy(
        f"{tables(fare_taps=raw_taps('8:00', '9:00'))}/fare_taps.parquet", inputs
    )
    assert collect_sorted_rows(
        run_ridership_study(spark, inputs, output, "clean_taps")
    ) == [("clean_taps", 2)]


def test_all_inputs_are_validated_before_writing(spark, sample, output):
    with pytest.raises(SchemaError, match="weather_date"):
        run_ridership_study(
            spark, {"*": sample, "daily_weather": f"{sample}/boardings.parquet"}, output
        )
    with pytest.raises(ValueError, match="no stage lunch"):
        run_ridership_study(spark, sample, output, "lunch")
    assert not Path(output).exists()


def test_cli_passes_paths_and_grouped_settings(spark, tables, output):
    taps_path = f"{tables(fare_taps=raw_taps('8:00', '8:01'))}/fare_taps.parquet"
    default_input_dir = tables(
        timetable_cells=make_timetable_cells("A", Mill=["9:00"]),
        daily_weather=[weather_day(MONDAY)],
    )
    input_args = ["--input", default_input_dir, "--input", f"fare_taps={taps_path}"]
    cli.main(
        [
            "prepare_ridership_from_raw",
            *input_args,
            "--output",
            output,
            "--repeat-seconds",
            "60",
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/enriched"), "boarding_stop")
        == [("Mill",)] * 2
    )


def test_cli_writes_or_prints_report(spark, tables, output, capsys):
    inputs = tables(
        boardings=[make_boarding(route="Hill"), make_boarding(route="Dale")]
    )
    options = [
        "--months",
        "3",
        "4",
        "--route",
        "Hill",
        "--output",
        output,
        "--format",
        "csv",
    ]
    cli.main(["hourly_bus_load", "--input", inputs, *options])
    assert (
        "8,1,1,2,0.5,0.5"
        in next(Path(output).glob("hourly_bus_load/part-*")).read_text()
    )
    cli.main(["top_routes", "--input", inputs, "--count", "1"])
    stdout = capsys.readouterr().out
    assert "Dale" in stdout and "Hill" not in stdout


def test_cli_exits_with_one_line_error_on_invalid_input(spark, tables):
    with pytest.raises(
        SystemExit, match="ridelens clean_fare_taps: Tap 1 has an unreadable time"
    ):
        cli.main(
            [
                "clean_fare_taps",
                "--input",
                tables(fare_taps=raw_taps("soon")),
                "--strict",
            ]
        )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())
