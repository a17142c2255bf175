"""Test CSV and Parquet sources, tap file ingestion and keyed tables."""

from csv import reader
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ridelens.layout import create_local_dataframe
from ridelens.operators.cleaning import CleaningRules
from ridelens.operators.deliveries import HEADER
from ridelens.plans.preparation.enrichment import (
    enrich_boardings,
    prepare_daily_weather,
)
from ridelens.plans.preparation.tap_files import ingest_tap_files, tap_file_audit
from ridelens.plans.preparation.taps import UnreadableTapError, clean_fare_taps
from ridelens.plans.reports.routes import top_routes
from ridelens.plans.study import prepare_ridership_from_raw
from ridelens.schemas import ENRICHED, MEASURES, TABLE_SCHEMAS, SchemaError
from ridelens.sources import csv
from ridelens.sources.keyed_table import KeyedTable
from ridelens.sources.tables import MULTI_LINE_SETTING, read_table
from ridelens.streaming.jobs import stream_tap_files
from tests import awkward
from tests.support import (
    MONDAY,
    assert_matches_reference_sql,
    assert_same_rows,
    raw_taps,
    collect_sorted_rows,
    make_timetable_cells,
    run_reference_sql,
    list_data_files,
    weather_day,
)


def test_csv_round_trip_preserves_names_and_ids(spark, awkward_tables, output):
    boardings_df = read_table(spark, awkward_tables, "boardings")
    csv.csv_sink(boardings_df, output)
    reloaded_df = csv.csv_scan(
        spark, output, TABLE_SCHEMAS["boardings"], quoted_line_breaks=True
    )
    assert_same_rows(reloaded_df.collect(), boardings_df.collect())
    assert (
        dict(csv.csv_scan(spark, output, quoted_line_breaks=True).dtypes)["user_id"]
        == "bigint"
    )


def test_fare_export_is_read_with_source_headers(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    lines = [
        HEADER,
        '1,2,3,"A, ""B"" ",2021/03/01 00:00,8:00',
        "2,x,3,A,2021-03-01,9:00",
        "3,4",
    ]
    export_path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert collect_sorted_rows(clean_fare_taps(spark, {"fare_taps": export_path})) == [
        (2, 3, 'A, "B" ', MONDAY, 28800)
    ]


def test_weather_columns_are_resolved_by_header_name(spark, tmp_path):
    export_path = tmp_path / "daily_weather.csv"
    header = ",".join(["Remarks", "sunrise_hhmm", *MEASURES[::-1], "Date"])
    export_path.write_text(
        header + '\n"a\nb",6:28,NaN,,inf,1,1,1,1,1,1,1,1,7,2021-03-01'
    )
    expected = (MONDAY, 7.0, *[1.0] * 8, None, None, 6, None, False)
    assert collect_sorted_rows(prepare_daily_weather(spark, str(tmp_path))) == [
        expected
    ]
    export_path.write_text("date,rain\n2021-03-01,1\n")
    with pytest.raises(
        SchemaError, match="lacks the required column.*max_temperature.*sunrise_hhmm"
    ):
        prepare_daily_weather(spark, str(tmp_path))


def test_enrichment_accepts_csv_for_both_inputs(spark, awkward_tables, tmp_path):
    for name in ("boardings", "daily_weather"):
        csv.csv_sink(read_table(spark, awkward_tables, name), f"{tmp_path}/{name}")
    assert_matches_reference_sql(
        enrich_boardings(spark, str(tmp_path)), "enrich_boardings", awkward_tables
    )


def test_enriched_csv_matches_standard_writer_output(
    spark, awkward_tables, output, monkeypatch
):
    def read_csv_records(folder):
        parts = [
            list(reader(path.open(newline=""))) for path in Path(folder).glob("part-*")
        ]
        assert all(part[0] == ENRICHED.names for part in parts)
        return sorted(record for part in parts for record in part[1:])

    monkeypatch.setattr(csv, "ROWS_PER_FILE", 70)
    csv.csv_sink(enrich_boardings(spark, awkward_tables, output), f"{output}/ordinary")
    assert (
        read_csv_records(f"{output}/enriched")
        == read_csv_records(f"{output}/ordinary")
        != []
    )


def make_export_lines(count):
    return [f'{n},{n},{n},"A,B",2021-03-01,8:00' for n in range(count)]


@pytest.mark.parametrize("bytes_per_task", ["2000", "1g"])
def test_malformed_lines_are_quarantined_without_losing_valid_rows(
    spark, tmp_path, output, setting, bytes_per_task
):
    setting("spark.sql.files.maxPartitionBytes", bytes_per_task)
    # Intentionally malformed lines: an unclosed quote, an extra field, and a non-numeric ID.
    malformed_lines = {
        9: '9,9,9,"A,2021-03-01,8:00',
        600: "600,600,600,A,2021-03-01,8:00,x",
        700: "x,7,7,A,2021-03-01,8:00",
    }
    lines = [
        malformed_lines.get(index, line)
        for index, line in enumerate(make_export_lines(1000))
    ]
    mixed_newline_csv = "\r\n".join([HEADER, *lines[:500], "\n".join(lines[500:])])
    (tmp_path / "fare_taps.csv").write_bytes(mixed_newline_csv.encode())
    with pytest.raises(UnreadableTapError, match="is malformed"):
        clean_fare_taps(spark, str(tmp_path), output, strict=True)
    valid_rows = collect_sorted_rows(
        clean_fare_taps(spark, str(tmp_path), output), "session_id", "route"
    )
    assert valid_rows == [
        (index, "A,B") for index in range(1000) if index not in malformed_lines
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "line", "reason"
    )
    assert quarantined_rows == sorted(
        (line, "malformed line") for line in malformed_lines.values()
    )
    taps_df = read_table(spark, str(tmp_path), "fare_taps")
    assert taps_df.count() == 1000 and (taps_df.rdd.getNumPartitions() > 1) == (
        bytes_per_task == "2000"
    )


def test_multiline_setting_allows_quoted_line_breaks(spark, tmp_path, setting):
    setting(MULTI_LINE_SETTING, "fare_taps")
    (tmp_path / "fare_taps.csv").write_text(HEADER + '\n1,2,3,"A\nB",2021-03-01,8:00')
    assert collect_sorted_rows(clean_fare_taps(spark, str(tmp_path)), "route") == [
        ("A\nB",)
    ]


def test_unclosed_quote_in_multiline_csv_raises_schema_error(spark, tmp_path):
    lines = [
        ",".join(TABLE_SCHEMAS["boardings"].names),
        '1,1,A,2021-03-01,8:00,"Mill',
        "2,1,A,2021-03-01,9:00,Quay",
    ]
    (tmp_path / "boardings.csv").write_text("\n".join(lines))
    with pytest.raises(SchemaError, match="never closed"):
        read_table(spark, str(tmp_path), "boardings")


def test_date_and_time_formats_are_configurable(spark, tables, output):
    inputs = tables(
        fare_taps=raw_taps("8:05:00 AM", "1:05:09 PM", "14:00", "noon", day="6/18/2021")
    )
    assert clean_fare_taps(spark, inputs).isEmpty()
    rules = CleaningRules(date_formats=["M/d/yyyy"], time_formats=["h:mm:ss a"])
    valid_rows = collect_sorted_rows(
        clean_fare_taps(spark, inputs, output, rules=rules), "start_date", "start_time"
    )
    assert valid_rows == [
        (date(2021, 6, 18), seconds) for seconds in (29100, 47109, 50400)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "start_time"
    ) == [("noon",)]


def test_enriched_table_is_valid_boardings_input(spark, tables, output):
    taps = raw_taps("8:00", "9:00")
    cells = make_timetable_cells("A", Mill=["10:00"])
    inputs = tables(
        fare_taps=taps, timetable_cells=cells, daily_weather=[weather_day(MONDAY)]
    )
    prepare_ridership_from_raw(spark, inputs, output)
    assert collect_sorted_rows(
        top_routes(spark, {"boardings": f"{output}/enriched"})
    ) == [(1, "A", 2)]


def test_wide_format_timetable_is_unpivoted(spark, output):
    wide_df = create_local_dataframe(
        spark,
        [("R", 0, "8:00", "8:10")],
        "route string, trip_idx int, Mill string, Quay string",
    )
    wide_df.write.parquet(output)
    cells_df = read_table(spark, {"timetable_cells": output}, "timetable_cells")
    assert collect_sorted_rows(cells_df) == [
        ("R", 0, 0, "Mill", "8:00"),
        ("R", 0, 1, "Quay", "8:10"),
    ]


def test_parquet_schema_is_validated_and_narrow_types_are_widened(
    spark, sample, tmp_path
):
    def write_and_reload(transform):
        transform(read_table(spark, sample, "boardings").limit(1)).write.mode(
            "overwrite"
        ).parquet(f"{tmp_path}/boardings")
        return read_table(spark, str(tmp_path), "boardings")

    assert (
        dict(write_and_reload(lambda df: df.withColumn("user_id", lit(1))).dtypes)[
            "user_id"
        ]
        == "bigint"
    )
    with pytest.raises(SchemaError, match="user_id .* is string, but must be bigint"):
        write_and_reload(lambda df: df.withColumn("user_id", lit("1")))
    with pytest.raises(SchemaError, match=r"lacks the required column\(s\) route"):
        write_and_reload(lambda df: df.drop("route"))
    with pytest.raises(FileNotFoundError, match="no input table fare_taps"):
        read_table(spark, str(tmp_path), "fare_taps")


def test_tap_file_folder_input_matches_table_input(spark, awkward_tables, tmp_path):
    for file_id, _, text in awkward.tables()["tap_files"]:
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    ingested_df = ingest_tap_files(spark, {"tap_files": tmp_path})
    expected = [
        row[1:] for row in run_reference_sql("ingest_tap_files", awkward_tables)[1]
    ]
    assert_same_rows(ingested_df.drop("file_id").collect(), expected)


def test_tap_file_ingestion_is_idempotent_and_quarantines_rejects(
    spark, tables, output
):
    line = "1,2,3,A,2021-03-01,8:00"
    first_batch = [
        (1, "a.csv", f"{HEADER}\n{line}\n1,2\nx,,,,,"),
        (2, "b.csv", f"Id\n{line}"),
        (3, "c.csv", ""),
    ]
    assert ingest_tap_files(spark, tables(tap_files=first_batch), output).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "file_name", "reason", "line"
    ) == [
        ("a.csv", "bad_shape", "1,2"),
        ("a.csv", "bad_value", "x,,,,,"),
        ("b.csv", "bad_header", line),
        ("c.csv", "bad_header", None),
    ]
    files_before = list_data_files(output)
    assert ingest_tap_files(spark, tables(tap_files=first_batch), output).count() == 1
    assert list_data_files(output) == files_before

    updated_inputs = tables(tap_files=[*first_batch, (4, "a.csv", f"{HEADER}\n{line}")])
    assert collect_sorted_rows(
        ingest_tap_files(spark, updated_inputs, output), "file_id"
    ) == [(1,), (4,)]
    Path(output, "loaded_files/load=1/_SUCCESS").unlink()
    assert collect_sorted_rows(
        ingest_tap_files(spark, updated_inputs, output), "file_id"
    ) == [(1,), (4,)]
    assert list_data_files(output) > files_before


@pytest.mark.parametrize("load", [ingest_tap_files, stream_tap_files])
def test_file_redelivered_with_same_name_is_reingested(spark, tmp_path, output, load):
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "other.csv").write_text(f"{HEADER}\n7,,,,,")

    def ingest_and_collect_ids(lines):
        if lines:
            (landing_dir / "day 1.csv").write_text("\n".join([HEADER, *lines]))
        return [
            row[0]
            for row in collect_sorted_rows(
                load(spark, {"tap_files": landing_dir}, output), "object_id"
            )
        ]

    assert (
        ingest_and_collect_ids(make_export_lines(1))
        == ingest_and_collect_ids(None)
        == [0, 7]
    )
    assert (
        ingest_and_collect_ids(make_export_lines(2))
        == ingest_and_collect_ids(None)
        == [0, 0, 1, 7]
    )


def test_zero_byte_file_is_audited_and_quarantined(spark, tmp_path, output):
    (landing_dir := tmp_path / "landing zone").mkdir()
    (landing_dir / "empty.csv").touch()
    (landing_dir / "día 100%.csv").write_text(f"{HEADER}\n7,,,,,")
    assert collect_sorted_rows(
        tap_file_audit(spark, {"tap_files": landing_dir}), "header_ok", "data_lines"
    ) == [(False, 0), (True, 1)]
    for _ in range(2):
        assert ingest_tap_files(spark, {"tap_files": landing_dir}, output).count() == 1
    assert [
        Path(row.file_name).name
        for row in spark.read.parquet(f"{output}/quarantine").collect()
    ] == ["empty.csv"]


def test_bucketed_table_prunes_buckets_by_key(spark, output):
    df = spark.range(100).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(spark, output, df.schema, ["key"], buckets=8)
    table.upsert(df)
    table.upsert(df.filter("key = 5").withColumn("value", lit(1)))
    pruned_df = KeyedTable.open(spark, output).read(near=df.filter("key = 5"))
    assert len({Path(name).parent.name for name in pruned_df.inputFiles()}) == 1
    assert (
        (5, 1) in collect_sorted_rows(pruned_df)
        and pruned_df.count() < 30
        and table.read().count() == 100
    )
    assert table.read(near=df.limit(0)).isEmpty()


def test_keyed_table_upserts_are_atomic_idempotent_and_compacted(spark, output):
    def make_df(**values):
        return create_local_dataframe(spark, values.items(), "key string, value int")

    table = KeyedTable(spark, output, make_df().schema, ["key"], compact_after=3)
    assert table.read().isEmpty()
    table.start(make_df(a=1, b=1, c=1))
    table.start(make_df(z=1))
    assert table.upsert(
        make_df(a=2, b=None, d=2), "monday", deleted=col("value").isNull()
    )
    assert table.upsert(make_df(a=3), "tuesday")
    assert not table.upsert(make_df(a=2), "monday")
    assert dict(collect_sorted_rows(table.read())) == dict(a=3, c=1, d=2)

    next(Path(output).glob("*-tuesday/_SUCCESS")).unlink()
    assert dict(collect_sorted_rows(table.read())) == dict(a=2, c=1, d=2)
    assert table.upsert(make_df(a=3), "tuesday") and table.superseded() == []
    assert table.upsert(make_df(b=4))
    assert len(table.superseded()) == 4
    assert not table.upsert(make_df(a=2), "monday")
    assert dict(collect_sorted_rows(table.read())) == dict(a=3, b=4, c=1, d=2)


def test_keyed_table_persists_merge_config(spark, output):
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, output)
    for version in [(2, None, 10), (1, "late but older", 5)]:
        df = create_local_dataframe(
            spark,
            [("a", *version)],
            "key string, edition int, remark string, taps bigint",
        )
        KeyedTable(
            spark,
            output,
            df.schema,
            ["key"],
            newest_by=["edition"],
            accumulated={"taps": "sum"},
        ).upsert(df)
    assert collect_sorted_rows(KeyedTable.open(spark, output).read()) == [
        ("a", 2, None, 15)
    ]
