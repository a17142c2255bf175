"""Helpers for building small input tables and comparing results."""

import io
import math
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.functions.clock import parse_time_to_seconds
from ridelens.schemas import MEASURES, TABLE_SCHEMAS
from ridelens.statements import build_statement

MONDAY = date(2021, 3, 1)


def write_table(path, name, rows):
    schema = to_arrow_schema(TABLE_SCHEMAS[name].toNullable())
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder, **rows_by_table):
    for name in TABLE_SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def raw_taps(*times, user=1, route="A", day="2021-03-01", first_id=1):
    """Build raw tap rows for one rider, with sequential object and session IDs."""
    return [
        (tap_id, tap_id, user, route, day, time)
        for tap_id, time in enumerate(times, start=first_id)
    ]


def make_boarding(session=1, user=1, route="A", day=MONDAY, time="08:00", stop="Mill"):
    return session, user, route, day, parse_time_to_seconds(time), stop


def weather_day(day, sunrise="06:30", default=1.0, **measures):
    return day, *(measures.get(name, default) for name in MEASURES), sunrise


def make_timetable_cells(route, **columns):
    """Build timetable cell rows from a list of raw time strings for each stop."""
    return [
        (route, trip_idx, stop_idx, stop, time)
        for stop_idx, (stop, times) in enumerate(columns.items())
        for trip_idx, time in enumerate(times)
    ]


def workbook(sheets, shared_strings=""):
    """Build an xlsx file as bytes. Each sheet is raw XML, or rows of strings, numbers and ``None`` for empty cells."""

    def render_cell(row, column, value):
        address = f"{'A' * (column // 26)}{chr(ord('A') + column % 26)}{row}"
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_rows(rows):
        return "".join(
            f'<row r="{row_number}">{"".join(render_cell(row_number, *entry) for entry in enumerate(row))}</row>'
            for row_number, row in enumerate(rows, start=1)
            if row
        )

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{index}"/>'
        for index, name in enumerate(sheets)
    )
    rel_template = '<Relationship Id="s{}" Type="x/worksheet" Target="sheet{}.xml"/>'
    rels_xml = "".join(
        rel_template.format(index, 9 - index) for index in range(len(sheets))
    )
    rels_xml += '<Relationship Id="t" Type="x/sharedStrings" Target="/xl/strings.xml"/>'
    parts = {
        "workbook.xml": f'<workbook xmlns="urn:a" xmlns:r="urn:b"><sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "strings.xml": f'<sst xmlns="urn:a">{shared_strings}</sst>',
    }
    for index, sheet in enumerate(sheets.values()):
        content = sheet if isinstance(sheet, str) else render_rows(sheet)
        parts[f"sheet{9 - index}.xml"] = (
            f'<worksheet xmlns="urn:a"><sheetData>{content}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def run_reference_sql(name, folder):
    """Run a job's reference SQL in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(build_statement(name))
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(found, expected):
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert len(found) == len(expected)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row)
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} is not {expected_row}"


def assert_matches_reference_sql(df, name, folder):
    columns, expected = run_reference_sql(name, folder)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def list_data_files(folder):
    """Return the data files under ``folder``. Spark names every file uniquely, so rewrites are always detectable."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def _sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected
