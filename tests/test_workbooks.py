"""Test timetable workbook parsing: synthetic workbooks against known cells, samples against a reference parser."""

import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ridelens.functions.clock import NOON, parse_time_to_seconds
from ridelens.plans.maintenance.timetables import upsert_route_timetables
from ridelens.plans.preparation import timetables
from ridelens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    workbook,
)


def make_edition_rows(*contents):
    return [
        (workbook_id, f"{workbook_id}.xlsx", datetime(2022, 1, 1), content)
        for workbook_id, content in enumerate(contents)
    ]


def parse_cells_with_regex(content):
    """Yield the cells of a sample workbook using regular expressions, independently of the library's XML parser."""

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv]\b[^>]*>([^<]*)", xml)))

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
    shared_strings = [
        extract_text(item) for item in parts["sharedStrings.xml"].split("<si>")[1:]
    ]
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"])
    )
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    ):
        stops_by_column = {}
        for column, row, attributes, body in re.findall(
            r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[targets[rel_id]]
        ):
            text = (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attributes
                else extract_text(body)
            )
            if "t=" not in attributes:
                text = str(timedelta(seconds=round(float(text) * 86400))).zfill(8)
            if row == "2":
                stops_by_column[column] = text
            elif column in stops_by_column:
                yield html.unescape(name), int(row) - 3, ord(column) - ord(
                    "A"
                ), stops_by_column[column], text


def test_sample_workbooks_match_reference_parser(spark, larger_sample):
    books = pq.read_table(f"{larger_sample}/timetable_workbooks.parquet").to_pylist()
    books.sort(key=lambda book: (book["published_at"], book["workbook_id"]))
    cells = [
        (book["workbook_id"], *cell)
        for book in books
        for cell in parse_cells_with_regex(book["xlsx_bytes"])
    ]
    assert_same_rows(
        timetables.ingest_timetable_workbooks(spark, larger_sample).collect(), cells
    )

    converted_cells = []
    max_seconds_by_column = defaultdict(int)
    for book, route, trip_idx, stop_idx, stop_name, text in cells:
        if re.fullmatch(r" *([01]?\d|2[0-3])(:[0-5]\d){1,2} *", text):
            raw_seconds = parse_time_to_seconds(text)
            column_key = (book, route, stop_idx)
            converted_cells.append(
                (
                    book,
                    route,
                    trip_idx,
                    stop_idx,
                    stop_name,
                    raw_seconds
                    + NOON * (raw_seconds < NOON <= max_seconds_by_column[column_key]),
                )
            )
            max_seconds_by_column[column_key] = max(
                max_seconds_by_column[column_key], raw_seconds
            )
    assert_same_rows(
        timetables.convert_timetable_workbooks(spark, larger_sample).collect(),
        converted_cells,
    )

    audit_df = timetables.timetable_sheet_audit(spark, larger_sample)
    cell_counts = Counter(cell[:2] for cell in cells)
    time_cell_counts = Counter(cell[:2] for cell in converted_cells)
    assert_same_rows(
        [row[:4] for row in audit_df.collect()],
        [
            (*sheet, cell_counts[sheet], time_cell_counts[sheet])
            for sheet in cell_counts
        ],
    )

    latest_book_by_route = {route: book for book, route, *_ in converted_cells}
    current_cells = [
        cell
        for cell in run_reference_sql("repair_timetable_clock", larger_sample)[1]
        if cell[-1] is not None
    ]
    expected = [
        (*cell, None) for cell in current_cells if cell[0] not in latest_book_by_route
    ]
    expected += [
        (*cell, book)
        for book, *cell in converted_cells
        if latest_book_by_route[cell[0]] == book
    ]
    assert_same_rows(upsert_route_timetables(spark, larger_sample).collect(), expected)


def test_workbook_cells_are_parsed_regardless_of_storage_type(spark, tables):
    shared_strings_xml = "<si><t> Mill &amp; Weir </t></si>"
    shared_strings_xml += (
        "<si><r><t>8:</t></r><r><t>05</t></r><rPh><t>x</t></rPh></si><si><t/></si>"
    )
    sheet_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>2</v></c><c r="AB2"><v>12</v></c></row>'
        '<row><c t="s"><v>1</v></c><c t="str"><v>under no heading</v></c><c r="AB3"><v>0.5104166666666666</v></c></row>'
        '<row r="6"><c r="A6" t="str"><f>x</f><v>0.5</v></c><c r="AB6"><v>1.50</v></c></row>'
        '<row r="7"><c r="A7" s="1"/><c r="AB7"><v>4.1666666666666664E-2</v></c></row>'
    )
    inputs = tables(
        timetable_workbooks=make_edition_rows(
            workbook({"R & 'S'": sheet_xml}, shared_strings_xml)
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            timetables.ingest_timetable_workbooks(spark, inputs)
        )
    ] == [
        ("R & 'S'", 0, 0, " Mill & Weir ", "8:05"),
        ("R & 'S'", 0, 27, "12", "12:15:00"),
        ("R & 'S'", 3, 0, " Mill & Weir ", "0.5"),
        ("R & 'S'", 3, 27, "12", "1.50"),
        ("R & 'S'", 4, 27, "12", "01:00:00"),
    ]


def test_timetable_round_trips_through_workbook_folder(spark, sample, tmp_path, output):
    sheets = {}
    for cell in read_table(spark, sample, "timetable_cells").collect():
        grid = sheets.setdefault(cell.route, {})
        grid[0, cell.stop_idx], grid[cell.trip_idx + 1, cell.stop_idx] = (
            cell.stop_name,
            cell.raw_time,
        )
    (folder := tmp_path / "books").mkdir()
    for index, (route, grid) in enumerate(sheets.items()):
        rows, columns = (range(max(indices) + 1) for indices in zip(*grid))
        content = workbook(
            {route: [[grid.get((row, column)) for column in columns] for row in rows]}
        )
        (folder / f"{index}.xlsx").write_bytes(content)
    converted_df = timetables.convert_timetable_workbooks(
        spark, {"timetable_workbooks": folder}, output, header_row=1
    )
    expected = [
        cell
        for cell in run_reference_sql("repair_timetable_clock", sample)[1]
        if cell[-1] is not None
    ]
    assert_same_rows(converted_df.drop("workbook_id").collect(), expected)
    assert len(list(Path(output, "timetables").glob("route_folder=*"))) == len(sheets)


def test_corrupt_workbooks_yield_no_rows_and_are_quarantined(spark, tables, output):
    grid = [["Title"], ["Mill"], ["8:00"]]
    valid_workbook = workbook({"A": grid})
    # Intentionally corrupt files: truncated, empty, malformed second sheet, and missing shared string.
    corrupt_workbooks = [valid_workbook[:-30], b"", workbook({"A": grid, "B": "<row>"})]
    corrupt_workbooks += [workbook({"A": '<row><c t="s"><v>3</v></c></row>'})]
    inputs = tables(
        timetable_workbooks=make_edition_rows(
            valid_workbook, valid_workbook, *corrupt_workbooks
        )
    )
    for job in (
        timetables.ingest_timetable_workbooks,
        timetables.convert_timetable_workbooks,
    ):
        assert collect_sorted_rows(job(spark, inputs, output), "workbook_id") == [
            (0,),
            (1,),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/quarantine"), "workbook_id"
        ) == [(2,), (3,), (4,), (5,)]


def test_sheet_audit_counts_pm_shifts_collisions_and_out_of_order_times(spark, tables):
    grid = [
        ["Title"],
        ["Mill", "Mill"],
        ["11:45", "11:45"],
        ["12:15", "--"],
        [],
        ["1:15", "1:15"],
    ]
    sheets = {"A": grid, "Notes": [[], ["Remark"], ["none"]], "Bare": []}
    inputs = tables(timetable_workbooks=make_edition_rows(workbook(sheets)))
    assert collect_sorted_rows(timetables.timetable_sheet_audit(spark, inputs)) == [
        (0, "A", 6, 5, 1, 4, 1, 4500, 47700),
        (0, "Notes", 1, 0, 0, 0, 0, None, None),
    ]


def test_trips_list_served_stops(spark, tables):
    grid = [
        ["Title"],
        ["Quay", "Mill", "Quay"],
        ["11:50", "--", "12:10"],
        ["12:50", "1:00", "1:10"],
        ["--"],
    ]
    assert collect_sorted_rows(
        timetables.timetable_trips(
            spark, tables(timetable_workbooks=make_edition_rows(workbook({"A": grid})))
        )
    ) == [
        (0, "A", 0, ["Quay", "Quay"], ["11:50:00", "12:10:00"], 1200),
        (
            0,
            "A",
            1,
            ["Quay", "Mill", "Quay"],
            ["12:50:00", "01:00:00", "13:10:00"],
            1200,
        ),
    ]
