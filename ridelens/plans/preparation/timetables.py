"""Read timetable workbooks and normalise departure times to 24-hour format."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.timetable import (
    TIMETABLE_COLUMNS,
    audit_sheets,
    normalise_departure_times,
    timed_cells,
    trip_rows,
)
from ridelens.plans.inputs import read_departures
from ridelens.sources.sinks import store, timetable_sink, write_table
from ridelens.sources.tables import Inputs, read_table
from ridelens.sources.workbooks import (
    HEADER_ROW,
    get_corrupt_workbooks,
    unpack_workbooks,
    workbook_cells,
)
from ridelens.workspace import cached, output_folder


def ingest_timetable_workbooks(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Extract the raw cell values of all workbooks, including notes, into the long-format table ``cells``.

    Stop names are read from ``header_row`` (1-based). Corrupt workbooks are written to ``quarantine``.
    """
    folder = output_folder(spark, output, "workbook-cells")
    with _open_valid_workbooks(spark, inputs, folder, header_row) as cells:
        return store(cells, f"{folder}/cells")


def convert_timetable_workbooks(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Convert workbook times from 12-hour (without AM/PM) to 24-hour format and write ``timetables`` by route.

    Corrupt workbooks are written to ``quarantine``.
    """
    folder = output_folder(spark, output, "workbook-timetables")
    with _open_valid_workbooks(spark, inputs, folder, header_row) as cells:
        return timetable_sink(
            timed_cells(normalise_departure_times(cells)), f"{folder}/timetables"
        )


def timetable_sheet_audit(
    spark: SparkSession, inputs: Inputs, header_row: int = HEADER_ROW
) -> DataFrame:
    """Audit each workbook sheet for unparseable cells, conflicting times and times out of order after normalisation."""
    unpacked = unpack_workbooks(read_table(spark, inputs, "timetable_workbooks"))
    return audit_sheets(normalise_departure_times(workbook_cells(unpacked, header_row)))


def timetable_trips(
    spark: SparkSession, inputs: Inputs, header_row: int = HEADER_ROW
) -> DataFrame:
    """Return one row per trip in each workbook sheet, with 24-hour times. A negative running time indicates a typo."""
    unpacked = unpack_workbooks(read_table(spark, inputs, "timetable_workbooks"))
    return trip_rows(normalise_departure_times(workbook_cells(unpacked, header_row)))


def repair_timetable_clock(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the current timetable to ``timetable`` by route, with 24-hour times. Unparseable times become null."""
    normalised = normalise_departure_times(
        read_table(spark, inputs, "timetable_cells")
    ).select(*TIMETABLE_COLUMNS)
    return timetable_sink(
        normalised, f"{output_folder(spark, output, 'timetable')}/timetable"
    )


def route_departures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the lookup table for stop inference, with one stop per route and departure time."""
    return read_departures(spark, inputs)


@contextmanager
def _open_valid_workbooks(
    spark: SparkSession, inputs: Inputs, folder: str, header_row: int
) -> Iterator[DataFrame]:
    """Quarantine corrupt workbooks and yield the cells of valid ones. Caching avoids unzipping a workbook twice."""
    with cached(
        unpack_workbooks(read_table(spark, inputs, "timetable_workbooks"))
    ) as unpacked:
        write_table(get_corrupt_workbooks(unpacked), f"{folder}/quarantine")
        yield workbook_cells(unpacked, header_row)
