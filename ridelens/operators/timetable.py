"""Parse raw timetable cells and normalise them to 24-hour departure times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from ridelens.functions.clock import NOON, format_time, try_parse_time
from ridelens.schemas import TABLE_SCHEMAS

TIMETABLE_COLUMNS = ("route", "trip_idx", "stop_idx", "stop_name", "departure_time")


def unpivot_timetable(wide_df: DataFrame, stops: Sequence[str]) -> DataFrame:
    """Unpivot a wide timetable (``route``, ``trip_idx`` and one column per stop) into one row per non-blank cell."""
    cells = (
        struct(lit(stop), wide_df[f"`{stop.replace('`', '``')}`"].cast("string"))
        for stop in stops
    )
    return (
        wide_df.select(
            "route", "trip_idx", posexplode(array(*cells)).alias("stop_idx", "cell")
        )
        .select("route", "trip_idx", "stop_idx", "cell.*")
        .toDF(*TABLE_SCHEMAS["timetable_cells"].names)
        .filter(col("raw_time") != "")
    )


def normalise_departure_times(cells: DataFrame) -> DataFrame:
    """Add ``typed_time`` (the time parsed as written) and ``departure_time`` (its 24-hour equivalent).

    Sheets omit AM/PM but list trips chronologically, so once a column reaches noon, morning times in later rows are
    treated as PM. Unparseable cells become null and do not affect other cells.
    """
    parsed = col("typed_time")
    trip_idx = col("trip_idx")
    first_pm_trip = F.min(when(parsed >= NOON, trip_idx)).over(
        _sheet_column_window(cells)
    )
    departure = when(
        (parsed < NOON) & (trip_idx > first_pm_trip), parsed + NOON
    ).otherwise(parsed)
    return cells.withColumn("typed_time", try_parse_time(col("raw_time"))).withColumn(
        "departure_time", departure
    )


def timed_cells(timetable: DataFrame) -> DataFrame:
    """Return the cells of a normalised timetable that have a non-null departure time."""
    return timetable.filter(col("departure_time").isNotNull()).select(
        *_edition_keys(timetable), *TIMETABLE_COLUMNS
    )


def resolve_departures(timetable: DataFrame) -> DataFrame:
    """Deduplicate to one stop per route and departure time, keeping the highest ``stop_idx``, then ``trip_idx``.

    The ``cells`` column counts the cells that share the departure time.
    """
    return (
        timed_cells(timetable)
        .groupBy("route", "departure_time")
        .agg(
            F.max(struct("stop_idx", "trip_idx", "stop_name")).alias("winner"),
            count("*").alias("cells"),
        )
        .select(
            "route",
            "departure_time",
            "winner.stop_name",
            "winner.stop_idx",
            "winner.trip_idx",
            "cells",
        )
    )


def trip_rows(timetable: DataFrame) -> DataFrame:
    """Aggregate a normalised timetable to one row per trip, with its ``stops`` and ``times`` in stop order."""
    keys = [*_edition_keys(timetable), "route", "trip_idx"]
    departure = col("departure_time")
    stop_times = col("calls")
    stop_time = struct("stop_idx", "stop_name", format_time(departure).alias("time"))
    return (
        timed_cells(timetable)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(stop_time)).alias("calls"),
            (max_by(departure, "stop_idx") - min_by(departure, "stop_idx")).alias(
                "running_seconds"
            ),
        )
        .select(
            *keys,
            stop_times["stop_name"].alias("stops"),
            stop_times["time"].alias("times"),
            "running_seconds",
        )
    )


def audit_sheets(timetable: DataFrame) -> DataFrame:
    """Count the parsed, PM-shifted and out-of-order cells and the distinct departures in each normalised sheet."""
    departure = col("departure_time")
    preceding_trips = (
        _sheet_column_window(timetable)
        .orderBy("trip_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timetable.withColumn(
            "time_above", last(departure, ignorenulls=True).over(preceding_trips)
        )
        .groupBy(*_edition_keys(timetable), "route")
        .agg(
            count("*").alias("cells"),
            count(departure).alias("timed_cells"),
            count_if(departure != col("typed_time")).alias("shifted_cells"),
            count_distinct(departure).alias("departures"),
            count_if(departure < col("time_above")).alias("backward_cells"),
            F.min(departure).alias("first_departure"),
            F.max(departure).alias("last_departure"),
        )
    )


def latest_editions(timetable: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the latest published workbook with departures for each route, breaking ties by highest ID."""
    return (
        timed_cells(timetable)
        .select("route", "workbook_id")
        .distinct()
        .join(workbooks.select("workbook_id", "published_at"), "workbook_id")
        .groupBy("route")
        .agg(F.max(struct("published_at", "workbook_id")).alias("edition"))
        .select("route", "edition.*")
    )


def _edition_keys(cells: DataFrame) -> list[str]:
    return ["workbook_id"] if "workbook_id" in cells.columns else []


def _sheet_column_window(cells: DataFrame) -> WindowSpec:
    """Partition by sheet column. Each partition holds one day's trips, regardless of the number of editions."""
    return Window.partitionBy(*_edition_keys(cells), "route", "stop_idx")
