"""Schemas for the input tables and the enriched analysis table.

Dates and times are local and timezone-naive. A parsed time of day is an integer: seconds since midnight.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()

# Daily weather measures used in the analyses.
MEASURES = (
    "max_temperature",
    "avg_temperature",
    "min_temperature",
    "max_relative_humidity",
    "avg_relative_humidity",
    "min_relative_humidity",
    "max_wind_speed",
    "avg_wind_speed",
    "precipitation",
    "rain",
    "snow",
    "avg_visibility",
)
WEATHER_COLUMNS = (*MEASURES[:-1], "sunrise_hh", MEASURES[-1])


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type, or an input can't be split into records."""


def period_mean_name(measure: str, period: str) -> str:
    """Return the column name for a measure's ``weekly`` or ``monthly`` mean."""
    return f"avg_{period}_{measure.removeprefix('avg_')}"


def _build_schema(
    columns: dict[str, DataType], required: tuple[str, ...] = ()
) -> StructType:
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in columns.items()
        ]
    )


_RAW_TAP_TYPES = dict(
    object_id=LONG,
    session_id=LONG,
    user_id=LONG,
    route=TEXT,
    start_date=TEXT,
    start_time=TEXT,
)
_TAP_TYPES = dict(
    session_id=LONG, user_id=LONG, route=TEXT, start_date=DATE, start_time=INT
)

RAW_TAP_COLUMNS = tuple(_RAW_TAP_TYPES)
TAP_COLUMNS = tuple(_TAP_TYPES)
BOARDING_COLUMNS = (*TAP_COLUMNS, "boarding_stop")

TABLE_SCHEMAS = {
    "fare_taps": _build_schema(_RAW_TAP_TYPES),
    "tap_updates": _build_schema(
        dict(update_id=LONG, received_at=TimestampNTZType(), **_RAW_TAP_TYPES)
    ),
    "tap_files": _build_schema(dict(file_id=LONG, file_name=TEXT, csv_text=TEXT)),
    "boardings": _build_schema(
        dict(**_TAP_TYPES, boarding_stop=TEXT), required=("route", "boarding_stop")
    ),
    "timetable_cells": _build_schema(
        dict(route=TEXT, trip_idx=INT, stop_idx=INT, stop_name=TEXT, raw_time=TEXT),
        required=("route", "stop_name"),
    ),
    "timetable_workbooks": _build_schema(
        dict(
            workbook_id=LONG,
            file_name=TEXT,
            published_at=TimestampNTZType(),
            xlsx_bytes=BinaryType(),
        )
    ),
    "daily_weather": _build_schema(
        dict(weather_date=DATE, **dict.fromkeys(MEASURES, DOUBLE), sunrise_hhmm=TEXT)
    ),
}

# Maps schema column names to the aliases used in exports and the enriched table.
COLUMN_ALIASES = {"weather_date": "date", "start_date": "date"}

CLEAN_TAPS = _build_schema(_TAP_TYPES)
LOADED_TAPS = _build_schema(dict(file_id=LONG, object_id=LONG, **_TAP_TYPES))

USAGE_COLUMNS = tuple(
    f"{metric}_{period}"
    for period in ("daily", "weekly", "monthly")
    for metric in ("total_sessions", "unique_users")
)
PERIOD_MEAN_COLUMNS = tuple(
    period_mean_name(measure, period)
    for measure in MEASURES
    for period in ("weekly", "monthly")
)

ENRICHED = _build_schema(
    {
        **dict(
            session_id=LONG,
            user_id=LONG,
            route=TEXT,
            date=DATE,
            start_time=INT,
            boarding_stop=TEXT,
        ),
        **{name: DOUBLE if name in MEASURES else INT for name in WEATHER_COLUMNS},
        **dict(
            day=INT,
            month=INT,
            year=INT,
            week_of_year=INT,
            month_of_year=INT,
            month_year=TEXT,
            season=TEXT,
        ),
        **dict.fromkeys(USAGE_COLUMNS, LONG),
        **dict.fromkeys(PERIOD_MEAN_COLUMNS, DOUBLE),
        **dict(daily_popularity=TEXT, overall_popularity=TEXT),
    },
    required=("route", "boarding_stop"),
)

# Column order of the analysts' report: calendar, ride, usage, then weather.
REPORT_COLUMNS = (
    "date",
    "day",
    "month",
    "year",
    "week_of_year",
    "month_year",
    "season",
    "route",
    "boarding_stop",
    "start_time",
    "user_id",
    "session_id",
    *USAGE_COLUMNS,
    "overall_popularity",
    *WEATHER_COLUMNS,
    *PERIOD_MEAN_COLUMNS,
)
