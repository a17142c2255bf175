"""Time-of-day functions. Times are represented as seconds since midnight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    substring,
    substring_index,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from ridelens.functions.checks import raise_if_unparsed

MINUTE = 60
HOUR = 3600
NOON = 12 * HOUR
DAY = 24 * HOUR

_TIME_PATTERN = r"\A *(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)? *\z"


def parse_time_to_seconds(time_str: str) -> int:
    """Convert a time string such as ``"06:00"`` to seconds since midnight."""
    return sum(
        int(part) * unit for part, unit in zip(time_str.split(":"), (HOUR, MINUTE, 1))
    )


def is_valid_time(text: Column) -> Column:
    """Check whether the text matches ``H:mm`` or ``H:mm:ss``, ignoring leading and trailing spaces."""
    return text.rlike(_TIME_PATTERN)


def try_parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse text to seconds since midnight, returning null on failure.

    The text must pass :func:`is_valid_time` or match one of the Spark datetime patterns in ``formats``.
    """
    trimmed = trim(text)
    hours = substring_index(trimmed, ":", 1).cast("int")
    minutes = substring(substring_index(trimmed, ":", 2), -2, 2).cast("int")
    seconds = when(
        octet_length(trimmed) > len("HH:mm"), substring(trimmed, -2, 2).cast("int")
    ).otherwise(0)
    # Parse as UTC on 1970-01-01, so the Unix timestamp equals seconds since midnight in any session time zone.
    timestamps = (
        try_to_timestamp(concat(trimmed, lit(" Z")), lit(f"{pattern} X"))
        for pattern in formats
    )
    fallbacks = (
        pmod(unix_seconds(timestamp), lit(DAY)).cast("int") for timestamp in timestamps
    )
    return coalesce(
        when(is_valid_time(text), hours * HOUR + minutes * MINUTE + seconds), *fallbacks
    )


def parse_time(text: Column) -> Column:
    """Like :func:`try_parse_time`, but fail the job on malformed input."""
    return raise_if_unparsed(try_parse_time(text), text, "time")


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (hour_of_day(seconds), minute_of_day(seconds) % 60, seconds % MINUTE)
    hh, mm, ss = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hh, lit(":"), mm, lit(":"), ss)


def hour_of_day(seconds: Column) -> Column:
    """Extract the hour from a time of day."""
    return floor(seconds / HOUR).cast("int")


def minute_of_day(seconds: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return floor(seconds / MINUTE).cast("int")


def earliest_departure_minute(seconds: Column, lead_minutes: int = 2) -> Column:
    """Return the earliest minute of the day a rider can depart. The tap time is truncated to the minute."""
    return minute_of_day(seconds) + lead_minutes
