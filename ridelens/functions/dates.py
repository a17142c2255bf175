"""Date parsing and calendar features."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    expr,
    floor,
    lit,
    replace,
    substring,
    trim,
    try_to_date,
    weekofyear,
    when,
    year,
)

from ridelens.functions.checks import raise_if_unparsed

SUNDAY = 6

# Year multiplier in :func:`period_sql_expressions`; must exceed every week and month number.
PERIODS_PER_YEAR = 54

# Months of the three transit seasons; there is no spring.
SEASON_MONTHS = {
    "Winter": (12, 1, 2, 3, 4),
    "Summer": (5, 6, 7, 8),
    "Fall": (9, 10, 11),
}

_DATE_PATTERN = r"\A *(?!0000)\d{4}(?:-\d\d-\d\d|/\d\d/\d\d)(?: |\z)"


def try_parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy/MM/dd``, returning null on failure.

    Surrounding spaces and any space-separated suffix are ignored. ``formats`` lists fallback Spark date patterns to
    try in order.
    """
    trimmed = trim(text)
    iso_date = replace(substring(trimmed, 1, len("yyyy-MM-dd")), lit("/"), lit("-"))
    fallbacks = (try_to_date(trimmed, pattern) for pattern in formats)
    return coalesce(
        when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date")), *fallbacks
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Like :func:`try_parse_date`, but fail the job on malformed input."""
    return raise_if_unparsed(try_parse_date(text, formats), text, "date")


def is_in_dates(column: str, dates: Iterable[datetime.date]) -> Column:
    """Build an ``IN`` filter from date literals, so Spark can use it to prune partitions and row groups."""
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def season(date: Column) -> Column:
    """Return the transit season of a date."""
    month = F.month(date)
    return coalesce(
        *(when(month.isin(*months), name) for name, months in SEASON_MONTHS.items())
    )


def month_label(date: Column) -> Column:
    """Format a date as a month label, such as ``Jan-2020``."""
    return date_format(date, "MMM-yyyy")


def date_label(date: Column) -> Column:
    """Format a date as a label, such as ``07-Jan-2020``."""
    return date_format(date, "dd-MMM-yyyy")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return a date's calendar features, keyed by column name. Weeks are ISO weeks, 1 to 53."""
    return {
        "day": dayofmonth(date),
        "month": F.month(date),
        "year": year(date),
        "week_of_year": weekofyear(date),
        "month_of_year": F.month(date),
        "month_year": month_label(date),
        "season": season(date),
    }


def period_sql_expressions(pool_years: bool = True) -> dict[str, str]:
    """Return SQL expressions for the ISO ``week`` and ``month`` numbers of the ``date`` column.

    With ``pool_years``, the numbers repeat every year; otherwise they are unique across years.
    """
    if pool_years:
        return {"week": "weekofyear(date)", "month": "month(date)"}
    return {
        "week": f"(extract(YEAROFWEEK FROM date) * {PERIODS_PER_YEAR} + weekofyear(date))",
        "month": f"(year(date) * {PERIODS_PER_YEAR} + month(date))",
    }


def duration_parts(days: Column) -> dict[str, Column]:
    """Split a day count into 365-day years, 30-day months and remaining days, keyed by column name."""
    return {
        "span_years": floor(days / 365).cast("int"),
        "span_months": floor(days % 365 / 30).cast("int"),
        "span_days": days % 365 % 30,
    }
