"""Parse, validate and deduplicate the fare system's raw export into one tap per ride."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    weekday,
    when,
)

from ridelens.functions.clock import (
    parse_time_to_seconds,
    is_valid_time,
    try_parse_time,
)
from ridelens.functions.dates import SUNDAY, try_parse_date
from ridelens.grouping import reduce_by_key, get_subkey_columns
from ridelens.layout import with_columns_once
from ridelens.schemas import TAP_COLUMNS

RIDER_DAY = ("user_id", "route", "start_date")
ROUTE_DAY = ("start_date", "route")


@dataclass(frozen=True)
class CleaningRules:
    """Service hours (inclusive), closed weekdays (Monday is 0) and the time threshold for repeat taps.

    The formats are additional Spark datetime patterns to accept in an export, such as ``M/d/yyyy`` or ``h:mm:ss a``.
    """

    first_time: str = "06:00"
    last_time: str = "23:00"
    closed_weekdays: Sequence[int] = (SUNDAY,)
    repeat_seconds: int = 300
    date_formats: Sequence[str] = ()
    time_formats: Sequence[str] = ()


STANDARD_RULES = CleaningRules()

# Also parses month-first dates, dates with month names, and 12-hour times.
MIXED_SPELLINGS = CleaningRules(
    date_formats=("M/d/yyyy", "d-MMM-yyyy"), time_formats=("h:mm:ss a", "h:mm a")
)


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return whether a row has no nulls or empty strings in ``subset`` (all columns by default)."""
    dtypes = dict(df.dtypes)
    columns = subset or df.columns
    not_null_checks = [f"`{name}` IS NOT NULL" for name in columns]
    not_empty_checks = [
        f"`{name}` != ''" for name in columns if dtypes[name] == "string"
    ]
    return expr(" AND ".join(not_null_checks + not_empty_checks))


def in_service_hours(rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return whether a parsed tap falls within service hours."""
    return col("start_time").between(
        parse_time_to_seconds(rules.first_time), parse_time_to_seconds(rules.last_time)
    )


def on_service_day(rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return whether a parsed tap falls on a day of the week with service."""
    return weekday("start_date").isin(
        [day for day in range(7) if day not in rules.closed_weekdays]
    )


def parse_taps(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Parse ``start_date`` to a date and ``start_time`` to seconds since midnight. Unparseable values become null."""
    return with_columns_once(
        raw,
        start_date=try_parse_date(col("start_date"), rules.date_formats),
        start_time=try_parse_time(col("start_time"), rules.time_formats),
    )


def find_unparseable_taps(
    raw: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the raw taps whose date or time is non-empty but unparseable, with a ``reason`` column."""
    date = col("start_date")
    time = col("start_time")
    bad_date = (date != "") & try_parse_date(date, rules.date_formats).isNull()
    bad_time = (
        (time != "")
        & ~is_valid_time(time)
        & try_parse_time(time, rules.time_formats).isNull()
    )
    reason = when(bad_date, "unreadable date").otherwise("unreadable time")
    return raw.filter(bad_date | bad_time).withColumn("reason", reason)


def flag_invalid_taps(
    raw: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Parse all taps and add ``fault``: the first failed validation check, or null if the tap is valid."""
    failure_reason = (
        when(~col("_complete"), "incomplete")
        .when(col("start_date").isNull() | col("start_time").isNull(), "unreadable")
        .when(~in_service_hours(rules), "out_of_hours")
        .when(~on_service_day(rules), "sunday")
    )
    parsed = parse_taps(raw.withColumn("_complete", is_complete(raw)), rules)
    return parsed.withColumn("fault", failure_reason).drop("_complete")


def valid_taps(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Parse taps and keep the complete, parseable ones within service hours and days. Supports streaming DataFrames."""
    return parse_taps(raw.filter(is_complete(raw)), rules).filter(
        in_service_hours(rules) & on_service_day(rules)
    )


def mark_repeats(
    taps: DataFrame, gap_seconds: int = 300, tiebreak: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Deduplicate taps by rider, route, date and second; set ``is_repeat`` if another follows in under ``gap_seconds``.

    Within a second, the tap with the greatest ``tiebreak`` values is kept. All other non-key columns are dropped.
    """
    # Aggregate a single column outside the struct, so Spark can use hash aggregation instead of sort aggregation.
    max_tap = (
        struct(F.max(tiebreak[0]).alias(tiebreak[0]))
        if len(tiebreak) == 1
        else F.max(struct(*tiebreak))
    )
    gap = lead("start_time").over(_rider_day_window(taps)) - col("start_time")
    is_repeat = coalesce(gap < gap_seconds, lit(False)).alias("is_repeat")
    return _aggregate_per_second(taps, max_tap.alias("winner")).select(
        "winner.*", *RIDER_DAY, "start_time", is_repeat
    )


def debounce_taps(
    taps: DataFrame, gap_seconds: int = 300, tiebreak: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Drop the taps flagged by :func:`mark_repeats`. The last tap of a burst is kept, as it is the actual boarding."""
    return (
        mark_repeats(taps, gap_seconds, tiebreak)
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def get_debounced_valid_taps(
    raw: DataFrame, rules: CleaningRules, tiebreak: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Return the valid taps, deduplicated as in :func:`debounce_taps`. A large export takes one shuffle and sort."""

    def keep_last_per_burst(taps: DataFrame) -> DataFrame:
        gap = lead("start_time").over(
            _rider_day_window(taps).orderBy("start_time", *tiebreak)
        ) - col("start_time")
        is_last = coalesce(gap >= max(rules.repeat_seconds, 1), lit(True))
        return (
            taps.withColumn("is_last", is_last)
            .filter("is_last")
            .select(*tiebreak, *RIDER_DAY, "start_time")
        )

    debounce = partial(
        debounce_taps, gap_seconds=rules.repeat_seconds, tiebreak=tiebreak
    )
    validate = partial(valid_taps, rules=rules)
    return reduce_by_key(
        raw,
        ROUTE_DAY,
        debounce,
        validate,
        reduce_small_groups=keep_last_per_burst,
        split_by="user_id",
    )


def clean_taps(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the valid taps with repeat taps removed."""
    return get_debounced_valid_taps(raw, rules).select(*TAP_COLUMNS)


def standardise_taps(
    raw: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Parse all taps, preserving the raw ``date_text`` and ``time_text``. ``is_kept`` flags those cleaning retains."""
    parsed = parse_taps(
        raw.withColumns(
            {"date_text": col("start_date"), "time_text": col("start_time")}
        ),
        rules,
    )
    cleaned = get_debounced_valid_taps(raw, rules, ("session_id", "object_id"))
    flagged = parsed.join(
        cleaned.select("object_id", lit(True).alias("is_kept")).hint("merge"),
        "object_id",
        "left",
    )
    columns = (
        "object_id",
        "session_id",
        "user_id",
        "route",
        "date_text",
        "time_text",
        "start_date",
        "start_time",
    )
    return flagged.select(*columns, col("is_kept").isNotNull().alias("is_kept"))


def repeat_bursts(taps: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Return one row per burst of two or more taps that :func:`debounce_taps` deduplicates."""
    window = _rider_day_window(taps)
    is_same_burst = col("start_time") - lag("start_time").over(window) < gap_seconds
    return (
        _aggregate_per_second(
            taps, F.max("session_id").alias("session_id"), count("*").alias("taps")
        )
        .withColumn("burst", F.sum(when(is_same_burst, 0).otherwise(1)).over(window))
        .groupBy(*RIDER_DAY, *get_subkey_columns(taps), "burst")
        .agg(
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            (F.max("start_time") - F.min("start_time")).alias("span_seconds"),
            F.sum("taps").alias("taps"),
            max_by("session_id", "start_time").alias("kept_session_id"),
        )
        .filter(col("taps") > 1)
        .drop("burst")
    )


def _aggregate_per_second(taps: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate taps by rider, route, date and second.

    This caps each window partition at 86,400 rows, however many taps a faulty card reader sends.
    """
    return taps.groupBy(*RIDER_DAY, *get_subkey_columns(taps), "start_time").agg(
        *aggregates
    )


def _rider_day_window(taps: DataFrame) -> WindowSpec:
    """Return a window partitioned by date, route and rider, and ordered by time.

    The sort keeps rows for each date and route contiguous, so feature columns added later compress well.
    """
    return Window.partitionBy(*ROUTE_DAY, "user_id", *get_subkey_columns(taps)).orderBy(
        "start_time"
    )
