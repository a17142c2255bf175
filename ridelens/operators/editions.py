"""Timetable history: validity periods of each route's editions, and point-in-time lookups of editions and stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from ridelens.functions.clock import DAY, MINUTE, earliest_departure_minute
from ridelens.joins import join_lookup
from ridelens.layout import with_columns_once
from ridelens.operators.stops import LEAD_MINUTES
from ridelens.operators.timetable import resolve_departures
from ridelens.workspace import materialize


def edition_validity_periods(timetables: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return each route's editions with ``valid_from`` and an exclusive ``valid_until`` (null for the latest).

    If several editions share a publication timestamp, only the one with the highest id is kept.
    """
    editions = timetables.select("route", "workbook_id").distinct()
    dated = editions.join(
        workbooks.select("workbook_id", col("published_at").alias("valid_from")),
        "workbook_id",
    )
    effective_editions = dated.groupBy("route", "valid_from").agg(
        F.max("workbook_id").alias("workbook_id")
    )
    route_window = Window.partitionBy("route").orderBy("valid_from")
    return effective_editions.withColumn(
        "valid_until", lead("valid_from").over(route_window)
    )


def with_edition(taps: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``workbook_id`` in effect at the time of each tap, or null before the route's first edition.

    This as-of join looks up candidate editions by route and day, then binary searches them by timestamp.
    """
    max_date, period_count = periods.agg(
        F.max(col("valid_from").cast("date")), count("*")
    ).first()
    last_day = lit(max_date).cast("date")
    days = sequence(
        col("valid_from").cast("date"),
        coalesce(col("valid_until").cast("date"), last_day),
    )
    lookup = _collect_sorted_arrays(
        periods.withColumn("day", explode(days)),
        ["route", "day"],
        "valid_from",
        "workbook_id",
    )
    joined = join_lookup(
        taps.withColumn("day", least("start_date", last_day)),
        lookup,
        ["route", "day"],
        "left",
    )
    tap_timestamp = expr(
        "timestampadd(SECOND, start_time, cast(start_date AS timestamp_ntz))"
    )
    indexed = _with_bisect_index(joined, "valid_from", tap_timestamp, period_count)
    matched = with_columns_once(indexed, edition=get("workbook_id", col("place") - 1))
    return matched.select(*taps.columns, col("edition").alias("workbook_id"))


def match_edition_departures(
    taps: DataFrame, timetables: DataFrame, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Match taps from :func:`with_edition` to the next departure in their edition. The join on id is null-safe.

    The lookup has one row per edition, holding a sorted departure array for binary search. With many editions, a lookup
    with one row per minute would be larger than the taps table.
    """
    join_key = concat(
        coalesce(col("workbook_id").cast("string"), lit("")), lit(":"), "route"
    )
    keyed_taps = materialize(taps).withColumn("sheet", join_key)
    cells = timetables.withColumn("route", join_key).drop("workbook_id")
    used_cells = join_lookup(
        cells,
        keyed_taps.select(col("sheet").alias("route")).distinct(),
        ["route"],
        "left_semi",
    )
    departures = resolve_departures(used_cells.repartition("route")).withColumnRenamed(
        "route", "sheet"
    )
    joined = join_lookup(
        keyed_taps,
        _collect_sorted_arrays(departures, ["sheet"], "departure_time", "stop_name"),
        ["sheet"],
    )
    indexed = _with_bisect_index(
        joined,
        "departure_time",
        earliest_departure_minute(col("start_time"), lead_minutes) * MINUTE - 1,
        DAY,
    )
    matched = with_columns_once(
        indexed,
        departure_time=get("departure_time", "place"),
        boarding_stop=get("stop_name", "place"),
    )
    return matched.filter(col("departure_time").isNotNull()).select(
        *taps.columns, "departure_time", "boarding_stop"
    )


def _collect_sorted_arrays(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Group by ``keys`` and collect the columns into parallel arrays, sorted by the first column."""
    grouped = df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*columns))).alias("entries")
    )
    return grouped.select(
        *keys, *(col("entries")[name].alias(name) for name in columns)
    )


def _with_bisect_index(
    df: DataFrame, array_col: str, value: Column, max_length: int
) -> DataFrame:
    """Add ``place``: the ``bisect_right`` index of ``value`` in a sorted array of at most ``max_length`` elements."""
    df = df.withColumns({"sought": value, "place": lit(0)})
    index = col("place")
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        should_advance = get(array_col, index + (step - 1)) <= col("sought")
        df = df.withColumn("place", index + when(should_advance, step).otherwise(0))
    return df.drop("sought")
