"""Daily, weekly and monthly usage aggregations per route.

``rides`` are boardings whose date column is named ``date``. Unless the year is a grouping key, weeks and months are
pooled across years: week 41 combines week 41 of every year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lag,
    lit,
    month,
    row_number,
    trunc,
    weekofyear,
    when,
    year,
)

from ridelens.functions.dates import (
    PERIODS_PER_YEAR,
    month_label,
    period_sql_expressions,
)
from ridelens.functions.numbers import percent
from ridelens.grouping import reduce_by_key

# Weeks of the year that are always reported because usage has historically dipped in them.
MARKED_WEEKS = (41, 45)


def to_rides(boardings: DataFrame) -> DataFrame:
    """Rename ``start_date`` to ``date``, the column name the analyses expect."""
    return boardings.withColumnRenamed("start_date", "date")


def sessions_and_riders() -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and the exact distinct rider count."""
    return count("*").alias("sessions"), count_distinct("user_id").alias("riders")


def count_sessions(rides: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows per key as ``sessions``."""
    return rides.groupBy(*keys).agg(count("*").alias("sessions"))


def period_usage(rides: DataFrame, *period_cols: str | Column) -> DataFrame:
    """Count sessions and distinct riders, grouped by route and the given period columns."""
    return rides.groupBy("route", *period_cols).agg(*sessions_and_riders())


def route_day_usage(
    rides: DataFrame, pool_years: bool = True, with_usages: bool = False
) -> DataFrame:
    """Return daily, weekly and monthly session and distinct rider counts for each route and date.

    ``with_usages`` adds ``unique_usages``, the route's distinct session count. All counts come from a single scan.
    A rider's active weeks or months are encoded as a bitmask, which takes one row per rider and route instead of one
    per rider, route and period. The windows operate on one row per period.
    """
    # Maps each grain to (ID column to count, period index expression, periods per bitmask).
    period_exprs = period_sql_expressions(pool_years)
    grains = {
        "daily": ("user_id", "unix_date(date)", 1),
        "weekly": ("user_id", period_exprs["week"], PERIODS_PER_YEAR),
        "monthly": ("user_id", period_exprs["month"], PERIODS_PER_YEAR),
        **({"ever": ("session_id", "0", 1)} if with_usages else {}),
    }
    id_cols = list(dict.fromkeys(id_col for id_col, _, _ in grains.values()))

    def explode_ids(df: DataFrame) -> DataFrame:
        id_structs = (
            f"struct({id_index} AS kind, {id_col} AS id)"
            for id_index, id_col in enumerate(id_cols)
        )
        return df.selectExpr("route", "date", f"inline(array({', '.join(id_structs)}))")

    def aggregate_bitmasks(ids_df: DataFrame) -> DataFrame:
        stack_args = (
            f"{grain_index}, {id_cols.index(id_col)}, {period_expr}, {periods_per_mask}"
            for grain_index, (id_col, period_expr, periods_per_mask) in enumerate(
                grains.values()
            )
        )
        return (
            ids_df.selectExpr(
                "*",
                f"stack({len(grains)}, {', '.join(stack_args)}) AS (grain, counted, period, shared)",
            )
            .filter("kind = counted")
            .groupBy("route", "grain", "id", expr("period - period % shared AS base"))
            .agg(
                expr("bit_or(shiftleft(1L, period % shared)) AS mask"),
                count("*").alias("sessions"),
            )
        )

    counts = (
        reduce_by_key(rides, ["route", "id"], aggregate_bitmasks, explode_ids)
        .withColumn(
            "bit",
            explode(
                expr(f"if(mask = 1, array(0), sequence(1, {PERIODS_PER_YEAR - 1}))")
            ),
        )
        .filter("getbit(mask, bit) = 1")
        .groupBy("route", "grain", (col("base") + col("bit")).alias("period"))
        .agg(count("id").alias("ids"), F.sum("sessions").alias("sessions"))
    )

    def get_grain_value(grain: str, column: str) -> Column:
        return when(col("grain") == list(grains).index(grain), col(column))

    metrics = {
        "total_sessions_daily": col("sessions"),
        "unique_users_daily": col("ids"),
    }
    for grain in ("weekly", "monthly"):
        window = Window.partitionBy(
            "route", coalesce(get_grain_value(grain, "period"), expr(grains[grain][1]))
        )
        metrics[f"total_sessions_{grain}"] = F.sum(
            get_grain_value("daily", "sessions")
        ).over(window)
        metrics[f"unique_users_{grain}"] = F.max(get_grain_value(grain, "ids")).over(
            window
        )
    if with_usages:
        metrics["unique_usages"] = F.max(get_grain_value("ever", "ids")).over(
            Window.partitionBy("route")
        )
    usage = counts.repartition("route").withColumn(
        "date", date_from_unix_date(get_grain_value("daily", "period"))
    )
    return (
        usage.withColumns(metrics)
        .filter(col("date").isNotNull())
        .select("route", "date", *metrics)
    )


def monthly_trend(rides: DataFrame) -> DataFrame:
    """Return monthly usage per route, with that month's total across years and the month-over-month change."""
    sessions = col("sessions")
    month_start = col("month_start")
    route_window = Window.partitionBy("route").orderBy(month_start)
    is_consecutive_month = lag(month_start).over(route_window) == add_months(
        month_start, -1
    )
    return (
        period_usage(rides, trunc("date", "month").alias("month_start"))
        .withColumn(
            "change",
            when(is_consecutive_month, sessions - lag(sessions).over(route_window)),
        )
        .select(
            "route",
            year(month_start).alias("year"),
            month(month_start).alias("month"),
            month_label(month_start).alias("month_year"),
            sessions,
            "riders",
            F.sum(sessions)
            .over(Window.partitionBy("route", month(month_start)))
            .alias("pooled_sessions"),
            "change",
        )
    )


def weekly_trend(
    rides: DataFrame, marked_weeks: Sequence[int] = MARKED_WEEKS
) -> DataFrame:
    """Count sessions per route and week of the year, flagging week-over-week dips and ``marked_weeks``."""
    week = col("week_of_year")
    previous_week_window = (
        Window.partitionBy("route").orderBy(week).rangeBetween(-1, -1)
    )
    return (
        count_sessions(rides, "route", weekofyear("date").alias("week_of_year"))
        .withColumn("previous_sessions", F.sum("sessions").over(previous_week_window))
        .withColumn(
            "is_dip", coalesce(col("sessions") < col("previous_sessions"), lit(False))
        )
        .withColumn("is_marked", week.isin(list(marked_weeks)))
    )


def rank_stops(stop_sessions: DataFrame, partition_col: str) -> DataFrame:
    """Add ``stop_rank``, ordered by descending sessions. Each window partition has one row per stop."""
    rank_window = Window.partitionBy(partition_col).orderBy(
        desc("sessions"), "boarding_stop"
    )
    return stop_sessions.withColumn("stop_rank", row_number().over(rank_window))


def route_stop_shares(rides: DataFrame) -> DataFrame:
    """Return each stop's session count, percentage share and rank within its route."""
    share = percent(
        col("sessions"), F.sum("sessions").over(Window.partitionBy("route"))
    )
    return rank_stops(
        count_sessions(rides, "route", "boarding_stop").withColumn("route_pct", share),
        "route",
    )
