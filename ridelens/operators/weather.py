"""Daily weather preparation, weekly and monthly means, and missing value imputation.

All boardings on a date share the same weather, so boarding-level statistics are computed over ``service days``: one
row per date, weighted by ``sessions``. That table's size is bounded by the number of dates, not of boardings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from ridelens.functions.clock import hour_of_day, try_parse_time
from ridelens.functions.dates import period_sql_expressions
from ridelens.functions.numbers import finite_or_null, round_even
from ridelens.joins import join_lookup
from ridelens.operators.usage import sessions_and_riders
from ridelens.schemas import MEASURES, WEATHER_COLUMNS, period_mean_name


def prepare_weather(raw_weather: DataFrame) -> DataFrame:
    """Select the ``date``, measures and sunrise hour, replacing NaN and infinite measures with null."""
    sunrise_hour = hour_of_day(try_parse_time(col("sunrise_hhmm"))).alias("sunrise_hh")
    columns = (
        finite_or_null(name) if name in MEASURES else sunrise_hour
        for name in WEATHER_COLUMNS
    )
    return raw_weather.select(col("weather_date").alias("date"), *columns)


def missing_measures() -> Column:
    """Return an expression that counts the null measures in a row."""
    return expr(" + ".join(f"int({measure} IS NULL)" for measure in MEASURES))


def join_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Join rides to weather on date. Rides with no matching weather row are dropped."""
    return join_lookup(rides, weather, ["date"])


def filter_days_with_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Keep rides whose date has a weather row. Distinct dates are few enough to broadcast without a size check."""
    return rides.join(broadcast(weather.select("date").distinct()), "date", "left_semi")


def service_days(
    counts: DataFrame, weather: DataFrame, sessions_col: str = "sessions"
) -> DataFrame:
    """Sum the session counts per date as ``sessions`` and join them to the daily weather."""
    return (
        counts.groupBy("date")
        .agg(F.sum(sessions_col).alias("sessions"))
        .join(weather, "date")
    )


def with_period_means(days: DataFrame, pool_years: bool = True) -> DataFrame:
    """Add each measure's session-weighted weekly and monthly means, rounded to two decimals.

    Values are summed in date order so that the rounded means don't depend on partitioning or row order.
    """
    means = {}
    for grain, period in period_sql_expressions(pool_years).items():
        window = f"OVER (PARTITION BY {period} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        for measure in MEASURES:
            mean = expr(
                f"sum({measure} * sessions) {window} / sum(if({measure} IS NULL, NULL, sessions)) {window}"
            )
            means[period_mean_name(measure, f"{grain}ly")] = round_even(mean)
    return days.withColumns(means)


def period_means(days: DataFrame) -> DataFrame:
    """Return the means from :func:`with_period_means` in long format, with the count of contributing boardings."""
    struct_exprs = (
        f"struct('{grain}' AS grain, {period} AS period, '{measure}' AS feature,"
        f" if({measure} IS NULL, 0, sessions) AS present, {period_mean_name(measure, f'{grain}ly')} AS mean_value)"
        for grain, period in period_sql_expressions().items()
        for measure in MEASURES
    )
    return (
        with_period_means(days)
        .selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("grain", "period", "feature")
        .agg(F.sum("present").alias("present"), F.max("mean_value").alias("mean_value"))
    )


def impute_weekly_mean(days: DataFrame) -> DataFrame:
    """Impute missing measures with the weekly means from :func:`with_period_means` to preserve seasonality."""
    return days.withColumns(
        {name: coalesce(name, period_mean_name(name, "weekly")) for name in MEASURES}
    )


def weather_gaps(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Count sessions and riders for each date whose weather is ``absent`` or ``incomplete``."""
    missing_count = col("missing_measures")
    missing_by_date = weather.select(
        "date", missing_measures().alias("missing_measures")
    )
    return (
        join_lookup(rides, missing_by_date, ["date"], "left")
        .filter(~missing_count.eqNullSafe(0))
        .groupBy("date", missing_count)
        .agg(*sessions_and_riders())
        .select(
            "date",
            when(missing_count.isNull(), "absent").otherwise("incomplete").alias("gap"),
            coalesce(missing_count, lit(len(MEASURES))).alias("missing_measures"),
            "sessions",
            "riders",
        )
    )
