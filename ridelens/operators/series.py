"""Daily time series per route, joined with weather. Series length is bounded by the number of calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month, weekday, when

from ridelens.functions.dates import season
from ridelens.operators.usage import count_sessions
from ridelens.schemas import MEASURES


def route_days(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Return sessions and weather measures per route and date, omitting dates with no rides or no weather row."""
    counts = count_sessions(rides, "route", "date")
    return counts.join(weather, "date").selectExpr(*counts.columns, *MEASURES)


def daily_series(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Return :func:`route_days` with a 1-based index per route, the day of week (Monday is 0) and the month."""
    return route_days(rides, weather).selectExpr(
        "route",
        "date",
        "row_number() OVER (PARTITION BY route ORDER BY date) AS series_index",
        "weekday(date) AS day_of_week",
        "month(date) AS month_of_year",
        "sessions",
        *MEASURES,
    )


def pooled_series(daily_df: DataFrame) -> DataFrame:
    """Aggregate routes into one daily series of total ``sessions`` and session-weighted mean sessions per route."""
    sessions = col("sessions")
    return daily_df.groupBy(
        "date",
        weekday("date").alias("day_of_week"),
        month("date").alias("month_of_year"),
    ).agg(
        count("*").alias("routes"),
        F.sum(sessions).alias("sessions"),
        (F.sum(sessions**2) / F.sum(sessions)).alias("mean_route_sessions"),
    )


def combine_routes(daily_df: DataFrame, name: str) -> DataFrame:
    """Sum the :func:`route_days` sessions of several routes into a single route called ``name``."""
    return daily_df.groupBy(lit(name).alias("route"), "date", *MEASURES).agg(
        F.sum("sessions").alias("sessions")
    )


def ride_weighted_route_days(
    rides: DataFrame, weather: DataFrame, name: str
) -> DataFrame:
    """Build one series called ``name``, where ``sessions`` is the daily mean route total weighted by distinct rides."""
    by_route = count_sessions(rides, *rides.columns).groupBy("route", "date")
    totals = by_route.agg(
        F.sum("sessions").cast("double").alias("total"), count("*").alias("rides")
    )
    weighted_mean = (F.sum(col("total") * col("rides")) / F.sum("rides")).alias(
        "sessions"
    )
    daily_df = totals.groupBy("date").agg(weighted_mean).join(weather, "date")
    return daily_df.select(lit(name).alias("route"), "date", "sessions", *MEASURES)


def sessions_by_weather_condition(daily_df: DataFrame) -> DataFrame:
    """Return mean daily sessions per route, season and weather condition, with the ratio to the dry-day mean."""
    snow = col("snow")
    rain = col("rain")
    mean = col("mean_sessions")
    is_unknown = snow.isNull() | rain.isNull()
    condition = (
        when(is_unknown, "unknown")
        .when(snow > 0, "snow")
        .when(rain > 0, "rain")
        .otherwise("dry")
    )
    dry_mean = F.max(when(col("sky") == "dry", mean)).over(
        Window.partitionBy("route", "season")
    )
    return (
        daily_df.groupBy(
            "route", season(col("date")).alias("season"), condition.alias("sky")
        )
        .agg(count("*").alias("days"), avg("sessions").alias("mean_sessions"))
        .withColumn("ratio_to_dry", mean / dry_mean)
    )
