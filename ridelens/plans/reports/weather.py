"""Reports on the relationship between weather and ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from ridelens.operators import correlation, series
from ridelens.operators.enrichment import weighted_route_days
from ridelens.operators.regression import MIN_DAYS, weather_regression
from ridelens.operators.selection import filter_by_route_pattern
from ridelens.operators.weather import join_weather
from ridelens.plans.inputs import MAIN_ROUTE, read_rides, read_route_days, read_weather
from ridelens.schemas import MEASURES, WEATHER_COLUMNS
from ridelens.sources.tables import Inputs


def boardings_with_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join boardings to observed daily weather without imputing nulls. Dates with no weather row are dropped."""
    rides = read_rides(spark, inputs)
    weather = read_weather(spark, inputs)
    return join_weather(rides, weather).select(*rides.columns, *WEATHER_COLUMNS)


def route_daily_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate boardings into a daily time series per route, joined to the observed weather."""
    return series.daily_series(read_rides(spark, inputs), read_weather(spark, inputs))


def selected_route_series(
    spark: SparkSession, inputs: Inputs, pattern: str = MAIN_ROUTE
) -> DataFrame:
    """Aggregate the routes matching a regex into a single daily time series, for dates with weather data."""
    return series.pooled_series(
        filter_by_route_pattern(read_route_days(spark, inputs), pattern)
    )


def weather_demand_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sort weather measures by signed correlation with daily route sessions, over all enriched boardings."""
    route_days = weighted_route_days(
        read_rides(spark, inputs), read_weather(spark, inputs)
    )
    correlations = correlation.target_correlation(
        route_days, MEASURES, "total_sessions_daily", weight="rows"
    )
    return correlations.orderBy(desc_nulls_last("correlation"), "feature")


def weather_correlation_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the correlation matrix of the 12 measures and daily route sessions, over all enriched boardings."""
    route_days = weighted_route_days(
        read_rides(spark, inputs), read_weather(spark, inputs)
    )
    return correlation.correlation_matrix(
        route_days, [*MEASURES, "total_sessions_daily"], weight="rows"
    )


def route_weather_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank weather measures by signed correlation with daily sessions for each route."""
    return correlation.route_correlations(read_route_days(spark, inputs), MEASURES)


def wet_day_ridership(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each route's daily sessions on snowy, rainy and dry days within each season."""
    return series.sessions_by_weather_condition(read_route_days(spark, inputs))


def route_weather_regression(
    spark: SparkSession, inputs: Inputs, min_days: int = MIN_DAYS
) -> DataFrame:
    """Fit a regression per route to estimate the change in daily sessions per unit of each weather measure."""
    return weather_regression(read_route_days(spark, inputs), min_days)
