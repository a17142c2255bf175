"""Prepare weather data and build the enriched analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length, weekofyear

from ridelens.joins import join_lookup
from ridelens.operators import weather
from ridelens.operators.cleaning import is_complete
from ridelens.operators.enrichment import (
    FEATURE_COLUMNS,
    RIDE_COLUMNS,
    deduplicate_rides,
    route_day_features,
    with_features,
)
from ridelens.operators.popularity import MIN_ROUTE_USAGES
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import read_rides, read_weather
from ridelens.schemas import ENRICHED, MEASURES, REPORT_COLUMNS
from ridelens.session import run_concurrently
from ridelens.sources.csv import csv_fields, csv_records_sink, csv_scan
from ridelens.sources.tables import Inputs
from ridelens.workspace import materialize, output_folder


def prepare_daily_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the weather export (date, 12 measures and sunrise hour) and add an ``is_complete`` flag."""
    daily_weather = read_weather(spark, inputs)
    return daily_weather.withColumn("is_complete", is_complete(daily_weather))


def period_weather_means(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the boarding-weighted mean of each weather measure per week and month of the year."""
    return weather.period_means(_load_service_days(spark, inputs))


def impute_daily_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute each service day's missing measures with the week-of-year mean, and count the imputed values."""
    service_days = weather.with_period_means(
        _load_service_days(spark, inputs)
    ).withColumn("missing", weather.missing_measures())
    return weather.impute_weekly_mean(service_days).select(
        "date",
        weekofyear("date").alias("week_of_year"),
        *MEASURES,
        (col("missing") - weather.missing_measures()).alias("filled"),
        weather.missing_measures().alias("still_missing"),
    )


def weather_gap_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List service days with missing or incomplete weather, and the boardings dropped or given imputed weather."""
    return weather.weather_gaps(read_rides(spark, inputs), read_weather(spark, inputs))


def enrich_boardings(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    min_usages: int = MIN_ROUTE_USAGES,
    pool_years: bool = True,
) -> DataFrame:
    """Build the 58-column analysis table from the archive, and overwrite ``enriched`` (CSV) with it.

    The archive is scanned twice: once for aggregation and once for deduplication. Large outputs are gzipped.
    """
    rides = read_rides(spark, inputs)
    daily_weather = read_weather(spark, inputs)
    distinct_rides, features = run_concurrently(
        spark,
        lambda: materialize(deduplicate_rides(rides).select(*RIDE_COLUMNS)),
        lambda: materialize(
            route_day_features(rides, daily_weather, min_usages, pool_years)
        ),
    )
    # Number formatting dominates CSV write time, so serialize features once per route and day instead of per ride.
    feature_csv = csv_fields(features, FEATURE_COLUMNS)
    serialized_features = features.select("route", "date", feature_csv.alias("printed"))

    def write_enriched_csv() -> None:
        record = concat_ws(
            ",", csv_fields(distinct_rides, RIDE_COLUMNS), "printed"
        ).alias("record")
        records = join_lookup(
            distinct_rides, serialized_features, ["route", "date"]
        ).select(record)
        estimated_bytes = (
            features.agg(
                F.sum(octet_length(feature_csv) * col("total_sessions_daily"))
            ).first()[0]
            or 0
        )
        csv_records_sink(
            records,
            ENRICHED.names,
            f"{output_folder(spark, output, 'enriched')}/enriched",
            estimated_bytes,
        )

    return run_concurrently(
        spark, write_enriched_csv, lambda: with_features(distinct_rides, features)
    )[1]


def export_enriched_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pool_years: bool = True,
) -> DataFrame:
    """Write the enriched table as CSV, read it back with its schema, and return the 56-column analyst report."""
    folder = output_folder(spark, output, "enriched")
    enrich_boardings(spark, inputs, folder, pool_years=pool_years)
    return csv_scan(
        spark, f"{folder}/enriched", ENRICHED, quoted_line_breaks=True
    ).selectExpr(*REPORT_COLUMNS)


def _load_service_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return weather.service_days(
        count_sessions(read_rides(spark, inputs), "date"), read_weather(spark, inputs)
    )
