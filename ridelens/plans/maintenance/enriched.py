"""Incremental refresh of the multi-year enriched archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    lit,
    make_date,
    trunc,
)

from ridelens.functions.dates import is_in_dates
from ridelens.layout import CALENDAR_DAYS, collect_bounded, collect_distinct_dates
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules
from ridelens.operators.enrichment import (
    deduplicate_rides,
    route_day_features,
    with_features,
)
from ridelens.operators.usage import to_rides
from ridelens.plans.inputs import read_rides, read_weather
from ridelens.plans.maintenance.archive import append_boarding_archive
from ridelens.schemas import ENRICHED
from ridelens.session import run_concurrently
from ridelens.sources import files
from ridelens.sources.sinks import build_overwrite_writer
from ridelens.sources.tables import Inputs
from ridelens.workspace import fingerprint, materialize, output_folder

_PARTITION_COLUMNS = ["year", "month"]
_COLUMN_TYPES = {
    "week_year": "int",
    **{field.name: field.dataType.simpleString() for field in ENRICHED},
}
_COLUMNS = [name for name in ENRICHED.names if not name.endswith("_popularity")]
_COLUMNS.insert(_COLUMNS.index("week_of_year"), "week_year")


def refresh_enriched_archive(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Load the export into ``archive`` and incrementally refresh ``enriched``, partitioned by year and month.

    Weeks and months are not pooled across years, and the popularity labels, which depend on all years, are omitted.
    A load therefore affects only the months that overlap its rides' weeks. Those partitions are recomputed from the
    archive and overwritten only if they changed, so rerunning or resuming never double-counts a ride.
    """
    output_dir = output_folder(spark, output, "enriched-archive")
    weather = read_weather(spark, inputs)
    path = f"{output_dir}/enriched"

    def initialise_target() -> None:
        if not files.is_complete(spark, path):
            rides = read_rides(spark, inputs)
            build_overwrite_writer(
                _build_enriched_rows(rides, _build_features(rides, weather))
            ).parquet(path, partitionBy=_PARTITION_COLUMNS)

    def read_target() -> DataFrame:
        target_schema = ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in _COLUMNS)
        return spark.read.schema(target_schema).parquet(path).selectExpr(*_COLUMNS)

    _, boardings = run_concurrently(
        spark,
        initialise_target,
        lambda: append_boarding_archive(spark, inputs, output_dir, rules),
    )
    load_ids = [
        marker.rpartition("/")[2]
        for marker in files.glob_paths(spark, f"{output_dir}/archive/_loads/export-*")
    ]
    pending_load_ids = [
        load_id
        for load_id in load_ids
        if not files.exists(spark, f"{path}/_merged/{load_id}")
    ]
    archive_schema = (
        f"{boardings.schema.toNullable().toDDL()}, year int, month int, load string"
    )
    archive = to_rides(
        spark.read.schema(archive_schema).parquet(f"{output_dir}/archive")
    )
    if months := _get_affected_months(
        archive.filter(col("load").isin(pending_load_ids))
    ):
        context_rides = _filter_by_months(
            archive, _get_affected_months(_filter_by_months(archive, months))
        )
        features = materialize(_build_features(context_rides, weather))
        old_fingerprints = _fingerprint_months(_filter_by_months(read_target(), months))
        new_fingerprints = (
            _fingerprint_months(
                _build_enriched_rows(
                    _filter_by_months(archive, list(old_fingerprints)), features
                )
            )
            if old_fingerprints
            else {}
        )
        feature_months = collect_distinct_dates(
            features.select(trunc("date", "month").alias("first_day")), "first_day"
        )
        if changed_months := [
            month
            for month in months
            if month in feature_months
            and (
                month not in old_fingerprints
                or old_fingerprints[month] != new_fingerprints.get(month)
            )
        ]:
            enriched_df = _build_enriched_rows(
                _filter_by_months(archive, changed_months), features
            )
            build_overwrite_writer(enriched_df, only_partitions=True).parquet(
                path, partitionBy=_PARTITION_COLUMNS
            )
    for load_id in pending_load_ids:
        files.write_json_file(
            spark,
            f"{path}/_merged/{load_id}",
            {"application": spark.sparkContext.applicationId},
        )
    return read_target()


def _build_features(rides: DataFrame, weather: DataFrame) -> DataFrame:
    return route_day_features(rides, weather, min_usages=None, pool_years=False).drop(
        *_PARTITION_COLUMNS
    )


def _fingerprint_months(df: DataFrame) -> dict[date, str]:
    """Return the fingerprint of each month's rows, keyed by month start date."""
    fingerprints = df.groupBy(trunc("date", "month")).agg(fingerprint(*_COLUMNS))
    return dict(collect_bounded(fingerprints, CALENDAR_DAYS, "months"))


def _build_enriched_rows(rides: DataFrame, features: DataFrame) -> DataFrame:
    """Build the output rows, partitioning by year and month before the feature join widens them."""
    enriched_df = with_features(deduplicate_rides(rides), features)
    return enriched_df.withColumn(
        "week_year", expr("extract(YEAROFWEEK FROM date)")
    ).selectExpr(*_COLUMNS)


def _get_affected_months(rides: DataFrame) -> list[date]:
    """Return the start dates of the months that overlap the rides' ISO weeks."""
    month_starts = (
        trunc(date_add("date", weekday - F.weekday("date")), "month")
        for weekday in (0, 6)
    )
    return collect_distinct_dates(
        rides.select(explode(array(*month_starts)).alias("first_day")), "first_day"
    )


def _filter_by_months(df: DataFrame, month_starts: list[date]) -> DataFrame:
    with_month_start = df.withColumn("first_day", make_date("year", "month", lit(1)))
    return with_month_start.filter(is_in_dates("first_day", month_starts)).drop(
        "first_day"
    )
