"""Route scorecard built from the persisted output of the preparation pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.scorecard import scorecard
from ridelens.plans.study import prepare_ridership_from_raw
from ridelens.schemas import ENRICHED
from ridelens.sources.csv import check_quotes, csv_scan
from ridelens.sources.sinks import store
from ridelens.sources.tables import Inputs, conform_to_schema, is_parquet
from ridelens.workspace import output_folder


def route_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    enriched: str | None = None,
) -> DataFrame:
    """Summarise each route: popularity, busiest stop and hour, frequent riders and top weather measure.

    Metrics are computed from the Parquet or CSV table at ``enriched``. If no path is given, the preparation pipeline
    first builds and writes the enriched table from ``inputs``. Overwrites ``scorecard``.
    """
    folder = output_folder(spark, output, "scorecard")
    if enriched is None:
        enriched_rides = prepare_ridership_from_raw(spark, inputs, folder)
    elif is_parquet(spark, enriched):
        enriched_rides = conform_to_schema(
            spark.read.parquet(enriched), ENRICHED, enriched
        )
    else:
        check_quotes(spark, enriched)
        enriched_rides = csv_scan(spark, enriched, ENRICHED, quoted_line_breaks=True)
    return store(scorecard(enriched_rides), f"{folder}/scorecard")
