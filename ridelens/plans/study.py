"""End-to-end study pipeline, from raw taps to forecasts, split into resumable stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridelens.layout import create_local_dataframe
from ridelens.operators.bus_load import STUDY_MONTHS, hourly_load
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules, clean_taps
from ridelens.operators.enrichment import (
    RIDE_COLUMNS,
    route_day_features,
    weighted_route_days,
    with_features,
)
from ridelens.operators.forests import weather_importance
from ridelens.operators.riders import route_report
from ridelens.operators.selection import filter_by_months, filter_by_route_pattern
from ridelens.operators.series import route_days
from ridelens.operators.stops import assign_boarding_stop
from ridelens.operators.timetable import (
    TIMETABLE_COLUMNS,
    normalise_departure_times,
    resolve_departures,
)
from ridelens.operators.usage import to_rides
from ridelens.operators.weather import prepare_weather
from ridelens.plans.inputs import MAIN_ROUTE
from ridelens.plans.modelling.forecasts import write_forecasts
from ridelens.plans.modelling.segments import write_segments
from ridelens.session import run_concurrently
from ridelens.sources import files
from ridelens.sources.sinks import ROUTE_PARTITION_COLUMN, store, timetable_sink
from ridelens.sources.tables import Inputs, input_fingerprint, read_table
from ridelens.workspace import output_folder

_INPUTS = ("fare_taps", "timetable_cells", "daily_weather")

# Each group depends on the preceding groups; stages within a group run concurrently.
_ORDER = (
    ("clean_taps", "timetable"),
    ("boarding_stops",),
    ("enriched",),
    ("rider_segments", "hourly_load", "route_report", "weather_ranking", "forecasts"),
)
STAGES = tuple(stage for group in _ORDER for stage in group)


def prepare_ridership_from_raw(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Clean the raw taps, normalise the timetable, infer stops, and add weather and all features.

    Writes ``clean_taps``, ``timetable``, ``boarding_stops`` and ``enriched``. Completed stages are skipped on restart.
    """
    study = Study(spark, inputs, output_folder(spark, output, "preparation"), rules)
    study.run("enriched")
    return study.read("enriched")


def run_ridership_study(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    stage: str | None = None,
    pattern: str = MAIN_ROUTE,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Run all nine stages, or one ``stage`` and its dependencies, and return the row count of each requested stage.

    The preparation stages are followed by ``rider_segments``, ``hourly_load``, ``route_report`` (for routes matching
    ``pattern``), ``weather_ranking`` and ``forecasts``. Completed stages are skipped on restart.
    """
    study = Study(spark, inputs, output_folder(spark, output, "study"), rules, pattern)
    study.run(stage)
    stage_names = [stage] if stage else STAGES
    row_counts = run_concurrently(
        spark, *(study.read(name).count for name in stage_names)
    )
    return create_local_dataframe(
        spark, zip(stage_names, row_counts), "output_name string, row_count bigint"
    )


class Study:
    """Resumable pipeline in which each stage reads upstream outputs and overwrites a directory named after it.

    On completion, a stage writes a marker recording its input fingerprint and settings. The stage is skipped only if
    that marker still matches, so it is rerun after a partial write or a change to its inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        folder: str,
        rules: CleaningRules = STANDARD_RULES,
        pattern: str = MAIN_ROUTE,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.pattern = pattern
        self.raw_taps, self.cells, weather = (
            read_table(spark, inputs, name) for name in _INPUTS
        )
        self.weather = prepare_weather(weather)
        self.input_files = input_fingerprint(spark, inputs, _INPUTS)

    def run(self, stage: str | None = None) -> None:
        """Run all stages, or only ``stage`` and its upstream groups."""
        if stage not in (None, *STAGES):
            raise ValueError(
                f"There is no stage {stage}; choose from {', '.join(STAGES)}"
            )
        for group in _ORDER:
            if stage in group:
                self._finish(stage)
                return
            run_concurrently(
                self.spark, *(partial(self._finish, name) for name in group)
            )

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        marker = files.read_json_file(self.spark, self._note_path(stage))
        return (
            self.spark.read.schema(marker["columns"])
            .parquet(f"{self.folder}/{stage}")
            .drop(ROUTE_PARTITION_COLUMN)
        )

    def _finish(self, stage: str) -> None:
        lineage = [
            self.input_files,
            repr(self.rules),
            self.pattern if stage == "route_report" else None,
        ]
        path = f"{self.folder}/{stage}"
        marker = files.read_json_file(self.spark, self._note_path(stage))
        if (
            marker
            and marker["origin"] == lineage
            and files.is_complete(self.spark, path)
        ):
            return
        sink = timetable_sink if stage == "timetable" else store
        df = sink(getattr(self, f"_{stage}")(), path)
        files.write_json_file(
            self.spark,
            self._note_path(stage),
            {"origin": lineage, "columns": df.schema.toDDL()},
        )

    def _note_path(self, stage: str) -> str:
        return f"{self.folder}/{stage}/_finished.json"

    def _rides(self) -> DataFrame:
        return self.read("enriched").select(*RIDE_COLUMNS)

    def _clean_taps(self) -> DataFrame:
        return clean_taps(self.raw_taps, self.rules)

    def _timetable(self) -> DataFrame:
        return normalise_departure_times(self.cells).select(*TIMETABLE_COLUMNS)

    def _boarding_stops(self) -> DataFrame:
        return assign_boarding_stop(
            self.read("clean_taps"), resolve_departures(self.read("timetable"))
        )

    def _enriched(self) -> DataFrame:
        rides = to_rides(self.read("boarding_stops"))
        return with_features(rides, route_day_features(rides, self.weather))

    def _rider_segments(self) -> DataFrame:
        return write_segments(self._rides(), f"{self.folder}/models/rider_segments")

    def _hourly_load(self) -> DataFrame:
        return hourly_load(filter_by_months(self._rides(), STUDY_MONTHS))

    def _route_report(self) -> DataFrame:
        return route_report(filter_by_route_pattern(self._rides(), self.pattern))

    def _weather_ranking(self) -> DataFrame:
        return weather_importance(
            weighted_route_days(self._rides(), self.weather, already_distinct=True)
        ).coalesce(1)

    def _forecasts(self) -> DataFrame:
        return write_forecasts(
            route_days(self._rides(), self.weather), f"{self.folder}/models/forecasts"
        )
