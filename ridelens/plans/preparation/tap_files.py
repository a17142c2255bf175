"""Ingest and audit delivered CSV tap files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ridelens.operators.deliveries import audit_files, validate_lines
from ridelens.schemas import LOADED_TAPS
from ridelens.sources import files
from ridelens.sources.ledger import Ledger
from ridelens.sources.sinks import write_table
from ridelens.sources.tables import Inputs, is_parquet, read_table, table_path
from ridelens.sources.tap_files import read_tap_folder
from ridelens.workspace import cached, output_folder

_QUARANTINE_COLUMNS = ("file_id", "file_name", "reason", "line_index", "line")


def ingest_tap_files(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally load new files into the typed table ``taps``; invalid files and lines go to ``quarantine``.

    Each run that finds new files gets a load ID. File IDs are committed to ``loaded_files`` last, so reruns skip
    completed files and an interrupted load is rewritten under the same ID. For folder inputs, a file counts as new
    when its size or modification time has changed.
    """
    folder = output_folder(spark, output, "tap-files")
    load_files(
        select_tap_files(spark, inputs, partial(unloaded, folder=folder)), folder
    )
    return read_loaded_taps(spark, folder)


def tap_file_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit each delivered file: header validity, line counts by outcome, dates and duplicate delivery."""
    return audit_files(read_table(spark, inputs, "tap_files"))


def select_tap_files(
    spark: SparkSession, inputs: Inputs, file_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read tap files from a table or folder, applying ``file_filter`` on ``file_id`` and ``file_name``."""
    path = table_path(spark, inputs, "tap_files")
    if is_parquet(spark, path):
        return file_filter(read_table(spark, inputs, "tap_files"))
    return read_tap_folder(spark, path, file_filter)


def load_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Return the ledger of file IDs and names already loaded into ``folder``."""
    return Ledger(spark, f"{folder}/loaded_files")


def unloaded(tap_files: DataFrame, folder: str) -> DataFrame:
    """Return the files not yet loaded into ``folder``."""
    return load_ledger(tap_files.sparkSession, folder).without_entered(
        tap_files, ["file_id"]
    )


def load_files(tap_files: DataFrame, folder: str) -> None:
    """Write the files, if any, as the next load: accepted lines to ``taps`` and rejected lines to ``quarantine``."""
    if not tap_files.isEmpty():
        ledger = load_ledger(tap_files.sparkSession, folder)
        _write_load(tap_files, folder, ledger.next_load())
        ledger.enter(tap_files.select("file_id", "file_name"))


def _write_load(tap_files: DataFrame, folder: str, load_id: int) -> None:
    outcome = col("outcome")
    validated = validate_lines(tap_files).withColumn(
        "line", when(outcome != "accepted", col("line"))
    )
    with cached(validated):
        rejected = validated.filter(outcome != "accepted").withColumnRenamed(
            "outcome", "reason"
        )
        write_table(
            validated.filter(outcome == "accepted").select(*LOADED_TAPS.names),
            f"{folder}/taps/load={load_id}",
        )
        write_table(
            rejected.select(*_QUARANTINE_COLUMNS), f"{folder}/quarantine/load={load_id}"
        )


def read_loaded_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted taps from all loads."""
    if not files.exists(spark, f"{folder}/taps"):
        return spark.createDataFrame([], LOADED_TAPS)
    return spark.read.schema(LOADED_TAPS).parquet(f"{folder}/taps").drop("load")
