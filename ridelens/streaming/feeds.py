"""Read input tables as streaming sources and run streaming queries that write to tables."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from ridelens.schemas import TABLE_SCHEMAS
from ridelens.sources import files
from ridelens.sources.keyed_table import KeyedTable
from ridelens.sources.sinks import build_overwrite_writer
from ridelens.sources.tables import (
    Inputs,
    conform_to_schema,
    is_parquet,
    read_table,
    table_path,
)
from ridelens.sources.tap_files import tap_file_scan

MAX_FILES_PER_BATCH = 1000

# Split even a small backlog into about this many micro-batches, so that a failure doesn't lose all progress.
_BACKLOG_BATCHES = 3
_ROWS_PER_PARTITION = 50_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State grows with the number of riders or corrections, so default to RocksDB to keep it off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on start, so overrides are applied only during startup, one query at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. Without ``poll_seconds``, the ``availableNow`` trigger is used.

    Every batch commits every state partition, so by default the partition count is capped at the number of cores.
    The count is fixed when the query first starts.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_partitions: int | None = None


CATCH_UP = TriggerConfig()


@dataclass(frozen=True)
class Feed:
    """A streaming file source for an input table. Reads Parquet, and also raw CSV files for ``tap_files``.

    ``folder`` holds the checkpoint. A table supplied as a single export file is first split into part files there, once.
    """

    spark: SparkSession
    inputs: Inputs
    table: str
    folder: str
    pace: TriggerConfig = CATCH_UP

    def rows(self) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        spark, path = self.spark, self._landing_folder()
        backlog = sum(
            1
            for _ in islice(
                files.iter_data_files(spark, path),
                _BACKLOG_BATCHES * MAX_FILES_PER_BATCH,
            )
        )
        max_files = (
            MAX_FILES_PER_BATCH
            if self.pace.poll_seconds
            else max(math.ceil(backlog / _BACKLOG_BATCHES), 1)
        )
        # By default Spark ignores files more than a week older than the newest one it has seen.
        options = {
            "maxFilesPerTrigger": self.pace.files_per_batch or max_files,
            "maxFileAge": "36500d",
        }
        reader = spark.readStream.options(**options)
        if self.table == "tap_files" and not is_parquet(spark, path):
            return tap_file_scan(reader, path)
        source_schema = (
            spark.read.parquet(path).schema if backlog else TABLE_SCHEMAS[self.table]
        )
        return conform_to_schema(
            reader.schema(source_schema).parquet(path), TABLE_SCHEMAS[self.table], path
        )

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        stateful: bool = False,
    ) -> None:
        """Run the query until it finishes or is stopped. ``write_batch`` must be idempotent, as batches may replay."""
        poll_seconds = self.pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with _QUERY_START_LOCK, _override_conf(
            self.spark, self._state_settings() if stateful else {}
        ):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self, aggregate_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into the keyed table ``name`` after every batch and return the final table."""
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", aggregate_df.schema, keys
        )
        self.run(
            aggregate_df,
            lambda updates_df, batch_id: upsert_aggregate(table, updates_df, batch_id),
            stateful=True,
        )
        return table.read()

    def _landing_folder(self) -> str:
        path = table_path(self.spark, self.inputs, self.table)
        if not files.is_file(self.spark, path):
            return path
        if not files.is_complete(self.spark, landing_path := f"{self.folder}/landing"):
            export_df = read_table(self.spark, self.inputs, self.table)
            row_count = export_df.count()
            files_per_batch = min(
                row_count // (_BACKLOG_BATCHES * _ROWS_PER_PARTITION),
                self.spark.sparkContext.defaultParallelism,
            )
            rows_per_file = math.ceil(
                row_count / (_BACKLOG_BATCHES * max(files_per_batch, 1))
            )
            build_overwrite_writer(export_df).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(landing_path)
        return landing_path

    def _state_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        cores = self.spark.sparkContext.defaultParallelism
        partitions = self.pace.state_partitions or min(
            int(conf.get(_SHUFFLE_PARTITIONS)), cores
        )
        defaults = {key: conf.get(key, value) for key, value in _STATE_DEFAULTS.items()}
        return {**defaults, _SHUFFLE_PARTITIONS: str(partitions)}


def batch_name(batch_id: int) -> str:
    """Return the name under which a keyed table records a micro-batch."""
    return f"batch-{batch_id}"


def upsert_aggregate(table: KeyedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Idempotently upsert the aggregate rows updated by a micro-batch."""
    if not table.upsert(updates_df, batch_name(batch_id)):
        # The batch is already committed to the table, but it must still be evaluated for the state store to advance.
        updates_df.write.format("noop").mode("append").save()


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
