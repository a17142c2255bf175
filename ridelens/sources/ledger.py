"""Track processed files so that incremental runs load only new ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelens.joins import join_lookup
from ridelens.sources import files
from ridelens.sources.sinks import write_table


@dataclass(frozen=True)
class Ledger:
    """A commit log with one Parquet partition per load. Jobs commit last, so an interrupted load reuses its ID."""

    spark: SparkSession
    path: str

    def next_load(self) -> int:
        """Return the ID of the current, uncommitted load."""
        return len(files.list_committed_folders(self.spark, self.path))

    def enter(self, df: DataFrame) -> None:
        """Commit the current load by recording its entries."""
        write_table(df, f"{self.path}/load={self.next_load()}")

    def without_entered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in any committed load."""
        return self._match(df, keys, "left_anti") if self.next_load() else df

    def only_entered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are in a committed load."""
        return self._match(df, keys, "left_semi") if self.next_load() else df.limit(0)

    def _match(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        ledger_df = self.spark.read.schema(df.select(*keys).schema).parquet(self.path)
        load_ids = [
            int(name.removeprefix("load="))
            for name in files.list_committed_folders(self.spark, self.path)
        ]
        committed_keys = ledger_df.filter(ledger_df["load"].isin(load_ids)).select(
            *keys
        )
        return join_lookup(df, committed_keys, keys, how, unique_rows=True).select(
            *df.columns
        )
