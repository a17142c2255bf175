"""Upserts into plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegerType, StructType

from ridelens.joins import join_lookup
from ridelens.sources import files
from ridelens.sources.sinks import write_table

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot followed by numbered change batches.

    Write cost scales with batch size, not table size. A batch is visible only once committed, so an interrupted write
    leaves the table readable, and replaying a named batch is a no-op. Storage is append-only: committed files are never
    modified or deleted. Concurrent writers are not supported.

    The latest version of each key is chosen by the ``newest_by`` columns, with ties going to the last write.
    ``accumulated`` columns are instead aggregated across all versions with ``sum`` or ``max``. After ``compact_after``
    batches, the table is compacted into a new snapshot to keep reads cheap. With ``buckets``, rows are hash-partitioned
    by the first key column, so a few keys can be looked up without a full table scan.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    accumulated: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 32
    buckets: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table from the metadata stored at ``path``."""
        metadata = files.read_json_file(spark, f"{path}/_layout.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no keyed table")
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialised."""
        if not self._parts():
            self._write(df, _SNAPSHOT)

    def upsert(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        deleted: Column | None = None,
    ) -> bool:
        """Upsert a batch with one row per key, deleting keys where ``deleted`` is true. Return False for a replay."""
        parts = self._parts()
        if batch_name in map(_parse_part_name, parts):
            return False
        self._write(df, batch_name or "batch", deleted)
        if len(_get_active_parts(parts)) >= self.compact_after:
            self._write(self.read(), _SNAPSHOT)
        return True

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets containing the keys in ``near``.

        Snapshot rows with no later changes bypass the merge aggregation.
        """
        parts = _get_active_parts(self._parts())
        bucket_ids = None
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if near is not None and (bucket := self._bucket()) is not None:
            bucket_ids = {row[0] for row in near.select(bucket).distinct().collect()}
        if _parse_part_name(parts[0]) != _SNAPSHOT:
            return self._merged(self._scan(parts, bucket_ids))
        snapshot = self._scan(parts[:1], bucket_ids)
        if len(parts) == 1:
            return snapshot.select(*self.schema.names)
        batches = self._scan(parts[1:], bucket_ids)
        changed_keys = batches.select(
            *self.keys, lit(True).alias("_changed")
        ).distinct()
        flagged_df = join_lookup(
            snapshot, changed_keys, self.keys, "left", unique_rows=True
        )
        merged_df = self._merged(
            flagged_df.filter("_changed").drop("_changed").unionByName(batches)
        )
        return (
            flagged_df.filter("_changed IS NULL")
            .select(*self.schema.names)
            .unionByName(merged_df)
        )

    def batch(self, name: str) -> DataFrame:
        """Read the rows of the named batch."""
        return self._scan(
            [part for part in self._parts() if _parse_part_name(part) == name]
        ).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List directories superseded by a snapshot, for a retention job to remove once replays are ruled out."""
        parts = self._parts()
        return [
            f"{self.path}/{part}"
            for part in parts[: len(parts) - len(_get_active_parts(parts))]
        ]

    def _merged(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in self.schema.names
            if name not in (*self.keys, *self.accumulated)
        ]
        latest_version = max_by(
            struct("_deleted", *value_columns), struct(*self.newest_by, "_part")
        )
        agg_exprs = (
            call_function(function, col(name)).alias(name)
            for name, function in self.accumulated.items()
        )
        return (
            versions.groupBy(*self.keys)
            .agg(latest_version.alias("_winner"), *agg_exprs)
            .select("*", "_winner.*")
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def _write(self, df: DataFrame, name: str, deleted: Column | None = None) -> None:
        if not files.exists(self.spark, metadata_path := f"{self.path}/_layout.json"):
            metadata = {
                "keys": self.keys,
                "newest_by": self.newest_by,
                "accumulated": self.accumulated,
            }
            files.write_json_file(
                self.spark,
                metadata_path,
                {
                    "schema": self.schema.jsonValue(),
                    "buckets": self.buckets,
                    **metadata,
                },
            )
        part_id = (
            max((int(part.partition("-")[0]) for part in self._parts()), default=0) + 1
        )
        is_deleted = lit(False) if deleted is None else deleted
        part_df = df.select(
            *self.schema.names,
            lit(part_id).alias("_part"),
            is_deleted.alias("_deleted"),
        )
        if (bucket := self._bucket()) is None:
            write_table(part_df, f"{self.path}/{part_id:09d}-{name}")
        else:
            write_table(
                part_df.withColumn("key_bucket", bucket),
                f"{self.path}/{part_id:09d}-{name}",
                ["key_bucket"],
            )

    def _bucket(self) -> Column | None:
        num_buckets = files.read_json_file(self.spark, f"{self.path}/_layout.json").get(
            "buckets"
        )
        return pmod(xxhash64(self.keys[0]), lit(num_buckets)) if num_buckets else None

    def _scan(
        self, parts: Sequence[str], bucket_ids: set[int] | None = None
    ) -> DataFrame:
        read_schema = (
            StructType(list(self.schema))
            .add("_part", IntegerType())
            .add("_deleted", BooleanType())
        )
        paths = [f"{self.path}/{part}" for part in parts]
        if bucket_ids is not None:
            bucket_paths = (
                match
                for path in paths
                for match in files.glob_paths(self.spark, f"{path}/key_bucket=*")
            )
            paths = [
                path
                for path in bucket_paths
                if int(path.rpartition("=")[2]) in bucket_ids
            ]
        return self.spark.read.schema(read_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _parts(self) -> list[str]:
        """List the committed part directories, oldest first. Each is named ``NUMBER-NAME``."""
        return files.list_committed_folders(self.spark, self.path)


def _parse_part_name(part: str) -> str:
    return part.partition("-")[2]


def _get_active_parts(parts: list[str]) -> list[str]:
    """Return the latest snapshot and all subsequent batches."""
    return parts[
        max(
            (
                index
                for index, part in enumerate(parts)
                if _parse_part_name(part) == _SNAPSHOT
            ),
            default=0,
        ) :
    ]
