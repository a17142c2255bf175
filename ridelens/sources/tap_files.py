"""Read a directory of delivered CSV tap files as whole text, so each can be accepted or rejected as a unit.

A file's ID is a hash of its path, size and modification time, so a file resent under the same name is treated as a new
delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from ridelens.layout import create_local_dataframe

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def tap_file_scan(
    reader: DataFrameReader | DataStreamReader, folder: str, since: Column | None = None
) -> DataFrame:
    """Return one row per non-empty file with the ``tap_files`` schema. Files modified before ``since`` are not read."""
    files_df = reader.schema("value string").text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    recent_df = (
        files_df
        if since is None
        else files_df.filter(col(_MODIFICATION_TIME_COLUMN) >= since)
    )
    return recent_df.select(*_file_identity_columns(), col("value").alias("csv_text"))


def read_tap_folder(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per file, including empty files.

    ``file_filter`` selects files by ``file_id`` and ``file_name``. It is applied to the file listing first, so files
    older than the oldest selected file are not read.
    """
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    non_empty_df = listing.select(
        *_file_identity_columns(),
        unix_micros(col(_MODIFICATION_TIME_COLUMN)).alias("changed"),
    )
    # Spark lists zero-byte files but never scans them.
    names_df = create_local_dataframe(
        spark, zip(listing.inputFiles()), "path string"
    ).select(_file_name(col("path")))
    empty_files_df = names_df.join(non_empty_df, "file_name", "left_anti").select(
        xxhash64("file_name"), "file_name", lit("")
    )
    if file_filter is None:
        return tap_file_scan(spark.read, folder).union(empty_files_df)
    min_mtime = lit(file_filter(non_empty_df).agg(F.min("changed")).first()[0]).cast(
        "long"
    )
    return file_filter(
        tap_file_scan(spark.read, folder, timestamp_micros(min_mtime)).union(
            empty_files_df
        )
    )


def _file_identity_columns() -> tuple[Column, Column]:
    file_name = _file_name(col("_metadata.file_path"))
    return (
        xxhash64(file_name, "_metadata.file_size", _MODIFICATION_TIME_COLUMN).alias(
            "file_id"
        ),
        file_name,
    )


def _file_name(path: Column) -> Column:
    """Normalise ``scheme:///`` to ``scheme:/``, since listings and scans format URIs without a host differently."""
    return regexp_replace(path, r"^(\w+):///", "$1:/").alias("file_name")
