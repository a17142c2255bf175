"""Helpers for file metadata and small JSON files on any Hadoop-compatible file system. They never delete data."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file, rather than a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    ]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the data files Spark would read from a file, directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.globStatus(hadoop_path) or ():
        yield from _iter_visible_files(fs, status)


def _iter_visible_files(fs, status) -> Iterator[str]:
    if status.isFile():
        yield status.getPath().toString()
        return
    listing = fs.listStatusIterator(status.getPath())
    while listing.hasNext():
        child = listing.next()
        if not child.getPath().getName().startswith(("_", ".")):
            yield from _iter_visible_files(fs, child)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def write_json_file(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON value to a new file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json_file`, or return ``None`` if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
