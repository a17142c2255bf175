"""Locate and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ridelens.operators.timetable import unpivot_timetable
from ridelens.schemas import COLUMN_ALIASES, TABLE_SCHEMAS, SchemaError
from ridelens.sources import files
from ridelens.sources.csv import check_quotes, csv_scan, read_malformed_lines
from ridelens.sources.tap_files import read_tap_folder
from ridelens.sources.workbooks import workbook_scan
from ridelens.workspace import fingerprint

# A directory containing each table as NAME.parquet, NAME.csv or NAME, or a mapping of table names to paths.
Inputs = str | Mapping[str, str]

# Mapping key for the fallback directory, used for tables without an explicit path.
DEFAULT_FOLDER = "*"

# Tables whose CSV files may contain quoted line breaks. Defaults to those with manually entered names or remarks.
MULTI_LINE_SETTING = "spark.ridelens.csv.quotedLineBreaks"
_MULTI_LINE_TABLES = "boardings,daily_weather,timetable_cells"

# Maps each target type to the source types that can be cast to it losslessly.
_SAFE_UPCASTS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


def table_path(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Resolve the path of the named input table."""
    paths = inputs if isinstance(inputs, Mapping) else {DEFAULT_FOLDER: inputs}
    if name in paths:
        return str(paths[name]).rstrip("/")
    if DEFAULT_FOLDER not in paths:
        raise FileNotFoundError(f"No path was given for the input table {name}")
    for suffix in (".parquet", ".csv", ""):
        if files.exists(spark, path := f"{paths[DEFAULT_FOLDER]}/{name}{suffix}"):
            return path
    raise FileNotFoundError(f"{paths[DEFAULT_FOLDER]} holds no input table {name}")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory contains Parquet data, based on file extensions."""
    return path.endswith(".parquet") or next(
        files.iter_data_files(spark, path), ""
    ).endswith(".parquet")


def read_table(
    spark: SparkSession, inputs: Inputs, name: str, months: Sequence[int] | None = None
) -> DataFrame:
    """Read an input table and validate it against its schema.

    Any table may be Parquet. Otherwise ``tap_files`` is a directory of delivered files, ``timetable_workbooks`` is a
    directory of workbooks, and the rest are CSV with headers. In Parquet, ``timetable_cells`` may also be in wide
    format, with one column per stop. ``months`` enables partition pruning for tables partitioned by year and month.
    """
    path = table_path(spark, inputs, name)
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        if months is not None and {("year", "int"), ("month", "int")} <= set(df.dtypes):
            df = df.filter(
                ~coalesce("month", lit(0)).isin(
                    [n for n in range(1, 13) if n not in months]
                )
            )
        if name == "timetable_cells" and set(df.columns) & set(
            TABLE_SCHEMAS[name].names
        ) == {"route", "trip_idx"}:
            df = unpivot_timetable(df, df.drop("route", "trip_idx").columns)
        return conform_to_schema(df, TABLE_SCHEMAS[name], path)
    if name == "tap_files":
        return read_tap_folder(spark, path)
    if name == "timetable_workbooks":
        return workbook_scan(spark, path)
    if _is_multi_line(spark, name):
        check_quotes(spark, path)
        return csv_scan(spark, path, TABLE_SCHEMAS[name], quoted_line_breaks=True)
    return csv_scan(spark, path, TABLE_SCHEMAS[name], lenient=name == "fare_taps")


def read_malformed_taps(spark: SparkSession, inputs: Inputs) -> DataFrame | None:
    """Return the malformed fare export lines that are read as nulls, or ``None`` for Parquet or multiline CSV."""
    path = table_path(spark, inputs, "fare_taps")
    if is_parquet(spark, path) or _is_multi_line(spark, "fare_taps"):
        return None
    return read_malformed_lines(spark, path, TABLE_SCHEMAS["fare_taps"])


def _is_multi_line(spark: SparkSession, name: str) -> bool:
    return name in map(
        str.strip, spark.conf.get(MULTI_LINE_SETTING, _MULTI_LINE_TABLES).split(",")
    )


def input_fingerprint(
    spark: SparkSession, inputs: Inputs, table_names: Sequence[str]
) -> str:
    """Fingerprint the given tables by file path, size and modification time, without reading file contents."""
    paths = [table_path(spark, inputs, name) for name in table_names]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return listing.agg(fingerprint("path", "length", "modificationTime")).first()[0]


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select, rename and upcast columns to match ``schema``; raise :class:`SchemaError` if missing or incompatible."""
    unmatched_columns = set(schema.names) - {name.lower() for name in df.columns}
    if renames := {
        alias: name
        for name, alias in COLUMN_ALIASES.items()
        if name in unmatched_columns
    }:
        df = df.withColumnsRenamed(renames)
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in schema.names if name not in dtypes]:
        raise SchemaError(
            f"{source} lacks the required column(s) {', '.join(missing)}; it has {', '.join(dtypes)}"
        )
    upcasts = {}
    for field in schema:
        expected_type = field.dataType.simpleString()
        actual_type = dtypes[field.name]
        if actual_type in _SAFE_UPCASTS.get(expected_type, ()):
            upcasts[field.name] = col(field.name).cast(expected_type)
        elif actual_type != expected_type:
            raise SchemaError(
                f"Column {field.name} of {source} is {actual_type}, but must be {expected_type}"
            )
    df = df.selectExpr(*schema.names)
    return df.withColumns(upcasts) if upcasts else df
