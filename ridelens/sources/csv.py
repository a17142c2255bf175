"""Read and write CSV with headers, preserving commas, quotes, line breaks and surrounding whitespace in values."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from ridelens.functions.checks import raise_if_unparsed
from ridelens.functions.clock import format_time, parse_time
from ridelens.functions.dates import parse_date
from ridelens.schemas import DATE, INT, COLUMN_ALIASES, TEXT, SchemaError
from ridelens.sources import files
from ridelens.sources.sinks import build_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Represented as seconds since midnight in DataFrames and HH:mm:ss in files. The reader also accepts plain seconds.
_TIME_COLUMNS = ("start_time", "departure_time")

# Additional Spark date patterns, separated by "|" (e.g. for a weather export).
DATE_FORMATS_SETTING = "spark.ridelens.csv.dateFormats"

# Pre-serialised records are gzipped if their estimated size in bytes exceeds this threshold.
PLAIN_BYTES_SETTING = "spark.ridelens.csv.maxPlainBytes"
DEFAULT_PLAIN_BYTES = 256 << 20

_CORRUPT_RECORD_COLUMN = "_malformed_line"

# Limit output file size, since multiline CSV is not splittable and each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def csv_sink(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, using lowercase headers and formatting times of day as ``HH:mm:ss``."""
    time_exprs = {
        field.name: format_time(col(field.name))
        for field in rows.schema
        if _is_time_field(field)
    }
    formatted_df = rows.withColumns(time_exprs).toDF(
        *(name.lower() for name in rows.columns)
    )
    build_overwrite_writer(formatted_df).options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def csv_fields(rows: DataFrame, names: Sequence[str]) -> Column:
    """Serialise the given columns into a partial CSV record, in the same format as :func:`csv_sink`."""
    values = (
        format_time(col(name)) if _is_time_field(rows.schema[name]) else col(name)
        for name in names
    )
    return to_csv(
        struct(*values), {option: str(value) for option, value in _CSV_OPTIONS.items()}
    )


def csv_records_sink(
    records: DataFrame, column_names: Sequence[str], path: str, expected_bytes: int = 0
) -> None:
    """Like :func:`csv_sink`, for a single column of pre-serialised records. The first file contains only the header.

    Output is gzipped if ``expected_bytes`` exceeds ``PLAIN_BYTES_SETTING``; :func:`csv_scan` reads both forms.
    """
    header = ",".join(column_names).lower()
    record = col(records.columns[0])
    # The lower 33 bits of the ID are the row index within the partition, which identifies the first row of each file.
    is_first_in_file = monotonically_increasing_id() % (1 << 33) % ROWS_PER_FILE == 0
    with_headers_df = records.select(
        concat(when(is_first_in_file, f"{header}\n").otherwise(""), record)
    )
    lines = (
        records.sparkSession.range(0, 1, 1, 1)
        .select(lit(header))
        .union(with_headers_df)
    )
    writer = build_overwrite_writer(lines).option("maxRecordsPerFile", ROWS_PER_FILE)
    if expected_bytes > int(
        records.sparkSession.conf.get(PLAIN_BYTES_SETTING, str(DEFAULT_PLAIN_BYTES))
    ):
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.text(path, lineSep="\n")


def replace_csv(rows: DataFrame, path: str) -> None:
    """Replace the CSV files at ``path`` without risking data loss, even if ``rows`` is read from that path.

    New files are fully written to a staging directory. The old ones are then kept as a backup at ``PATH.before-TIME``
    and the staging directory is renamed to ``path``. :func:`finish_replacement` recovers from a crash between renames.
    """
    spark = rows.sparkSession
    csv_sink(rows, f"{path}.next")
    if files.exists(spark, path):
        files.rename(
            spark,
            path,
            f"{path}.before-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}",
        )
    finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Promote the output staged by :func:`replace_csv` if it is fully written and ``path`` does not exist."""
    if not files.exists(spark, path) and files.is_complete(spark, f"{path}.next"):
        files.rename(spark, f"{path}.next", path)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    lenient: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header row using ``schema``, or infer the schema if none is given.

    Columns are matched by header, ignoring case, underscores and order. Extra columns are ignored and missing ones
    raise :class:`SchemaError`. Empty fields are read as null, or as empty strings in non-nullable string columns.
    A malformed record (wrong field count or an unparseable number) fails the job. With ``lenient`` it becomes a row
    of nulls instead, and :func:`read_malformed_lines` returns its raw text.

    By default each line is one record, so an unbalanced quote affects only its own line, LF and CRLF may be mixed, and
    files are splittable. With ``quoted_line_breaks``, records may span lines and each file is read by a single task.
    """
    if schema is None:
        return spark.read.options(**_CSV_OPTIONS, multiLine=quoted_line_breaks).csv(
            path, inferSchema=True
        )
    rows = _read_records(spark, path, schema, lenient, quoted_line_breaks)
    if lenient:
        rows = rows.select(
            *(
                when(col(_CORRUPT_RECORD_COLUMN).isNull(), col(name)).alias(name)
                for name in schema.names
            )
        )
    date_formats = list(
        filter(None, spark.conf.get(DATE_FORMATS_SETTING, "").split("|"))
    )
    conversions = {
        field.name: _conversion_expr(field, date_formats) for field in schema
    }
    return rows.withColumns(
        {name: expr for name, expr in conversions.items() if expr is not None}
    )


def read_malformed_lines(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return the raw text of each malformed ``line`` that a lenient :func:`csv_scan` reads as nulls."""
    return (
        _read_records(spark, path, schema, True, False)
        .select(col(_CORRUPT_RECORD_COLUMN).alias("line"))
        .dropna()
    )


def check_quotes(spark: SparkSession, path: str) -> None:
    """Raise :class:`SchemaError` if a file has an unclosed quote, which could silently consume all subsequent lines."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    counts_df = (
        spark.read.text(path)
        .groupBy(col("_metadata.file_path"))
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if invalid_file := counts_df.filter("quotes % 2 = 1").first():
        raise SchemaError(f"{invalid_file[0]} has a double quote that is never closed")


def _read_records(
    spark: SparkSession, path: str, schema: StructType, lenient: bool, multi_line: bool
) -> DataFrame:
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    headers = (
        spark.read.options(**options)
        .csv(next(files.iter_data_files(spark, path), path))
        .columns
    )
    fields = _map_headers_to_fields(schema, headers, path)
    read_schema = StructType(
        [StructField(header, _stored_type(fields.get(header))) for header in headers]
    )
    aliased_columns = [
        col(f"`{header}`").alias(field.name) for header, field in fields.items()
    ]
    # Disable CSV column pruning, which would hide malformed records from queries that select only some columns.
    reader = spark.read.options(**options, enforceSchema=False, columnPruning=False)
    if not lenient:
        return reader.csv(path, read_schema, mode="FAILFAST").select(*aliased_columns)
    rows = reader.csv(
        path,
        read_schema.add(_CORRUPT_RECORD_COLUMN, TEXT),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    # Spark only detects parse errors in fields it reads, so use a generator (inline) to force it to read them all.
    return rows.select(inline(array(struct(*aliased_columns, _CORRUPT_RECORD_COLUMN))))


def _map_headers_to_fields(
    schema: StructType, headers: list[str], path: str
) -> dict[str, StructField]:
    def normalise_name(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    lookup = {normalise_name(header): header for header in headers}
    matches = {
        name: lookup.get(normalise_name(name)) or lookup.get(COLUMN_ALIASES.get(name))
        for name in schema.names
    }
    if missing := [name for name, header in matches.items() if header is None]:
        raise SchemaError(
            f"{path} lacks the required column(s) {', '.join(missing)}; it has {', '.join(headers)}"
        )
    return {header: schema[name] for name, header in matches.items()}


def _is_time_field(field: StructField) -> bool:
    return field.name in _TIME_COLUMNS and field.dataType == INT


def _stored_type(field: StructField | None) -> DataType:
    return (
        TEXT
        if field is None or field.dataType == DATE or _is_time_field(field)
        else field.dataType
    )


def _conversion_expr(field: StructField, date_formats: Sequence[str]) -> Column | None:
    """Return an expression that converts a raw CSV column to match ``field``, or ``None`` if none is needed."""
    if field.dataType == DATE:
        return parse_date(col(field.name), date_formats)
    if _is_time_field(field):
        text = col(field.name)
        return when(text.contains(":"), parse_time(text)).otherwise(
            raise_if_unparsed(text.try_cast("int"), text, "time")
        )
    if field.dataType == TEXT and not field.nullable:
        return coalesce(field.name, lit(""))
    return None
