"""Line-level validation of delivered CSV tap files.

Spark's CSV reader silently repairs malformed quoting and can't report file-level results, so files are parsed with
string functions instead. A newline always terminates a record, even inside quotes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    substr,
    when,
)

from ridelens.functions.clock import try_parse_time
from ridelens.functions.dates import try_parse_date
from ridelens.joins import join_lookup
from ridelens.layout import with_columns_once, spread
from ridelens.schemas import RAW_TAP_COLUMNS

HEADER = "ObjectId,Session_ID,User_ID,Route,Start_Date,Start_Time"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def validate_lines(tap_files: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line`` after the header, with the six typed tap columns and an ``outcome``.

    The outcome is ``bad_header``, ``bad_shape`` (not six well-formed fields), ``bad_value`` (an unparseable id, date or
    time) or ``accepted``. A file with no data lines produces one row with a null line.
    """
    line = col("line")
    lines = with_columns_once(
        spread(_split_lines(tap_files), "file_id", "line_index"),
        fields=_split_fields(line),
    )
    raw_columns = {
        f"{name}_text": _unquote(get("fields", index))
        for index, name in enumerate(RAW_TAP_COLUMNS)
    }
    parsers = {
        "object_id": _parse_id,
        "session_id": _parse_id,
        "user_id": _parse_id,
        "start_date": try_parse_date,
        "start_time": try_parse_time,
    }
    parsed_columns = {
        name: parse(col(f"{name}_text")) for name, parse in parsers.items()
    }
    has_parse_error = reduce(
        or_, (col(f"{name}_text").isNotNull() & col(name).isNull() for name in parsers)
    )
    outcome = (
        when(~col("header_ok"), "bad_header")
        .when(line.isNull(), None)
        .when(~array_size("fields").eqNullSafe(len(RAW_TAP_COLUMNS)), "bad_shape")
        .when(has_parse_error, "bad_value")
        .otherwise("accepted")
    )
    return (
        with_columns_once(with_columns_once(lines, **raw_columns), **parsed_columns)
        .withColumns({"route": col("route_text"), "outcome": outcome})
        .drop("fields", *raw_columns)
    )


def audit_files(tap_files: DataFrame) -> DataFrame:
    """Summarise each file: header validity, line counts by outcome, date range, and the file it duplicates, if any."""
    outcome = col("outcome")
    accepted_date = when(outcome == "accepted", col("start_date"))
    file_stats = (
        validate_lines(tap_files)
        .groupBy("file_id", "header_ok")
        .agg(
            count("line").alias("data_lines"),
            *(
                count_if(outcome == name).alias(name)
                for name in ("bad_shape", "bad_value", "accepted")
            ),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
        )
    )
    return file_stats.join(find_duplicate_files(tap_files), "file_id", "left")


def find_duplicate_files(tap_files: DataFrame) -> DataFrame:
    """Return ``(file_id, copy_of)`` for files whose text matches a lower-id file. Shuffles only SHA-256 digests."""
    digests = tap_files.select("file_id", sha2("csv_text", 256).alias("digest"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("copy_of"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(digests, originals, ["digest"])
        .filter("file_id != copy_of")
        .select("file_id", "copy_of")
    )


def _split_lines(tap_files: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, with ``header_ok``. A file with no data lines produces one null line."""
    text = col("csv_text")
    text_without_bom = when(
        text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))
    ).otherwise(text)
    lines = F.filter(split(text_without_bom, r"\r?\n"), lambda line: line != "")
    return (
        with_columns_once(tap_files, lines=lines)
        .select(
            "file_id",
            "file_name",
            "lines",
            get("lines", 0).eqNullSafe(HEADER).alias("header_ok"),
        )
        .select(
            "file_id",
            "file_name",
            "header_ok",
            posexplode_outer(F.slice("lines", 2, size("lines"))).alias(
                "line_index", "line"
            ),
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes; null if malformed. Most lines have no quotes and skip the regex."""
    matched = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), matched
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_id(text: Column) -> Column:
    return when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))
