"""Validation for strict, fail-fast parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when


def raise_if_unparsed(parsed: Column, text: Column, description: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` value could not be parsed."""
    error_message = concat(lit(f"Unreadable {description}: '"), text, lit("'"))
    return coalesce(parsed, when(text.isNotNull(), raise_error(error_message)))
