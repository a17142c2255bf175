"""Filters that select the rides to include in a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month


def filter_in(
    df: DataFrame,
    column: Column,
    include: Sequence | None = None,
    exclude: Sequence = (),
) -> DataFrame:
    """Keep rows where ``column`` is in ``include`` (unrestricted if ``None``) and not in ``exclude``."""
    if include is not None:
        df = df.filter(column.isin(list(include)))
    return df.filter(~column.isin(list(exclude))) if exclude else df


def filter_by_months(
    rides: DataFrame, include: Sequence[int] | None, exclude: Sequence[int] = ()
) -> DataFrame:
    """Filter rides by calendar month, regardless of year."""
    return filter_in(rides, month("date"), include, exclude)


def filter_by_route(rides: DataFrame, route: str | None) -> DataFrame:
    """Keep rows that match ``route`` exactly, or all rows if it is ``None``."""
    return rides if route is None else rides.filter(col("route") == route)


def filter_by_route_pattern(rides: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose route contains a match for the case-sensitive regular expression."""
    return rides.filter(col("route").rlike(pattern))
