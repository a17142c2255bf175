"""Transit network definitions: dayparts, rider frequency bands, popularity levels and buses in service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from ridelens.functions.clock import hour_of_day
from ridelens.functions.numbers import cut

# Right-closed bins for the hour of day. The first service hour, 6, falls outside all dayparts.
DAYPARTS = ("morning", "midday", "evening")
DAYPART_EDGES = (6, 11, 17, 23)

# Right-closed bins for boardings per rider. Shared passes with more than 1000 boardings fall outside all bands.
BANDS = ("0-20", "20-50", "50+")
BAND_EDGES = (0, 20, 50, 1000)

# Popularity labels in descending order. Route days use all four; routes use the first three.
POPULARITY_LEVELS = (
    "Highly Popular",
    "Moderately Popular",
    "Less Popular",
    "Very Less Popular",
)
ROUTE_TIERS = POPULARITY_LEVELS[:3]

LAST_DOUBLE_HOUR = 18


def daypart(seconds: Column, edges: Sequence[int] = DAYPART_EDGES) -> Column:
    """Return the daypart for a time of day, or null if out of range."""
    return cut(hour_of_day(seconds), edges, DAYPARTS)


def frequency_band(boardings: Column, edges: Sequence[int] = BAND_EDGES) -> Column:
    """Return the frequency band for a rider's boarding count, or null if out of range."""
    return cut(boardings, edges, BANDS)


def popularity_level(usage: Column, thresholds: Sequence[Column]) -> Column:
    """Label ``usage`` by the first of the descending thresholds it meets, or the next level down if it meets none."""
    cases = (
        when(usage >= threshold, level)
        for threshold, level in zip(thresholds, POPULARITY_LEVELS)
    )
    return coalesce(*cases, lit(POPULARITY_LEVELS[len(thresholds)]))


def buses(hour: Column, last_two_bus_hour: int = LAST_DOUBLE_HOUR) -> Column:
    """Return the number of buses per route for an hour: two during the day, one in the evening."""
    return when(hour <= last_two_bus_hour, 2).otherwise(1)
