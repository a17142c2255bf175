"""Numeric helpers for missing values, rounding, percentages and binning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, expr, rint, try_divide, when

# Polynomial approximation of erfc (Abramowitz and Stegun, 7.1.26), since Spark has no built-in equivalent.
_ERFC_SCALE = 0.3275911
_ERFC_WEIGHTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregations skip them."""
    return expr(
        f"CASE WHEN abs(`{column}`) < double('Infinity') THEN `{column}` END AS `{column}`"
    )


def round_even(value: Column, decimals: int = 2) -> Column:
    """Round the scaled floating-point value half to even: 0.125 becomes 0.12 and 1.015 becomes 1.01.

    Spark's ``bround`` uses the decimal representation instead, so it rounds 1.015 to 1.02.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def percent(part: Column, total: Column, decimals: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded half to even, or null if ``total`` is 0.

    Scaling is applied before a single division, so exact rounding ties in a ratio of counts are preserved.
    """
    if decimals is None:
        return try_divide(part * 100.0, total)
    scale = float(10**decimals)
    return rint(try_divide(part * (100.0 * scale), total)) / scale


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin containing the value, or null if out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError(
            f"{len(labels)} bins need {len(labels) + 1} edges, not {len(edges)}"
        )
    bins = zip(edges, edges[1:], labels)
    return coalesce(
        *(when((value > low) & (value <= high), label) for low, high, label in bins)
    )


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value for a z-score, accurate to within 2e-7."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + _ERFC_SCALE * x)
    return sum(
        weight * t**power for power, weight in enumerate(_ERFC_WEIGHTS, start=1)
    ) * exp(-x * x)
