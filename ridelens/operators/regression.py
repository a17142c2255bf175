"""Per-route ordinary least squares regression of daily sessions on weather."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from ridelens.schemas import MEASURES

MIN_DAYS = 100

# Features scaled to unit norm are treated as collinear if they are linearly dependent within this tolerance.
_RANK_TOLERANCE = 1e-10


def weather_regression(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the intercept, coefficients and R squared for routes with at least ``min_days`` days of complete weather.

    All are null if a route's design matrix is rank-deficient, for example when a measure is constant.
    """
    return (
        days.dropna(subset=list(MEASURES))
        .withColumn("days", count("*").over(Window.partitionBy("route")))
        .where(col("days") >= min_days)
        .groupBy("route")
        .applyInPandas(
            _fit_route,
            "route string, term string, coefficient double, days bigint, r_squared double",
        )
    )


def _fit_route(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    sessions = days["sessions"].to_numpy(float)
    design_matrix = np.column_stack(
        [np.ones(len(days)), days[list(MEASURES)].to_numpy(float)]
    )
    column_norms = np.maximum(
        np.linalg.norm(design_matrix, axis=0), np.finfo(float).tiny
    )
    solution, _, rank, _ = np.linalg.lstsq(
        design_matrix / column_norms, sessions, rcond=_RANK_TOLERANCE
    )
    coefficients = r_squared = None
    if rank == design_matrix.shape[1]:
        coefficients = solution / column_norms
        if sessions.min() < sessions.max():
            r_squared = (
                1
                - np.mean(np.square(sessions - design_matrix @ coefficients))
                / sessions.var()
            )
    return pd.DataFrame(
        {
            "route": days["route"].iloc[0],
            "term": ["intercept", *MEASURES],
            "coefficient": coefficients,
            "days": len(days),
            "r_squared": r_squared,
        }
    )
