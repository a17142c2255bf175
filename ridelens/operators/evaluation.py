"""Forecast evaluation: error metrics, baseline forecasts and model diagnostics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    desc,
    exp,
    floor,
    inline,
    lag,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from ridelens.functions.numbers import percent, round_even, two_sided_p
from ridelens.operators.forecasting import HORIZON, STANDARD_ORDER, predictions

_Z_95 = 1.959964


def rmse() -> Column:
    """Return an aggregate expression for the root mean squared error between ``actual`` and ``predicted``."""
    return sqrt(avg(F.pow(col("actual") - col("predicted"), 2))).alias("rmse")


def forecast_metrics(
    forecasts: DataFrame, keys: Sequence[str] = ("route",)
) -> DataFrame:
    """Compute RMSE per key, ``rmse_pct`` of the mean actual, and ``accuracy`` (100 - ``rmse_pct``; can be negative)."""
    error_pct = percent(col("rmse"), col("mean_actual"))
    return (
        forecasts.groupBy(*keys)
        .agg(avg("actual").alias("mean_actual"), rmse())
        .withColumns(
            {"rmse_pct": round_even(error_pct), "accuracy": round_even(100 - error_pct)}
        )
    )


def route_accuracy(fits: DataFrame) -> DataFrame:
    """Return :func:`forecast_metrics` for every route, including those without a fitted model."""
    return fits.select("route", "series_days", "status").join(
        forecast_metrics(predictions(fits)), "route", "left"
    )


def yardstick_forecasts(
    days: DataFrame, steps: int = HORIZON, period: int = STANDARD_ORDER.period
) -> DataFrame:
    """Forecast each route's last ``steps`` days with three closed-form baselines that use only differencing.

    ``last_value`` repeats the last training value, ``seasonal`` repeats the last period, and ``double_difference`` adds
    to each cycle the change between the last training day and the day one period earlier.
    """
    required_days = steps + period + 1
    recency_rank = row_number().over(Window.partitionBy("route").orderBy(desc("date")))
    index = col("place")
    sessions = col("tail.sessions")
    seasonal = sessions[index % period + 1]
    baselines = {
        "last_value": sessions[period],
        "seasonal": seasonal,
        "double_difference": seasonal
        + (floor(index / period) + 1) * (sessions[period] - sessions[0]),
    }
    return (
        days.withColumn("from_end", recency_rank)
        .filter(col("from_end") <= required_days)
        .groupBy("route")
        .agg(sort_array(collect_list(struct("date", "sessions"))).alias("tail"))
        .filter(size("tail") == required_days)
        .select(
            "route",
            "tail",
            posexplode(F.slice("tail", period + 2, steps)).alias("place", "day"),
        )
        .select(
            "route",
            "day.date",
            (index + 1).alias("step"),
            col("day.sessions").alias("actual"),
            *(forecast.alias(name) for name, forecast in baselines.items()),
        )
        .unpivot(
            ["route", "date", "step", "actual"], list(baselines), "model", "predicted"
        )
        .select("route", "model", "date", "step", "actual", "predicted")
    )


def mark_best_models(forecasts: DataFrame) -> DataFrame:
    """Compute :func:`forecast_metrics` per route and ``model``, flagging each route's lowest RMSE as ``is_best``."""
    rmse_rank = row_number().over(
        Window.partitionBy("route").orderBy(asc_nulls_last("rmse"), "model")
    )
    return forecast_metrics(forecasts, ["route", "model"]).withColumn(
        "is_best", rmse_rank == 1
    )


def coefficient_table(fits: DataFrame) -> DataFrame:
    """Return the coefficient, standard error, z-test and 95% confidence interval per route and term.

    The standard error and derived statistics are null for an unidentifiable term, such as a constant measure.
    """
    coefficient = col("coefficient")
    std_error = col("std_error")
    return (
        fits.select("route", inline(arrays_zip("terms", "coefficients", "std_errors")))
        .toDF("route", "term", "coefficient", "std_error")
        .withColumn("std_error", when(std_error > 0, std_error))
        .withColumn("z", coefficient / std_error)
        .withColumns(
            {
                "p_value": two_sided_p(col("z")),
                "ci_low": coefficient - _Z_95 * std_error,
                "ci_high": coefficient + _Z_95 * std_error,
            }
        )
    )


def fit_statistics(fits: DataFrame) -> DataFrame:
    """Return the log-likelihood, AIC, BIC, HQIC and three residual diagnostics for each fitted route.

    Ljung-Box tests for lag-1 autocorrelation, Jarque-Bera for skewness and excess kurtosis, and ``variance_ratio``
    for heteroskedasticity, by comparing the last third of the residuals with the first.
    """
    route_window = Window.partitionBy("route")
    n, residual, centred, index = (
        col(name) for name in ("observations", "residual", "centred", "place")
    )
    segment_size = F.round(n / 3)

    def central_moment(power: int) -> Column:
        return avg(F.pow(centred, power))

    def scale_by_variance(value: Column, power: float) -> Column:
        return try_divide(value, F.pow(central_moment(2), power))

    residual_stats = (
        fits.select(
            "route",
            "training_days",
            (size("coefficients") + 1).alias("parameters"),
            size("residuals").alias("observations"),
            posexplode("residuals").alias("place", "residual"),
        )
        .withColumn("centred", residual - avg(residual).over(route_window))
        .withColumn("day_before", lag(centred).over(route_window.orderBy(index)))
        .groupBy("route", "training_days", "observations", "parameters")
        .agg(
            avg(residual**2).alias("residual_variance"),
            scale_by_variance(F.sum(centred * col("day_before")) / n, 1).alias(
                "lag_1_correlation"
            ),
            scale_by_variance(central_moment(3), 1.5).alias("skewness"),
            scale_by_variance(central_moment(4), 2).alias("kurtosis"),
            try_divide(
                F.sum(when(index >= n - segment_size, residual**2)),
                F.sum(when(index < segment_size, residual**2)),
            ).alias("variance_ratio"),
        )
    )
    deviance = n * (log(2 * math.pi * col("residual_variance")) + 1)
    num_params = col("parameters")
    ljung_box = n * (n + 2.0) / (n - 1) * col("lag_1_correlation") ** 2
    jarque_bera = n / 6 * (col("skewness") ** 2 + (col("kurtosis") - 3) ** 2 / 4)
    return residual_stats.withColumns(
        {
            "log_likelihood": -deviance / 2,
            "aic": deviance + 2 * num_params,
            "bic": deviance + log(n) * num_params,
            "hqic": deviance + 2 * log(log(n)) * num_params,
            "ljung_box": ljung_box,
            "ljung_box_p": two_sided_p(sqrt(ljung_box)),
            "jarque_bera": jarque_bera,
            "jarque_bera_p": exp(-jarque_bera / 2),
            "variance_ratio_p": two_sided_p(
                log("variance_ratio") * sqrt(segment_size - 1) / 2
            ),
        }
    )
