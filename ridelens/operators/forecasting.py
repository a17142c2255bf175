"""Distributed seasonal ARIMA forecasting with weather regressors, using one model per route.

Spark aggregates boardings to route days and prepares each ``series``: rows with ``is_training``, and a ``step`` on the
days to predict. It also detects event days and applies differencing. Each route is then fitted within a single task,
whose input is bounded at one row per date. Steps count observed dates; calendar gaps are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
    xxhash64,
)

from ridelens.functions.dates import SUNDAY
from ridelens.operators.arima import Model, Order
from ridelens.operators.differencing import (
    difference,
    detect_event_days,
    pulse_differences,
)
from ridelens.schemas import MEASURES
from ridelens.workspace import materialize

STANDARD_ORDER = Order(
    ar=2,
    diff=1,
    ma=4,
    seasonal_ar=1,
    seasonal_diff=1,
    seasonal_ma=1,
    period=12,
    constant=True,
    events=True,
)

# Orders 0 to 2 and seasonal orders 0 to 1, without a constant. A configuration's id is its index in this tuple.
STANDARD_GRID = tuple(
    Order(*orders) for orders in product(*[range(3)] * 3, *[range(2)] * 3)
)
ORDER_COLUMNS = Order._fields[:6]

HORIZON = 30
CHECK_DAYS = 11
MIN_TRAINING_DAYS = 100

OK = "ok"
TOO_SHORT = "too_short"
FAILED = "failed"

# Number of chunks each route's grid is split into for parallel evaluation.
_GRID_CHUNKS = 9

# Groups are hash-partitioned and vary in cost, so one task per core would leave most cores waiting on a straggler.
_TASKS_PER_CORE = 4

# Fill unknown counts with 0; the placeholder cancels out of their predictions.
_DEMAND_EXPR = "coalesce(demand, 0)"

_FIT_COLUMNS = {
    "route": "string",
    "series_days": "bigint",
    "training_days": "bigint",
    "status": "string",
    "problem": "string",
    "dates": "array<date>",
    "actual": "array<bigint>",
    "predicted": "array<double>",
    "terms": "array<string>",
    "coefficients": "array<double>",
    "std_errors": "array<double>",
    "residuals": "array<double>",
}


def build_holdout_series(
    days: DataFrame, steps: int, in_sample: bool = False
) -> DataFrame:
    """Mark each route's last ``steps`` days as forecast steps, holding them out of training unless ``in_sample``."""
    recency_rank = row_number().over(Window.partitionBy("route").orderBy(desc("date")))
    series = days.withColumn(
        "step", when(recency_rank <= steps, steps + 1 - recency_rank)
    )
    return series.withColumn("is_training", col("step").isNull() | lit(in_sample))


def extend(
    days: DataFrame, future_weather: DataFrame, steps: int = HORIZON
) -> DataFrame:
    """Build series that train on all days and forecast the first ``steps`` future dates, excluding Sundays."""
    service_days = (
        future_weather.where(weekday("date") != SUNDAY).orderBy("date").limit(steps)
    )
    horizon_weather = service_days.agg(
        sort_array(collect_list(struct("date", *MEASURES)))
    ).scalar()
    future_days = (
        days.select("route")
        .distinct()
        .withColumn("coming", horizon_weather)
        .select("route", posexplode("coming").alias("place", "day"))
        .select("route", "day.*", (col("place") + 1).alias("step"))
    )
    return days.unionByName(future_days, allowMissingColumns=True).withColumn(
        "is_training", col("step").isNull()
    )


def fit_sarimax(
    series: DataFrame,
    order: Order | Sequence[Order] = STANDARD_ORDER,
    one_step: bool = False,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Fit each route by exact maximum likelihood and predict its steps, returning one row per route with a ``status``.

    Forecasts start from the end of training, or are one-step-ahead if ``one_step`` is set. If ``order`` is a grid, each
    route uses the entry indexed by its ``config_id`` column. A ``too_short`` or ``failed`` route doesn't prevent the
    others from being fitted.
    """

    def fit_route(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        train_pdf = days[days["is_training"]]
        horizon_pdf = days[days["step"].notna()]
        row = dict.fromkeys(_FIT_COLUMNS)
        row.update(
            route=days["route"].iloc[0],
            series_days=days["sessions"].count(),
            training_days=len(train_pdf),
        )
        row.update(status=TOO_SHORT)
        if len(train_pdf) >= min_days:
            actual = [
                None if pd.isna(sessions) else int(sessions)
                for sessions in horizon_pdf["sessions"]
            ]
            row.update(dates=horizon_pdf["date"].tolist(), actual=actual)
            route_order = (
                order if isinstance(order, Order) else order[days["config_id"].iloc[0]]
            )
            try:
                model, coefficients, predicted, terms = _fit_and_predict(
                    days, route_order, one_step, exact=True
                )
                row.update(
                    _summarise_fit(model, coefficients),
                    terms=terms,
                    status=OK,
                    predicted=predicted,
                )
            except (ValueError, FloatingPointError) as error:
                row.update(status=FAILED, problem=str(error))
        return pd.DataFrame([row])

    # Mask counts outside the training set to prevent leakage, unless one-step-ahead prediction needs them.
    is_observed = col("is_training") | lit(one_step)
    prepared = _impute_measures(series).withColumn(
        "demand", when(is_observed, col("sessions").cast("double"))
    )
    prepared = _with_differences(
        prepared, [order] if isinstance(order, Order) else order, min_days
    )
    return _apply(
        prepared, ["route"], fit_route, ", ".join(map(" ".join, _FIT_COLUMNS.items()))
    )


def sarimax_grid_search(
    series: DataFrame,
    grid: Sequence[Order] = STANDARD_GRID,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Score every order in the grid by one-step-ahead ``rmse``, for routes with at least ``min_days`` training days.

    Candidates are fitted by conditional least squares, which is ten times faster than the exact likelihood. Failed fits
    get a null score. ``is_best`` flags each route's lowest error, with ties broken by the lowest ``config_id``.
    """
    columns = ["route", "config_id", *ORDER_COLUMNS, "rmse"]

    def score_order(days: pd.DataFrame, order: Order) -> float | None:
        try:
            predicted = _fit_and_predict(days, order, one_step=True, exact=False)[2]
        except (ValueError, FloatingPointError):
            return None
        return float(
            np.sqrt(
                np.mean(
                    np.square(days["demand"].to_numpy()[-len(predicted) :] - predicted)
                )
            )
        )

    def score_chunk(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        route = days["route"].iloc[0]
        config_ids = range(days["share"].iloc[0], len(grid), _GRID_CHUNKS)
        rows = [
            (route, i, *grid[i][: len(ORDER_COLUMNS)], score_order(days, grid[i]))
            for i in config_ids
        ]
        return pd.DataFrame(rows, columns=columns)

    route_window = Window.partitionBy("route")
    chunks = (
        _impute_measures(series)
        .withColumn("demand", col("sessions").cast("double"))
        .withColumn("training_days", count_if("is_training").over(route_window))
        .where(col("training_days") >= min_days)
        .transform(_with_differences, grid, min_days)
        .withColumn(
            "share", explode(sequence(lit(0), lit(min(_GRID_CHUNKS, len(grid)) - 1)))
        )
    )
    schema = f"route string, {', '.join(f'{name} int' for name in columns[1:-1])}, rmse double"
    rmse_rank = row_number().over(
        route_window.orderBy(asc_nulls_last("rmse"), "config_id")
    )
    scores = _apply(chunks, ["route", "share"], score_chunk, schema)
    return scores.withColumn("is_best", (rmse_rank == 1) & col("rmse").isNotNull())


def predictions(fits: DataFrame) -> DataFrame:
    """Return ``(route, date, step, actual, predicted)`` for routes with enough history. Failed fits predict null."""
    index = col("place")
    return fits.select(
        "route", "actual", "predicted", posexplode("dates").alias("place", "date")
    ).select(
        "route",
        "date",
        (index + 1).alias("step"),
        col("actual")[index].alias("actual"),
        col("predicted")[index].alias("predicted"),
    )


def skipped_routes(fits: DataFrame) -> DataFrame:
    """Return the routes without a fitted model and the reason for each."""
    return fits.where(col("status") != OK).select(
        "route", "series_days", "training_days", "status", "problem"
    )


def _impute_measures(series: DataFrame) -> DataFrame:
    """Impute missing measures with the route's training median, falling back to 0."""
    median = "percentile(if(is_training, {0}, NULL), 0.5) OVER (PARTITION BY route)"
    return series.withColumns(
        {name: expr(f"coalesce({name}, {median.format(name)}, 0)") for name in MEASURES}
    )


def _with_differences(
    series: DataFrame, orders: Sequence[Order], min_days: int
) -> DataFrame:
    """Add two columns for each distinct :func:`_design_key` among the orders.

    ``<key>_event`` flags event days. ``<key>`` holds the differenced demand, measures and event pulses.
    """
    for design_key, order in {_design_key(order): order for order in orders}.items():
        events = array().cast("array<date>")
        if order.events:
            series = materialize(series)
            training = series.where("is_training").withColumn(
                "days", count("*").over(Window.partitionBy("route"))
            )
            route_events = detect_event_days(
                training.where(col("days") >= min_days), _DEMAND_EXPR, MEASURES, order
            )
            series = series.join(route_events, "route", "left")
            events = coalesce("events", events)
        series = series.withColumn("events", events)
        differences = array(
            *(
                expr(difference(value_expr, order))
                for value_expr in (_DEMAND_EXPR, *MEASURES)
            )
        )
        design_columns = {
            design_key: concat(differences, pulse_differences("events", order)),
            f"{design_key}_event": array_contains("events", col("date")),
        }
        series = series.withColumns(design_columns).drop("events")
    return series


def _design_key(order: Order) -> str:
    """Return a key shared by orders with the same differencing and event days."""
    return f"design_{order.diff}_{order.seasonal_diff}_{order.period}_{order.events:d}_{order.constant:d}"


def _apply(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group in parallel across all cores.

    The groups are small but compute-heavy, and Spark would coalesce them into one task based on size. Repartitioning
    uses a derived key because Spark optimises away a repartition on the existing partitioning key.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    repartitioned = df.withColumn("task_key", xxhash64(*keys)).repartition(
        _TASKS_PER_CORE * num_cores, "task_key"
    )
    return repartitioned.groupBy("task_key", *keys).applyInPandas(func, schema)


def _fit_and_predict(
    days: pd.DataFrame, order: Order, one_step: bool, exact: bool
) -> tuple[Model, np.ndarray, np.ndarray, list[str]]:
    demand = np.nan_to_num(days["demand"].to_numpy())
    steps = days["step"].count()
    design_key = _design_key(order)
    max_lag = len(order.differencing()) - 1
    event_indices = np.flatnonzero(days[f"{design_key}_event"])
    design = np.stack(days[design_key].to_numpy())[max_lag:]
    train_mask = days["is_training"].to_numpy()[max_lag:]
    with np.errstate(over="raise", invalid="raise", divide="raise"):
        model = Model(
            order, design[train_mask, 0], design[train_mask, 1:], differenced=True
        )
        coefficients = model.fit(exact)
        full_series_model = Model(order, design[:, 0], design[:, 1:], differenced=True)
        errors = (
            full_series_model.errors(coefficients, steps, one_step, exact)
            if steps
            else np.zeros(0)
        )
    terms = [f"{name}_lag_{lag}" for name, lag in order.lags()] + list(MEASURES)
    # Events are only known in hindsight, so exclude each event's effect from the prediction for that day.
    adjusted_demand = demand - np.bincount(
        event_indices, coefficients[len(terms) :][: len(event_indices)], len(demand)
    )
    terms += [f"event_{date}" for date in days["date"].iloc[event_indices]] + [
        "constant"
    ] * order.constant
    return (
        model,
        coefficients,
        np.asarray_chkfinite(adjusted_demand[len(demand) - steps :] - errors),
        terms,
    )


def _summarise_fit(model: Model, coefficients: np.ndarray) -> dict:
    """Return the coefficients, their standard errors from the approximate Hessian, and the residuals."""
    whitened = model.whitened(coefficients, True)
    norms = np.maximum(np.linalg.norm(whitened[1:], axis=1), 1e-30)
    jacobian = whitened[1:] / norms[:, None]
    variances = np.linalg.pinv(jacobian @ jacobian.T, hermitian=True).diagonal().clip(
        0
    ) * np.mean(whitened[0] ** 2)
    return {
        "coefficients": coefficients,
        "std_errors": np.sqrt(variances) / norms * jacobian.any(axis=1),
        "residuals": whitened[0],
    }
