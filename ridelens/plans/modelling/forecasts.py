"""Forecast daily sessions per route from ridership history and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridelens.operators import evaluation, forecasting
from ridelens.operators.arima import Order
from ridelens.operators.forecasting import (
    CHECK_DAYS,
    HORIZON,
    STANDARD_ORDER,
    build_holdout_series,
    predictions,
    fit_sarimax,
)
from ridelens.operators.selection import filter_by_route_pattern, filter_by_route
from ridelens.operators.series import combine_routes, ride_weighted_route_days
from ridelens.operators.usage import count_sessions
from ridelens.plans.inputs import MAIN_ROUTE, read_rides, read_route_days, read_weather
from ridelens.session import run_concurrently
from ridelens.sources.keyed_table import KeyedTable
from ridelens.sources.sinks import store_all, write_table
from ridelens.sources.tables import Inputs
from ridelens.workspace import materialize, output_folder


def forecast_route_demand(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Hold out each route's last ``steps`` service days and return their predicted and actual sessions.

    Overwrites ``forecasts``, ``coefficients``, ``fit_statistics``, ``accuracy`` and ``skipped_routes``.
    """
    return write_forecasts(
        read_route_days(spark, inputs),
        output_folder(spark, output, "forecasts"),
        steps,
        order,
    )


def write_forecasts(
    route_days: DataFrame,
    folder: str,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Fit models to ``route_days`` and write the tables listed in :func:`forecast_route_demand`."""
    fits = materialize(fit_sarimax(build_holdout_series(route_days, steps), order))
    outputs = {
        "forecasts": predictions(fits),
        "coefficients": evaluation.coefficient_table(fits),
        "fit_statistics": evaluation.fit_statistics(fits),
        "accuracy": evaluation.route_accuracy(fits),
        "skipped_routes": forecasting.skipped_routes(fits),
    }
    return store_all(outputs, folder)["forecasts"]


def selected_route_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pattern: str = MAIN_ROUTE,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Forecast the combined daily sessions of routes matching the regex ``pattern``, such as a whole corridor.

    The ``route`` column holds the pattern. Returns and writes the same tables as ``forecast_route_demand``.
    """
    route_days = combine_routes(
        filter_by_route_pattern(read_route_days(spark, inputs), pattern), pattern
    )
    return write_forecasts(
        route_days, output_folder(spark, output, "pooled-forecast"), steps, order
    )


def forecast_selected_routes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pattern: str = MAIN_ROUTE,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Forecast the ride-weighted mean daily sessions of routes matching the regex ``pattern``, with error metrics.

    Overwrites ``forecasts``, ``coefficients``, ``fit_statistics`` and ``skipped_routes``. A series that is too short
    to fit is reported in ``skipped_routes``.
    """
    rides = filter_by_route_pattern(read_rides(spark, inputs), pattern)
    route_days = materialize(
        ride_weighted_route_days(rides, read_weather(spark, inputs), pattern)
    )
    fits = materialize(fit_sarimax(build_holdout_series(route_days, steps), order))
    forecasts = (
        predictions(fits)
        .drop("actual")
        .join(route_days.select("date", col("sessions").alias("actual")), "date")
    )
    scored = forecasts.join(evaluation.forecast_metrics(forecasts), "route")
    outputs = {
        "forecasts": scored.select(
            "date", "step", "actual", "predicted", "rmse", "rmse_pct", "accuracy"
        ),
        "coefficients": evaluation.coefficient_table(fits),
        "fit_statistics": evaluation.fit_statistics(fits),
        "skipped_routes": forecasting.skipped_routes(fits),
    }
    return store_all(outputs, output_folder(spark, output, "selected-forecast"))[
        "forecasts"
    ]


def forecast_accuracy(
    spark: SparkSession,
    inputs: Inputs,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Compute RMSE, RMSE as a percentage of the mean, and accuracy for each route's holdout forecast."""
    return evaluation.route_accuracy(
        materialize(
            fit_sarimax(
                build_holdout_series(read_route_days(spark, inputs), steps), order
            )
        )
    )


def forecast_next_days(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Forecast each route for the service days after the last archived date, using the weather for those days.

    The forecasts are upserted by route and date into the keyed table ``forecasts``; ``skipped_routes`` is overwritten.
    """
    daily_counts = materialize(
        count_sessions(read_rides(spark, inputs), "route", "date")
    )
    weather = read_weather(spark, inputs).drop("sunrise_hh")
    future_weather = weather.filter(
        col("date") > daily_counts.agg(F.max("date")).scalar()
    )
    fits = materialize(
        fit_sarimax(
            forecasting.extend(
                daily_counts.join(weather, "date"), future_weather, steps
            ),
            order,
        )
    )
    forecasts = predictions(fits).drop("actual")
    folder = output_folder(spark, output, "next-days")
    run_concurrently(
        spark,
        lambda: KeyedTable(
            spark, f"{folder}/forecasts", forecasts.schema, ["route", "date"]
        ).upsert(forecasts),
        lambda: write_table(
            forecasting.skipped_routes(fits), f"{folder}/skipped_routes"
        ),
    )
    return forecasts


def sarimax_model_report(
    spark: SparkSession, inputs: Inputs, order: Order = STANDARD_ORDER
) -> DataFrame:
    """Fit each route's full series and report coefficients, likelihood, information criteria and residual tests.

    A route without a fitted model gets a single row with its ``status``.
    """
    fits = materialize(
        fit_sarimax(build_holdout_series(read_route_days(spark, inputs), 0), order)
    )
    model_summary = evaluation.coefficient_table(fits).join(
        evaluation.fit_statistics(fits), "route"
    )
    return fits.select("route", "status").join(model_summary, "route", "left")


def sarimax_one_step(
    spark: SparkSession,
    inputs: Inputs,
    days: int = CHECK_DAYS,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Return in-sample one-step-ahead predictions for the last ``days`` days of each route's series."""
    series = build_holdout_series(read_route_days(spark, inputs), days, in_sample=True)
    return predictions(fit_sarimax(series, order, one_step=True))


def sarimax_grid_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    days: int = CHECK_DAYS,
) -> DataFrame:
    """Grid search 216 model orders per route and flag the best by one-step-ahead error on the last ``days`` days.

    Overwrites ``best_orders``.
    """
    scores = materialize(
        forecasting.sarimax_grid_search(
            build_holdout_series(read_route_days(spark, inputs), days)
        )
    )
    write_table(
        scores.filter("is_best").drop("is_best"),
        f"{output_folder(spark, output, 'grid-search')}/best_orders",
    )
    return scores


def tuned_route_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    route: str = MAIN_ROUTE,
    steps: int = HORIZON,
) -> DataFrame:
    """Grid search model orders for one route, refit the best, and forecast a holdout excluded from both steps.

    Overwrites ``coefficients`` with those of the best model.
    """
    series = materialize(
        build_holdout_series(
            filter_by_route(read_route_days(spark, inputs), route), steps
        )
    )
    scores = forecasting.sarimax_grid_search(
        build_holdout_series(series.filter("is_training"), CHECK_DAYS)
    )
    best_config = materialize(scores.filter("is_best").select("route", "config_id"))
    fits = materialize(
        fit_sarimax(series.join(best_config, "route"), forecasting.STANDARD_GRID)
    )
    coefficients = best_config.join(evaluation.coefficient_table(fits), "route")
    write_table(
        coefficients, f"{output_folder(spark, output, 'tuned-forecast')}/coefficients"
    )
    forecast = predictions(fits).join(best_config, "route")
    rmse = forecast.agg(evaluation.rmse()).scalar()
    return forecast.select(
        "date", "step", "actual", "config_id", "predicted", rmse.alias("rmse")
    )


def baseline_forecasts(
    spark: SparkSession, inputs: Inputs, steps: int = HORIZON
) -> DataFrame:
    """Forecast each route with three differencing-only baseline models that use no weather regressors."""
    return evaluation.yardstick_forecasts(read_route_days(spark, inputs), steps)


def baseline_forecast_accuracy(
    spark: SparkSession, inputs: Inputs, steps: int = HORIZON
) -> DataFrame:
    """Evaluate the baseline forecasts and flag the best model per route."""
    return evaluation.mark_best_models(baseline_forecasts(spark, inputs, steps))


def compare_forecast_models(
    spark: SparkSession,
    inputs: Inputs,
    steps: int = HORIZON,
    order: Order = STANDARD_ORDER,
) -> DataFrame:
    """Evaluate the fitted model (``sarimax``) against the baselines and flag the best model per route."""
    route_days = materialize(read_route_days(spark, inputs))
    sarimax_forecasts = predictions(
        fit_sarimax(build_holdout_series(route_days, steps), order)
    ).withColumn("model", lit("sarimax"))
    return evaluation.mark_best_models(
        evaluation.yardstick_forecasts(route_days, steps, order.period).unionByName(
            sarimax_forecasts
        )
    )
