"""Tests of seasonal ARIMA against a dense linear algebra reference, and of forecast jobs against holdout data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ridelens.layout import create_local_dataframe
from ridelens.operators import evaluation, forecasting
from ridelens.operators.arima import Model, Order
from ridelens.plans.inputs import read_route_days
from ridelens.plans.modelling import forecasts
from ridelens.schemas import MEASURES
from ridelens.sources.keyed_table import KeyedTable
from tests.support import (
    MONDAY,
    make_boarding,
    collect_sorted_rows,
    run_reference_sql,
    weather_day,
)

DAYS = [MONDAY + timedelta(offset) for offset in range(320)]


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def arma_filter(ar, ma, shocks):
    series = np.convolve(shocks, ma)[: len(shocks)]
    for day in range(len(series)):
        series[day] -= sum(
            ar[lag] * series[day - lag] for lag in range(1, min(day + 1, len(ar)))
        )
    return series


def make_forecast_tables(counts):
    """Build input tables from each route's daily session counts, given as a sequence or a function of daily rain."""
    rain = np.random.default_rng(2).integers(0, 6, len(DAYS)).astype(float)
    counts = {
        route: daily(rain) if callable(daily) else daily
        for route, daily in counts.items()
    }
    route_days = [
        (route, day, sessions)
        for route in counts
        for day, sessions in zip(DAYS, counts[route])
    ]
    rides = [
        make_boarding(route=route, day=day)
        for route, day, sessions in route_days
        for _ in range(sessions)
    ]
    return dict(
        boardings=rides,
        daily_weather=[
            weather_day(day, rain=mm, snow=None) for day, mm in zip(DAYS, rain)
        ],
    )


def make_random_counts(num_days, seed=0):
    return np.random.default_rng(seed).integers(10, 20, num_days)


@pytest.fixture(scope="module")
def series(larger_sample):
    columns, rows = run_reference_sql("route_daily_series", larger_sample)
    return dict(
        list(pd.DataFrame(rows, columns=columns).sort_values("date").groupby("route"))
    )


def test_likelihood_and_predictions_match_full_covariance_reference():
    rng = np.random.default_rng(0)
    values = rng.normal(size=120)
    regressors = rng.normal(size=(120, 1))
    model = Model(Order(2, 0, 1, 1, 0, 1), values, regressors)
    coefficients = np.array([0.5, -0.2, 0.3, 0.6, -0.7, 0.4])
    ar = np.convolve([1, -0.5, 0.2], [1, *[0] * 11, -0.3])
    ma = np.convolve([1, 0.6], [1, *[0] * 11, -0.7])
    response = arma_filter(ar, ma, np.eye(1, 1500)[0])
    covariance = np.correlate(response, response, "full")[
        1499 + np.subtract.outer(range(120), range(120))
    ]
    errors = values - 0.4 * regressors[:, 0]

    def compute_forecast_errors(n_obs):
        return errors[n_obs:] - covariance[n_obs:, :n_obs] @ np.linalg.solve(
            covariance[:n_obs, :n_obs], errors[:n_obs]
        )

    loss = (
        errors
        @ np.linalg.solve(covariance, errors)
        * np.exp(np.linalg.slogdet(covariance)[1] / 120)
    )
    assert np.sum(model.whitened(coefficients, False) ** 2) == pytest.approx(loss)
    assert model.errors(coefficients, 20, one_step=False, exact=True) == pytest.approx(
        compute_forecast_errors(100)
    )
    one_step_errors = [compute_forecast_errors(n_obs)[0] for n_obs in range(115, 120)]
    assert model.errors(coefficients, 5, one_step=True, exact=True) == pytest.approx(
        one_step_errors
    )


@pytest.mark.parametrize("exact", [False, True])
def test_known_coefficients_are_recovered(exact):
    rng = np.random.default_rng(4)
    regressors = rng.normal(size=(3000, 1))
    ma = np.convolve([1, 0.3], [1, *[0] * 11, -0.5])
    values = (
        50
        + 2 * regressors[:, 0]
        + np.cumsum(0.1 + arma_filter([1, -0.6], ma, rng.normal(size=3000)))
    )
    coefficients = Model(
        Order(1, 1, 1, 0, 0, 1, constant=True), values, regressors
    ).fit(exact)
    assert coefficients == pytest.approx([0.6, 0.3, -0.5, 2, 0.1], abs=0.06)


def test_differencing_only_models_match_naive_baselines():
    values = make_random_counts(90).astype(float)
    empty_regressors = np.zeros((90, 0))

    def forecast(order):
        return values[60:] - Model(order, values, empty_regressors).errors(
            np.zeros(0), 30, one_step=False, exact=True
        )

    assert forecast(Order(diff=1)) == pytest.approx([values[59]] * 30, abs=1e-5)
    assert forecast(Order(seasonal_diff=1)) == pytest.approx(
        np.resize(values[48:60], 30), abs=1e-5
    )


def test_forecast_metrics(spark):
    predictions = create_local_dataframe(
        spark,
        [("A", 10, 13), ("A", 20, 16)],
        "route string, actual bigint, predicted bigint",
    )
    assert collect_sorted_rows(evaluation.forecast_metrics(predictions)) == [
        ("A", 15, pytest.approx(12.5**0.5), 23.57, 76.43)
    ]


def test_holdout_forecasts_beat_seasonal_naive_baseline(
    spark, larger_sample, series, output
):
    result = (
        forecasts.forecast_route_demand(spark, larger_sample, output)
        .toPandas()
        .sort_values(["route", "step"])
    )
    eligible_series = [days for _, days in sorted(series.items()) if len(days) >= 130]
    holdout = pd.concat(days[-30:] for days in eligible_series)
    assert (
        result[["route", "date", "actual"]].values.tolist()
        == holdout[["route", "date", "sessions"]].values.tolist()
    )
    seasonal_naive = np.concatenate(
        [np.resize(days["sessions"][-42:-30], 30) for days in eligible_series]
    )
    assert result["predicted"].notna().all()
    assert rmse(result["actual"] - result["predicted"]) < 0.85 * rmse(
        result["actual"] - seasonal_naive
    )

    accuracy = forecasts.forecast_accuracy(spark, larger_sample)
    assert collect_sorted_rows(accuracy) == collect_sorted_rows(
        spark.read.parquet(f"{output}/accuracy")
    )
    for row in accuracy.collect():
        route_predictions = result[result["route"] == row.route]
        errors = route_predictions["actual"] - route_predictions["predicted"]
        expected = (
            ("ok", pytest.approx(rmse(errors)))
            if len(route_predictions)
            else ("too_short", None)
        )
        assert (row.series_days, row.status, row.rmse) == (
            len(series[row.route]),
            *expected,
        )
    output_names = ("coefficients", "fit_statistics", "skipped_routes")
    counts = [spark.read.parquet(f"{output}/{name}").count() for name in output_names]
    assert counts == [
        21 * len(eligible_series),
        len(eligible_series),
        len(series) - len(eligible_series),
    ]


def test_one_step_predictions_beat_naive_baseline(spark, larger_sample, series):
    result = forecasts.sarimax_one_step(spark, larger_sample).toPandas()
    naive_errors = np.concatenate(
        [
            np.diff(days["sessions"])[-11:]
            for days in series.values()
            if len(days) >= 100
        ]
    )
    assert result["predicted"].count() == len(naive_errors)
    assert (
        0.4 * rmse(naive_errors)
        < rmse(result["actual"] - result["predicted"])
        < 0.85 * rmse(naive_errors)
    )


def test_holdout_counts_do_not_leak_into_forecast(spark, tables):
    base_counts = make_random_counts(160)
    routes = dict(Usual=base_counts, Surge=base_counts + 500 * (np.arange(160) >= 130))
    inputs = tables(
        **make_forecast_tables(routes | dict(Steady=[3] * 130, Short=base_counts[:129]))
    )
    result = (
        forecasts.forecast_route_demand(spark, inputs)
        .toPandas()
        .pivot(index="step", columns="route")["predicted"]
    )
    assert set(result) == {*routes, "Steady"}
    assert list(result["Surge"]) == list(result["Usual"])
    assert list(result["Steady"]) == pytest.approx([3] * 30, abs=1e-4)


def test_forecast_captures_twelve_day_seasonality(spark, tables):
    daily = np.random.default_rng(1).integers(19, 22, 240) + 60 * (
        np.arange(240) % 12 == 0
    )
    result = forecasts.forecast_route_demand(
        spark, tables(**make_forecast_tables(dict(Market=daily)))
    ).toPandas()
    assert rmse(result["actual"] - result["predicted"]) < 1.5 * rmse(
        daily[-30:] - np.resize(daily[-42:-30], 30)
    )


def test_sparse_snow_coefficient_is_recovered(spark, tables):
    rng = np.random.default_rng(3)
    snow = 10.0 * (rng.random(len(DAYS)) < 0.06)
    rows_by_table = make_forecast_tables(
        dict(A=rng.integers(19, 22, len(DAYS)) + 6 * snow.astype(int))
    )
    rows_by_table["daily_weather"] = [
        weather_day(day, snow=cm) for day, cm in zip(DAYS, snow)
    ]
    term = (
        forecasts.sarimax_model_report(spark, tables(**rows_by_table))
        .where("term = 'snow'")
        .first()
    )
    assert term.coefficient == pytest.approx(6, abs=0.1) and term.p_value < 1e-6


def test_forecast_is_robust_to_extreme_outlier_day(spark, tables):
    base_counts = np.random.default_rng(4).poisson(20, 240)
    routes = {
        f"Day {day}": base_counts + base_counts.sum() // 2 * (np.arange(240) == day)
        for day in (0, 5, 100, 180, 209)
    }
    result = forecasts.forecast_route_demand(
        spark, tables(**make_forecast_tables(routes))
    ).toPandas()
    route_rmse = (
        (result["actual"] - result["predicted"]).groupby(result["route"]).apply(rmse)
    )
    assert len(route_rmse) == len(routes) and all(
        route_rmse < rmse(base_counts[-30:] - np.resize(base_counts[-42:-30], 30))
    )


def test_only_isolated_outliers_are_reported_as_events(spark, tables):
    base_counts = np.random.default_rng(4).poisson(20, 240)
    day = np.arange(240)
    routes = dict(
        Fair=base_counts + 900 * (day == 50) + 300 * (day == 235),
        Market=base_counts + 100 * (day % 12 == 0),
        Matches=base_counts + 100 * (day % 17 == 0),
        Plain=base_counts,
    )
    inputs = tables(**make_forecast_tables(routes))
    events = forecasts.sarimax_model_report(spark, inputs).where("term LIKE 'event%'")
    assert collect_sorted_rows(events, "route", "term") == [
        ("Fair", f"event_{DAYS[50]}"),
        ("Fair", f"event_{DAYS[235]}"),
    ]
    assert sorted(row.coefficient for row in events.collect()) == pytest.approx(
        [300, 900], abs=15
    )
    predictions = (
        forecasts.sarimax_one_step(spark, inputs).where("route = 'Fair'").toPandas()
    )
    assert (
        predictions["actual"].max() > 300
        and predictions["predicted"].between(10, 30).all()
    )
    report_without_events = forecasts.sarimax_model_report(
        spark, inputs, forecasting.STANDARD_ORDER._replace(events=False)
    )
    assert report_without_events.where("term LIKE 'event%'").isEmpty()


def test_fit_receives_differenced_series_and_event_flags(spark, tables, monkeypatch):
    base_counts = make_random_counts(150)
    day = np.arange(150)
    routes = dict(
        Fair=base_counts + 900 * (day == 3) + 300 * (day == 149), Plain=base_counts
    )
    captured = []
    monkeypatch.setattr(
        forecasting,
        "_apply",
        lambda df, *_: captured.append(df.toPandas().sort_values("date")),
    )
    forecasting.fit_sarimax(
        forecasting.build_holdout_series(
            read_route_days(spark, tables(**make_forecast_tables(routes))), 0
        )
    )
    design_key = forecasting._design_key(forecasting.STANDARD_ORDER)
    for route, events in dict(Fair=[3, 149], Plain=[]).items():
        days = captured[0][captured[0]["route"] == route]
        assert list(np.flatnonzero(days[f"{design_key}_event"])) == events
        differences = np.diff(
            np.column_stack([days[["sessions", *MEASURES]], np.eye(150)[:, events]]),
            axis=0,
        )
        assert np.stack(days[design_key].to_numpy())[13:] == pytest.approx(
            differences[12:] - differences[:-12]
        )


def test_routes_matching_pattern_are_summed_before_forecasting(spark, tables):
    north = make_random_counts(150)
    south = make_random_counts(150, seed=1)
    inputs = tables(
        **make_forecast_tables({"41N": north, "41S": south, "Both": north + south})
    )
    pooled = forecasts.selected_route_forecast(spark, inputs, pattern="^41")
    summed = forecasts.forecast_route_demand(spark, inputs).where("route = 'Both'")
    assert collect_sorted_rows(pooled.drop("route")) == collect_sorted_rows(
        summed.drop("route")
    )
    assert collect_sorted_rows(pooled, "route") == [("^41",)] * 30


def test_failed_route_is_reported_without_affecting_other_routes(spark, tables, output):
    inputs = tables(
        **make_forecast_tables(
            dict(Long=make_random_counts(300), Failing=make_random_counts(140))
        )
    )
    result = forecasts.forecast_route_demand(
        spark, inputs, output, order=Order(seasonal_diff=1, period=105)
    )
    assert collect_sorted_rows(result.groupBy("route").agg({"predicted": "count"})) == [
        ("Failing", 0),
        ("Long", 30),
    ]
    assert result.count() == 60
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/skipped_routes"), "route", "status"
    ) == [("Failing", "failed")]
    grid = [Order(seasonal_diff=1, period=125), Order(diff=2)]
    scores = forecasting.sarimax_grid_search(
        forecasting.build_holdout_series(read_route_days(spark, inputs), 11), grid
    )
    failing_scores = collect_sorted_rows(
        scores.where("route = 'Failing'").selectExpr(
            "config_id", "rmse IS NULL", "is_best"
        )
    )
    assert failing_scores == [(0, True, False), (1, False, True)]


def test_model_report_recovers_known_effect_and_passes_residual_diagnostics(
    spark, tables
):
    errors = arma_filter(
        [1, -0.6], [1], 3 * np.random.default_rng(8).normal(size=len(DAYS))
    )
    inputs = tables(
        **make_forecast_tables(
            dict(
                A=lambda rain: np.rint(50 - 2 * rain + errors).astype(int),
                Short=[1] * 5,
            )
        )
    )
    report = forecasts.sarimax_model_report(
        spark, inputs, Order(ar=1, constant=True)
    ).toPandas()
    assert report[report["route"] == "Short"]["status"].tolist() == ["too_short"]
    terms = report.dropna(subset="term").set_index("term")
    n = len(DAYS)
    rain = terms.loc["rain"]
    ar_term = terms.loc["ar_lag_1"]
    assert (
        rain.ci_low < -2 < rain.ci_high
        and rain.p_value < 1e-6
        and ar_term.ci_low < 0.6 < ar_term.ci_high
    )
    assert ar_term.std_error == pytest.approx(
        math.sqrt((1 - ar_term.coefficient**2) / n), rel=0.05
    )
    assert math.isnan(terms.loc["snow"].std_error)
    assert rain.residual_variance == pytest.approx(9, rel=0.2)
    assert rain.log_likelihood == pytest.approx(
        -n / 2 * (math.log(2 * math.pi * rain.residual_variance) + 1)
    )
    assert (
        rain.aic == pytest.approx(2 * 15 - 2 * rain.log_likelihood)
        and rain.aic < rain.hqic < rain.bic
    )
    assert min(rain.ljung_box_p, rain.jarque_bera_p, rain.variance_ratio_p) > 0.01
    report_without_ar = (
        forecasts.sarimax_model_report(spark, inputs, Order(constant=True))
        .where("route = 'A'")
        .first()
    )
    assert report_without_ar.ljung_box_p < 1e-6


def test_grid_search_covers_all_orders_and_matches_ols_without_arma_terms(
    spark, sample, output
):
    scores = (
        forecasts.sarimax_grid_search(spark, sample, output)
        .toPandas()
        .sort_values("config_id")
    )
    columns, rows = run_reference_sql("route_daily_series", sample)
    routes = pd.DataFrame(rows, columns=columns).sort_values("date").groupby("route")
    assert set(scores["route"]) == {route for route, days in routes if len(days) >= 111}
    assert scores["rmse"].notna().mean() > 0.99
    for route, grid in scores.groupby("route"):
        orders = grid[list(forecasting.ORDER_COLUMNS)].values.tolist()
        assert list(grid["config_id"]) == list(range(216)) and orders == sorted(orders)
        assert list(grid.index[grid["is_best"]]) == [grid["rmse"].idxmin()]
        days = routes.get_group(route)[["sessions", *MEASURES]].astype(float)
        for row in grid.query("ar + ma + seasonal_ar + seasonal_ma == 0").to_dict(
            "records"
        ):
            data = np.diff(
                days.fillna(days[:-11].median()).to_numpy(), row["diff"], axis=0
            )
            data = data[12:] - data[:-12] if row["seasonal_diff"] else data
            slopes = np.linalg.lstsq(data[:-11, 1:], data[:-11, 0], rcond=None)[0]
            assert row["rmse"] == pytest.approx(
                rmse(data[-11:, 0] - data[-11:, 1:] @ slopes), rel=1e-5
            )
    best = collect_sorted_rows(
        spark.read.parquet(f"{output}/best_orders"), "route", "config_id"
    )
    assert best == sorted(
        scores[scores["is_best"]][["route", "config_id"]].itertuples(index=False)
    )


def test_holdout_counts_do_not_leak_into_tuning(spark, tables, output):
    base_counts = make_random_counts(141)
    inputs = tables(
        **make_forecast_tables(
            dict(
                Usual=base_counts,
                Surge=base_counts + 90 * (np.arange(141) >= 111),
                Short=base_counts[:140],
            )
        )
    )
    result = (
        forecasts.tuned_route_forecast(spark, inputs, output, route="Usual")
        .toPandas()
        .sort_values("step")
    )
    assert list(result["date"]) == DAYS[111:141] and list(result["actual"]) == list(
        base_counts[111:]
    )
    assert list(result["rmse"]) == pytest.approx(
        [rmse(result["actual"] - result["predicted"])] * 30
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{output}/coefficients"), "config_id")
    ) == {(result["config_id"][0],)}
    surge = collect_sorted_rows(
        forecasts.tuned_route_forecast(spark, inputs, route="Surge"),
        "step",
        "config_id",
        "predicted",
    )
    assert surge == list(
        result[["step", "config_id", "predicted"]].itertuples(index=False)
    )
    assert forecasts.tuned_route_forecast(spark, inputs, route="Short").isEmpty()


def test_future_forecasts_skip_sundays_use_future_weather_and_are_upserted(
    spark, tables, output
):
    def run_forecast(history_days, level):
        rows_by_table = make_forecast_tables(
            dict(
                A=lambda rain: (level - 2 * rain[:history_days]).astype(int),
                Short=[1] * 99,
            )
        )
        result = forecasts.forecast_next_days(spark, tables(**rows_by_table), output)
        future_weather = [
            row
            for row in rows_by_table["daily_weather"][history_days:]
            if row[0].weekday() != 6
        ][:30]
        expected = {
            row[0]: level - 2 * row[1 + MEASURES.index("rain")]
            for row in future_weather
        }
        assert collect_sorted_rows(result, "step", "date") == list(
            enumerate(expected, start=1)
        )
        return KeyedTable.open(spark, f"{output}/forecasts"), expected

    _, first_expected = run_forecast(280, 20)
    table, second_expected = run_forecast(300, 40)
    assert (len(first_expected), len(second_expected)) == (30, 17)
    assert dict(
        collect_sorted_rows(table.read(), "date", "predicted")
    ) == pytest.approx(first_expected | second_expected, abs=1e-3)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/skipped_routes"), "route", "status"
    ) == [("Short", "too_short")]
    assert run_forecast(320, 20)[1] == {}


def test_comparison_selects_sarimax_for_weather_driven_series_and_baseline_for_short_series(
    spark, tables
):
    inputs = tables(
        **make_forecast_tables(
            dict(
                Wet=lambda rain: (30 - 4 * rain).astype(int),
                Cycle=list(range(1, 13)) * 5,
            )
        )
    )
    scores = forecasts.compare_forecast_models(spark, inputs)
    assert collect_sorted_rows(scores.groupBy("route").count()) == [
        ("Cycle", 3),
        ("Wet", 4),
    ]
    best = collect_sorted_rows(scores.where("is_best"), "route", "model", "accuracy")
    assert best == [("Cycle", "double_difference", 100), ("Wet", "sarimax", 100)]
