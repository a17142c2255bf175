"""Differencing and outlier detection for each route's daily series, implemented with window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    collect_list,
    count,
    size,
    sort_array,
    zip_with,
)

from ridelens.operators.arima import Order
from ridelens.workspace import materialize_measuring

# Minimum effect size, in standard errors, for a day to be flagged as an event.
_OUTLIER_THRESHOLD = 10

# A regressor is collinear if the preceding ones leave less than this fraction of its sum of squares unexplained.
_EPSILON = 1e-16

_DATE_WINDOW = "OVER (PARTITION BY route ORDER BY date)"
# Sum in date order so that floating-point rounding doesn't depend on partitioning.
_ROUTE_WINDOW = "OVER (PARTITION BY route ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def difference(value_expr: str, order: Order) -> str:
    """Build SQL that differences ``value_expr`` per ``order``. It is null on a route's first days, which lack lags."""
    return " + ".join(
        f"{weight}D * lag({value_expr}, {lag}) {_DATE_WINDOW}"
        for lag, weight in _differencing_weights(order)
    )


def pulse_differences(events_col: str, order: Order) -> Column:
    """Return the differenced pulse indicator (1 on the date, otherwise 0) for each date in the ``events_col`` array."""
    lagged_dates = array(
        *(
            F.expr(f"lag(date, {lag}) {_DATE_WINDOW}")
            for lag, _ in _differencing_weights(order)
        )
    )

    def difference_pulse(event: Column, dates: Column) -> Column:
        return sum(
            weight * dates[i].eqNullSafe(event).cast("double")
            for i, (_, weight) in enumerate(_differencing_weights(order))
        )

    return zip_with(
        events_col, array_repeat(lagged_dates, size(events_col)), difference_pulse
    )


def detect_event_days(
    days: DataFrame, value_expr: str, regressors: Sequence[str], order: Order
) -> DataFrame:
    """Return each ``route`` that has ``events``: the sorted dates of additive outliers (Chang, Tiao and Chen, 1988).

    Outliers are found by forward selection in a regression on the differenced series, for all routes in parallel. A
    single extreme day would otherwise distort every least-squares coefficient. Peaks explained by weather or
    seasonality leave no residual, and frequent peaks inflate the standard error, so neither is flagged as an event.
    """
    valid_mask = f"double(row_number() {_DATE_WINDOW} >= {len(order.differencing())})"
    regressor_exprs = [_difference_or_zero(name, order) for name in regressors] + [
        valid_mask
    ] * order.constant
    basis_cols = [f"axis_{index}" for index in range(len(regressor_exprs))]
    df = days.selectExpr(
        "route",
        "date",
        f"{valid_mask} AS counted",
        f"count(*) {_ROUTE_WINDOW} - {len(order.differencing())} AS freedom",
        f"{_difference_or_zero(value_expr, order)} AS rest",
        *(
            f"{expr} AS {basis_col}"
            for expr, basis_col in zip(regressor_exprs, basis_cols)
        ),
    )
    df = _with_squared_norms(df, basis_cols)
    for index, basis_col in enumerate(basis_cols):
        df = _regress_out(df, basis_col, ["rest", *basis_cols[index + 1 :]])

    event_days = days.select("route", "date").limit(0)
    while True:
        df, metrics = materialize_measuring(
            _with_next_event(df, basis_cols, order), days=count("event")
        )
        if not metrics["days"]:
            return event_days.groupBy("route").agg(
                sort_array(collect_list("date")).alias("events")
            )
        event_days = event_days.union(df.filter("date = event").select("route", "date"))
        basis_col, pulse = f"axis_{len(basis_cols)}", F.expr(
            _difference_or_zero("double(date = event)", order)
        )
        df = _with_squared_norms(
            df.filter("event IS NOT NULL").withColumn(basis_col, pulse), [basis_col]
        )
        orthogonal_pulse = " - ".join(
            [
                basis_col,
                *(f"{c} * sum({c} * {basis_col}) {_ROUTE_WINDOW}" for c in basis_cols),
            ]
        )
        df = _regress_out(
            df.withColumn(basis_col, F.expr(orthogonal_pulse)), basis_col, ["rest"]
        )
        basis_cols.append(basis_col)


def _differencing_weights(order: Order) -> list[tuple[int, float]]:
    return [
        (lag, weight)
        for lag, weight in enumerate(order.differencing().tolist())
        if weight
    ]


def _difference_or_zero(value_expr: str, order: Order) -> str:
    return f"coalesce({difference(value_expr, order)}, 0)"


def _with_squared_norms(df: DataFrame, basis_cols: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"sum({name} * {name}) {_ROUTE_WINDOW} AS {name}_size"
            for name in basis_cols
        ),
    )


def _regress_out(
    df: DataFrame, basis_col: str, target_cols: Sequence[str]
) -> DataFrame:
    """Run a Gram-Schmidt step: normalise ``basis_col`` (zero if negligible) and project it out of ``target_cols``."""
    dot_products = [
        f"sum({basis_col} * {name}) {_ROUTE_WINDOW} AS {name}_product"
        for name in (basis_col, *target_cols)
    ]
    nonzero = (
        f"{basis_col}_product > {_EPSILON} * greatest({basis_col}_size, {_EPSILON})"
    )
    updates = {
        c: f"{c} - if({nonzero}, {basis_col} * {c}_product / {basis_col}_product, 0)"
        for c in target_cols
    }
    updates |= {
        basis_col: f"if({nonzero}, {basis_col} / sqrt({basis_col}_product), 0)",
        "freedom": f"freedom - int({nonzero})",
    }
    select_exprs = [
        f"{updates.get(name, name)} AS {name}"
        for name in df.columns
        if name != f"{basis_col}_size"
    ]
    return df.selectExpr("*", *dot_products).selectExpr(*select_exprs)


def _with_next_event(
    df: DataFrame, basis_cols: Sequence[str], order: Order
) -> DataFrame:
    """Add ``event``: the date whose pulse best explains the route's residual ``rest``; null if below the threshold."""

    def pulse_dot(name: str, power: int = 1) -> str:
        return " + ".join(
            f"{weight**power}D * lead({name}, {lag}, 0D) {_DATE_WINDOW}"
            for lag, weight in _differencing_weights(order)
        )

    orthogonal_norm_sq = " - ".join(
        [
            pulse_dot("counted", 2),
            *(f"pow({pulse_dot(name)}, 2)" for name in basis_cols),
        ]
    )
    gain = (
        f"nanvl(pow({pulse_dot('rest')}, 2) / greatest({orthogonal_norm_sq}, 1e-6), 0)"
    )
    # Assume a variance of at least 1, even when the counts are nearly constant.
    variance = f"greatest(try_divide(sum(rest * rest) {_ROUTE_WINDOW} - max(gain) {_ROUTE_WINDOW}, freedom), 1)"
    is_significant = f"freedom > 0 AND max(gain) {_ROUTE_WINDOW} >= {_OUTLIER_THRESHOLD**2} * {variance}"
    event = (
        f"if({is_significant}, min_by(date, struct(-gain, date)) {_ROUTE_WINDOW}, NULL)"
    )
    return (
        df.withColumn("gain", F.expr(gain))
        .withColumn("event", F.expr(event))
        .drop("gain")
    )
