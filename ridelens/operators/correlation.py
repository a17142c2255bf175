"""Pearson correlations over pairwise-complete rows. A correlation is null if either column is constant."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    try_divide,
)


def weighted_correlations(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], weight: str
) -> DataFrame:
    """Return ``(feature_a, feature_b, pairs, correlation)`` for each column pair, weighting rows by ``weight``.

    Frequency weights allow boarding-level correlations to be computed from route-day aggregates. Values are centred on
    their column's median to avoid catastrophic cancellation in the sums of squares, so ``df`` is scanned twice.
    """
    names = sorted({name for pair in column_pairs for name in pair})
    pair_structs = ", ".join(
        f"struct({names.index(a)} AS a, {names.index(b)} AS b)" for a, b in column_pairs
    )
    names_array = f"array({', '.join(map(repr, names))})"
    medians = df.agg(
        array(*(percentile_approx(name, 0.5, 100) for name in names))
    ).scalar()
    centred_exprs = ", ".join(
        f"{name} - _middles[{index}]" for index, name in enumerate(names)
    )
    pair_values = (
        df.withColumn("_middles", medians)
        .selectExpr(f"array({centred_exprs}) AS shifted", f"{weight} AS w")
        .selectExpr("shifted", "w", f"inline(array({pair_structs}))")
        .selectExpr("a", "b", "w", "shifted[a] AS x", "shifted[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    # Add a zero-weight row per column pair so that pairs with no complete rows still appear in the output.
    placeholders = df.sparkSession.sql(f"SELECT inline(array({pair_structs})), 0L AS w")

    def comoment(left: str, right: str) -> str:
        return (
            f"(sum(w * {left} * {right}) - sum(w * {left}) * sum(w * {right}) / sum(w))"
        )

    pearson = f"try_divide({comoment('x', 'y')}, sqrt({comoment('x', 'x')} * {comoment('y', 'y')}))"
    return (
        pair_values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            F.sum("w").alias("pairs"),
            expr(
                f"if(min(x) < max(x) AND min(y) < max(y), greatest(-1, least(1, {pearson})), NULL) AS correlation"
            ),
        )
        .selectExpr(
            f"{names_array}[a] AS feature_a",
            f"{names_array}[b] AS feature_b",
            "pairs",
            "correlation",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """Return :func:`weighted_correlations` for every ordered pair of columns, including the diagonal."""
    upper_triangle = weighted_correlations(
        df, list(combinations_with_replacement(columns, 2)), weight
    )
    symmetric_pairs = "array(struct(feature_a, feature_b), struct(feature_b AS feature_a, feature_a AS feature_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "pairs", "correlation"
    )


def target_correlation(
    df: DataFrame, features: Sequence[str], target: str, weight: str
) -> DataFrame:
    """Return ``(feature, correlation)``: the signed :func:`weighted_correlations` of each feature with the target."""
    correlations = weighted_correlations(
        df, [(feature, target) for feature in features], weight
    )
    return correlations.select(col("feature_a").alias("feature"), "correlation")


def route_correlations(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's correlation with daily sessions per route, ranked in descending order."""
    # Spark's built-in corr fails the job on a constant column.
    correlation = try_divide(
        regr_sxy("sessions", "value"),
        sqrt(regr_sxx("sessions", "value") * regr_syy("sessions", "value")),
    )
    rank_window = Window.partitionBy("route").orderBy(
        F.round("correlation", 6).desc_nulls_last(), "feature"
    )
    return (
        days.unpivot(["route", "sessions"], list(features), "feature", "value")
        .groupBy("route", "feature")
        .agg(count("value").alias("days"), correlation.alias("correlation"))
        .withColumn("feature_rank", row_number().over(rank_window))
    )
