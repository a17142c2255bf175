"""Tests for the scorecard on a large enriched table."""

from ridelens.operators import scorecard
from ridelens.schemas import MEASURES
from tests.support import make_boarding, collect_sorted_rows


def test_distinct_sessions_are_counted_in_fixed_size_partitions(
    spark, tables, as_large, monkeypatch, capsys
):
    inputs = tables(
        boardings=[make_boarding(n // 4, n % 7, "AB"[n % 2]) for n in range(80)]
        + [make_boarding()] * 300
    )
    features = (f"1D AS {name}" for name in (*MEASURES, "total_sessions_daily"))
    enriched = spark.read.parquet(f"{inputs}/boardings.parquet").selectExpr(
        "*", "'x' AS overall_popularity", *features
    )
    as_large(inputs, "boardings", 7)
    original_rank = scorecard.rank_descending
    monkeypatch.setattr(
        scorecard,
        "rank_descending",
        lambda usages, *order: usages.explain() or original_rank(usages, *order),
    )
    assert collect_sorted_rows(
        scorecard.scorecard(enriched), "route", "sessions", "unique_usages"
    ) == [("A", 340, 20), ("B", 40, 20)]
    assert ", 7), REPARTITION_BY_NUM" in capsys.readouterr().out
