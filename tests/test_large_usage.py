"""Tests for usage counts on a large archive."""

from datetime import timedelta

import pytest

from ridelens.plans.reports.routes import route_period_usage
from tests.support import MONDAY, assert_matches_reference_sql, make_boarding


@pytest.mark.parametrize("shared_pass", [0, 400])
def test_riders_are_counted_in_fixed_size_partitions(
    spark, tables, as_large, capsys, shared_pass
):
    rides = [
        make_boarding(n, n % 11, "AB"[n % 2], MONDAY + timedelta(n * 3 % 500))
        for n in range(300)
    ]
    inputs = tables(
        boardings=rides
        + [
            make_boarding(n, 99, day=MONDAY + timedelta(n // 2))
            for n in range(shared_pass)
        ]
    )
    as_large(inputs, "boardings", 9)
    usage = route_period_usage(spark, inputs)
    usage.explain()
    plan = capsys.readouterr().out
    assert ", 9), REPARTITION_BY_NUM" in plan and ("Union" in plan) == bool(shared_pass)
    assert_matches_reference_sql(usage, "route_period_usage", inputs)
