"""Tests for report boundary cases, parameters and side outputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from ridelens.plans.reports import estimates, riders, routes, weather
from ridelens.schemas import MEASURES
from ridelens.sources.tables import read_table
from tests import awkward
from tests.support import MONDAY, make_boarding, collect_sorted_rows, weather_day


def test_daily_quartiles_are_weighted_by_boardings(spark, tables):
    inputs = tables(
        boardings=[
            make_boarding(route=str(count))
            for count in (1, 2, 3, 4)
            for _ in range(count)
        ]
    )
    popularity = routes.daily_route_popularity(spark, inputs)
    assert set(collect_sorted_rows(popularity, "q25", "q50", "q75")) == {(2.25, 3, 4)}
    levels = [
        level.removesuffix(" Popular")
        for _, level in collect_sorted_rows(popularity, "sessions", "daily_popularity")
    ]
    assert levels == ["Very Less", "Very Less", "Moderately", "Highly"]


def test_low_volume_routes_have_no_tier_and_one_table_is_written_per_tier(
    spark, tables, output
):
    inputs = tables(
        boardings=[
            make_boarding(n, route=str(count))
            for count in (399, 400, 500, 1000)
            for n in range(count)
        ]
    )
    tiers = dict(
        collect_sorted_rows(
            routes.route_popularity_tiers(spark, inputs, output),
            "route",
            "overall_popularity",
        )
    )
    assert tiers == {
        "399": None,
        "400": "Less Popular",
        "500": "Moderately Popular",
        "1000": "Highly Popular",
    }
    for table, route in dict(
        less_popular="400", moderately_popular="500", highly_popular="1000"
    ).items():
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/{table}"), "route"
        ) == [(route,)]


def test_hourly_load_assumes_one_evening_bus_and_excludes_empty_hours_from_mean(
    spark, tables
):
    rides = [
        make_boarding(day=MONDAY + timedelta(n % 2), time=time)
        for time in ("18:59", "19:00")
        for n in range(8)
    ]
    rides += [make_boarding(route="B"), make_boarding(day=date(2020, 10, 1))]
    hourly_rows = collect_sorted_rows(
        routes.hourly_bus_load(spark, tables(boardings=rides), months=[3], route="A")
    )
    assert [row[0] for row in hourly_rows] == list(range(6, 24))
    assert [row for row in hourly_rows if row[4] is not None] == [
        (18, 8, 2, 2, 2.0, 3.0),
        (19, 8, 2, 1, 4.0, 3.0),
    ]


def test_route_report_aggregates_routes_matching_pattern(spark, tables):
    inputs = tables(
        boardings=[
            make_boarding(route=route)
            for route in ("1N Hill", *["2S Hill"] * 3, "3N hill")
        ]
    )
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            routes.selected_route_report(spark, inputs, pattern="[NS] H")
        )
    }
    assert report["month", "3"] == report["week", "9"] == (2.5, None)
    assert report["band_sessions", "0-20"] == (4, 100)
    assert report["band_riders", "50+"] == (0, 0)


def test_wide_profiles_have_one_column_per_route_and_stop(
    spark, awkward_tables, output
):
    rides = (
        read_table(spark, awkward_tables, "boardings").filter("user_id = 7").collect()
    )
    expected = Counter(
        [("route", ride.route) for ride in rides]
        + [("stop", ride.boarding_stop) for ride in rides]
    )
    pivot_keys = [("route", route) for route in [*awkward.ROUTES, "Owl"]]
    for job in (riders.rider_profiles, riders.rider_stop_profiles):
        job(spark, awkward_tables, output)
        wide_profiles = spark.read.parquet(f"{output}/wide_profiles")
        rider = wide_profiles.filter("user_id = 7").first()
        actual = {
            (f.name.split("_")[0], f.metadata["comment"]): rider[f.name]
            for f in wide_profiles.schema
            if f.metadata
        }
        assert actual == {key: expected[key] for key in pivot_keys}
        assert {"morning", "midday", "evening"} < set(wide_profiles.columns)
        pivot_keys += [("stop", stop) for stop in awkward.STOPS]


def test_sketches_estimate_distinct_riders_with_bounded_size(spark, tables, output):
    rides = [
        make_boarding(
            user=n % 25_000, route="AAB"[n % 3], day=MONDAY + timedelta(n % 4 * 11)
        )
        for n in range(60_000)
    ]
    rides.append(make_boarding(route="C"))
    users_by_group = defaultdict(list)
    for _, user, route, day, *_ in rides:
        for grain, period in dict(
            day=day, week=day.isocalendar().week, month=day.month, all="all"
        ).items():
            users_by_group[route, grain, str(period)].append(user)
    actual = collect_sorted_rows(
        estimates.approx_unique_riders(spark, tables(boardings=rides), output)
    )
    assert [row[:4] for row in actual] == sorted(
        (*key, len(users)) for key, users in users_by_group.items()
    )
    assert [row[4] for row in actual] == pytest.approx(
        [len(set(users_by_group[row[:3]])) for row in actual], rel=0.05
    )
    assert all(
        len(row.rider_sketch) < 9000
        for row in spark.read.parquet(f"{output}/rider_sketches").collect()
    )


@pytest.mark.parametrize("inputs", ["larger_sample", "awkward_tables"])
def test_frequency_quantile_rank_error_is_within_half_a_percentage_point(
    spark, request, inputs
):
    folder = request.getfixturevalue(inputs)
    ride_counts = defaultdict(list)
    for row in riders.rider_route_frequency(spark, folder).collect():
        ride_counts[row.route].append(row.sessions)
    quantiles = estimates.approx_rider_frequency_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(ride_counts)
    for row in quantiles:
        values = np.array(ride_counts[row.route])
        assert row.riders == len(values) and row.rides in values
        assert (
            100 * np.mean(values < row.rides) - 0.5
            <= row.percent
            <= 100 * np.mean(values <= row.rides) + 0.5
        )


def test_regression_recovers_known_coefficients_and_returns_null_when_singular(
    spark, tables
):
    rng = np.random.default_rng(1)
    days = [MONDAY + timedelta(offset) for offset in range(101)]
    readings = [dict(zip(MEASURES, rng.integers(0, 5, 12).astype(float))) for _ in days]
    rides = [
        make_boarding(route=route, day=day)
        for day, reading in zip(days, readings)
        for route in ["A"]
        * int(9 + 3 * reading["max_temperature"] - 2 * reading["snow"])
        + ["Steady"]
    ]
    rides += [make_boarding(route="Short", day=day) for day in days[:100]]
    readings[0]["rain"] = math.nan

    def fit_regression(**overrides):
        weather_rows = [
            weather_day(day, **reading | overrides)
            for day, reading in zip(days, readings)
        ]
        result = weather.route_weather_regression(
            spark, tables(boardings=rides, daily_weather=weather_rows)
        )
        return {row[:2]: row[2:] for row in collect_sorted_rows(result)}

    terms = fit_regression()
    true_coefficients = dict.fromkeys(MEASURES, 0) | dict(
        intercept=9, max_temperature=3, snow=-2
    )
    assert len(terms) == 26
    assert all(
        terms["A", term] == pytest.approx((coef, 100, 1), abs=1e-9)
        for term, coef in true_coefficients.items()
    )
    assert terms["Steady", "intercept"] == (pytest.approx(1), 100, None)
    assert set(fit_regression(avg_visibility=20000.1).values()) == {(None, 100, None)}
