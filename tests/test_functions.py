import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, struct

from ridelens.functions import clock, dates, labels, numbers
from ridelens.layout import create_local_dataframe
from tests import awkward


@pytest.fixture
def apply(spark):
    def run(function, values, data_type):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return run


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_times_with_and_without_ansi_mode(apply, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = {
        "0:00": 0,
        "8:05": 29100,
        "08:05": 29100,
        " 8:05:09 ": 29109,
        "23:59:59": 86399,
    }
    cases |= dict.fromkeys(awkward.BAD_TIMES)
    assert apply(clock.try_parse_time, cases, "string") == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_dates_with_and_without_ansi_mode(apply, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = dict.fromkeys(
        ["2020-02-29", " 2020/02/29 ", "2020-02-29 25:61 x"], date(2020, 2, 29)
    )
    cases |= {"0001-01-01": date.min, "1900-02-29": None} | dict.fromkeys(
        awkward.BAD_DATES
    )
    assert apply(dates.try_parse_date, cases, "string") == list(cases.values())


def test_parse_date_accepts_custom_formats(apply):
    formats = ["M/d/yyyy", "dd-MMM-yyyy"]
    result = apply(
        lambda text: dates.parse_date(text, formats),
        ["1/7/2020", "07-Jan-2020"],
        "string",
    )
    assert result == [date(2020, 1, 7)] * 2


@pytest.mark.parametrize("parse", [clock.parse_time, dates.parse_date])
def test_strict_parsing_preserves_nulls_and_raises_on_invalid_input(apply, parse):
    assert apply(parse, [None], "string") == [None]
    with pytest.raises(SparkRuntimeException, match="Unreadable .*'soon'"):
        apply(parse, ["soon"], "string")


def test_time_formatting_round_trips(spark):
    seconds = col("id").cast("int")
    assert (
        spark.range(clock.DAY)
        .filter(clock.parse_time(clock.format_time(seconds)) == seconds)
        .count()
        == clock.DAY
    )


def test_calendar_parts_for_date_in_previous_iso_year(apply):
    def build_calendar_struct(day):
        return struct(
            *(value.alias(name) for name, value in dates.calendar_parts(day).items())
        )

    assert apply(build_calendar_struct, [date(2021, 1, 1)], "date") == [
        (1, 1, 2021, 53, 1, "Jan-2021", "Winter")
    ]


def test_seasons(apply):
    result = apply(
        dates.season, [date(2020, month, 1) for month in range(1, 13)], "date"
    )
    assert result == ["Winter"] * 4 + ["Summer"] * 4 + ["Fall"] * 3 + ["Winter"]


def test_durations_use_fixed_length_years_and_months(apply):
    result = apply(
        lambda days: array(*dates.duration_parts(days).values()), [800, 364, 0], "int"
    )
    assert result == [[2, 2, 10], [0, 12, 4], [0, 0, 0]]


def test_bins_are_closed_on_the_right(apply):
    hours = [hour * 3600 for hour in (6, 7, 11, 12, 17, 18, 23)]
    assert apply(labels.daypart, hours, "int") == [
        None,
        "morning",
        "morning",
        "midday",
        "midday",
        "evening",
        "evening",
    ]
    counts = [20, 21, 50, 51, 1000, 1001]
    assert apply(labels.frequency_band, counts, "int") == [
        "0-20",
        "20-50",
        "20-50",
        "50+",
        "50+",
        None,
    ]
    with pytest.raises(ValueError, match="need 4 edges"):
        labels.frequency_band(lit(1), [0, 10])


def test_rounds_half_to_even(apply):
    assert apply(numbers.round_even, [0.125, 0.375, 1.015, -0.125], "double") == [
        0.12,
        0.38,
        1.01,
        -0.12,
    ]
    assert apply(
        lambda numerator: numbers.percent(numerator, lit(2000), 1), [1, 3, 23], "int"
    ) == [0.0, 0.2, 1.2]
    assert apply(
        lambda denominator: numbers.percent(lit(1), denominator), [0], "int"
    ) == [None]


def test_non_finite_values_become_null(apply):
    values = [1.5, 1e308, math.nan, math.inf, -math.inf, None]
    assert apply(lambda _: numbers.finite_or_null("value"), values, "double") == [
        1.5,
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_two_sided_p_value_matches_normal_distribution(apply):
    values = [0.0, 0.5, -1.96, 4.0, 50.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in values]
    assert apply(numbers.two_sided_p, values, "double") == pytest.approx(
        expected, abs=2e-7
    )
