"""Data loss funnel: track which raw taps are dropped at each preparation stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ridelens.joins import join_lookup
from ridelens.operators.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    flag_invalid_taps,
    get_debounced_valid_taps,
)
from ridelens.operators.stops import match_departures
from ridelens.operators.timetable import normalise_departure_times, resolve_departures

KEPT = "kept"

# Possible tap outcomes, in the order the rules are applied.
OUTCOMES = (
    "incomplete",
    "unreadable",
    "out_of_hours",
    "sunday",
    "repeat",
    "no_sheet",
    "no_departure",
    "no_weather",
    KEPT,
)


def tap_outcomes(
    raw_taps: DataFrame,
    timetable_cells: DataFrame,
    weather: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return the ``outcome`` of each raw tap by ``object_id``. Resent duplicates resolve to the highest id."""
    valid_taps = get_debounced_valid_taps(
        raw_taps, rules, tiebreak=("session_id", "object_id")
    )
    routes = timetable_cells.select("route", lit(True).alias("has_sheet")).distinct()
    weather_days = weather.select(
        col("date").alias("start_date"), lit(True).alias("has_weather")
    )
    valid_taps = match_departures(
        valid_taps,
        resolve_departures(normalise_departure_times(timetable_cells)),
        how="left",
    )
    valid_taps = join_lookup(
        join_lookup(valid_taps, routes, ["route"], "left"),
        weather_days,
        ["start_date"],
        "left",
    )
    match_outcome = (
        when(col("has_sheet").isNull(), "no_sheet")
        .when(col("departure_time").isNull(), "no_departure")
        .when(col("has_weather").isNull(), "no_weather")
        .otherwise(KEPT)
    )
    # Use a sort-merge join: both sides are as large as the export, and the join key is unique, so there is no skew.
    match_outcomes_df = valid_taps.select(
        "object_id", match_outcome.alias("fate")
    ).hint("merge")
    return (
        flag_invalid_taps(raw_taps, rules)
        .join(match_outcomes_df, "object_id", "left")
        .select("object_id", coalesce("fault", "fate", lit("repeat")).alias("outcome"))
    )


def loss_funnel(raw_taps: DataFrame, dropped_taps: DataFrame) -> DataFrame:
    """Count the ``taps`` that end at each stage and those ``remaining`` after it, including empty stages."""
    stages = (
        struct(
            lit(stage).alias("stage"),
            lit(outcome).alias("outcome"),
            col(outcome).alias("taps"),
            expr(" + ".join(OUTCOMES[stage:]) or KEPT).alias("remaining"),
        )
        for stage, outcome in enumerate(OUTCOMES, start=1)
    )
    losses = dropped_taps.agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES[:-1]
        )
    )
    kept_count = raw_taps.agg(count("*")).scalar() - expr(" + ".join(losses.columns))
    return (
        losses.withColumn(KEPT, kept_count)
        .select(array(*stages).alias("stages"))
        .select(inline("stages"))
    )
