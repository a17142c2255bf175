"""Entry points for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from ridelens.joins import join_lookup
from ridelens.operators.cleaning import (
    RIDER_DAY,
    STANDARD_RULES,
    CleaningRules,
    mark_repeats,
    find_unparseable_taps,
    valid_taps,
)
from ridelens.operators.stops import assign_boarding_stop
from ridelens.operators.updates import latest_versions
from ridelens.operators.usage import to_rides
from ridelens.plans.inputs import read_departures, read_weather
from ridelens.plans.preparation.tap_files import (
    select_tap_files,
    load_files,
    load_ledger,
    read_loaded_taps,
    unloaded,
)
from ridelens.schemas import CLEAN_TAPS, TAP_COLUMNS
from ridelens.session import run_concurrently
from ridelens.sources.keyed_table import KeyedTable
from ridelens.sources.sinks import write_table
from ridelens.sources.tables import Inputs
from ridelens.streaming import aggregates
from ridelens.streaming.feeds import (
    CATCH_UP,
    Feed,
    TriggerConfig,
    batch_name,
    upsert_aggregate,
)
from ridelens.streaming.history import store_and_load_history
from ridelens.workspace import output_folder


def stream_tap_files(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Load tap files into ``taps`` exactly once as they land; malformed files and lines go to ``quarantine``.

    The file source detects only new file names. Files redelivered under the same name are found by comparing the
    folder listing with ``loaded_files`` at startup and, when polling, after every batch.
    """
    feed = Feed(
        spark,
        inputs,
        "tap_files",
        output_folder(spark, output, "tap-file-stream"),
        pace,
    )
    ledger = load_ledger(spark, feed.folder)

    def filter_redelivered_files(listing_df: DataFrame) -> DataFrame:
        return unloaded(ledger.only_entered(listing_df, ["file_name"]), feed.folder)

    def load_redelivered_files() -> None:
        if ledger.next_load():
            load_files(
                select_tap_files(spark, inputs, filter_redelivered_files), feed.folder
            )

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        load_files(unloaded(files_df, feed.folder), feed.folder)
        if pace.poll_seconds:
            load_redelivered_files()

    load_redelivered_files()
    feed.run(feed.rows(), write_batch)
    return read_loaded_taps(spark, feed.folder)


def stream_clean_taps(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Clean incoming taps and upsert them into the keyed table ``clean_taps``; a late tap may supersede a stored one.

    Each batch reprocesses only the affected rider-days, including their earlier taps from ``history``. Taps with
    an unparseable date or time go to ``quarantine``.
    """
    feed = Feed(
        spark,
        inputs,
        "fare_taps",
        output_folder(spark, output, "clean-tap-stream"),
        pace,
    )
    table = KeyedTable(
        spark, f"{feed.folder}/clean_taps", CLEAN_TAPS, [*RIDER_DAY, "start_time"]
    )

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        def upsert_clean_taps() -> None:
            taps = store_and_load_history(
                valid_taps(raw_df, rules).select(*TAP_COLUMNS),
                batch_id,
                f"{feed.folder}/history",
            )
            table.upsert(
                mark_repeats(taps, rules.repeat_seconds),
                batch_name(batch_id),
                deleted=col("is_repeat"),
            )

        def quarantine_unparseable_taps() -> None:
            write_table(
                find_unparseable_taps(raw_df, rules),
                f"{feed.folder}/quarantine/batch={batch_id}",
            )

        run_concurrently(spark, upsert_clean_taps, quarantine_unparseable_taps)

    feed.run(feed.rows(), write_batch)
    return table.read()


def stream_stop_taps(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Maintain counts of valid taps, including repeats, per route, stop and hour in the keyed table ``stop_taps``."""
    feed = Feed(
        spark,
        inputs,
        "fare_taps",
        output_folder(spark, output, "stop-tap-stream"),
        pace,
    )
    taps = valid_taps(feed.rows(), rules)
    counts = aggregates.stop_hour_counts(
        assign_boarding_stop(taps, read_departures(spark, inputs))
    )
    return feed.maintain(counts, "stop_taps", ["route", "boarding_stop", "hour"])


def stream_route_daily_usage(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain daily sessions and riders per route, joined with weather, in the keyed table ``route_daily_usage``.

    Rows are deduplicated against ``history`` with no time limit. Dates without weather data are excluded.
    """
    feed = Feed(
        spark,
        inputs,
        "boardings",
        output_folder(spark, output, "daily-usage-stream"),
        pace,
    )
    weather = read_weather(spark, inputs)
    schema_ddl = "route string, date date, sessions bigint, riders bigint, max_temperature double, precipitation double"
    table = KeyedTable(
        spark,
        f"{feed.folder}/route_daily_usage",
        StructType.fromDDL(schema_ddl),
        keys=["route", "date"],
        accumulated={"sessions": "sum", "riders": "sum"},
    )

    def write_batch(boardings: DataFrame, batch_id: int) -> None:
        increments = aggregates.daily_usage_increments(
            store_and_load_history(boardings, batch_id, f"{feed.folder}/history"),
            batch_id,
        )
        table.upsert(increments.join(weather, "date"), batch_name(batch_id))

    feed.run(feed.rows(), write_batch)
    return table.read()


def stream_hourly_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain riders per bus for each route and event-time hour in the keyed table ``hourly_load``."""
    feed = Feed(
        spark,
        inputs,
        "boardings",
        output_folder(spark, output, "hourly-load-stream"),
        pace,
    )
    hourly_counts = aggregates.hourly_sessions(to_rides(feed.rows()))
    return feed.maintain(hourly_counts, "hourly_load", ["route", "date", "hour"])


def stream_rider_profiles(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    buckets: int = 16,
) -> DataFrame:
    """Maintain each rider's usage profile in the keyed table ``riders``.

    The stream aggregates by rider and route into ``rider_routes``. Each batch recomputes totals for the affected
    riders, reading only the buckets that contain them. The number of ``buckets`` is fixed on the first run.
    """
    feed = Feed(
        spark,
        inputs,
        "boardings",
        output_folder(spark, output, "rider-profile-stream"),
        pace,
    )
    totals = aggregates.rider_route_totals(to_rides(feed.rows()))
    rider_routes = KeyedTable(
        spark,
        f"{feed.folder}/rider_routes",
        totals.schema,
        ["user_id", "route"],
        buckets=buckets,
    )
    riders = KeyedTable(
        spark,
        f"{feed.folder}/riders",
        aggregates.rider_totals(totals).schema,
        ["user_id"],
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_aggregate(rider_routes, updates_df, batch_id)
        affected_ids = (
            rider_routes.batch(batch_name(batch_id)).select("user_id").distinct()
        )
        affected_totals = join_lookup(
            rider_routes.read(near=affected_ids), affected_ids, ["user_id"], "left_semi"
        )
        riders.upsert(aggregates.rider_totals(affected_totals), batch_name(batch_id))

    feed.run(totals, write_batch, stateful=True)
    return riders.read()


def stream_tap_upserts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert each changed tap's latest version into the keyed table ``changed_taps``, regardless of arrival order."""
    feed = Feed(
        spark,
        inputs,
        "tap_updates",
        output_folder(spark, output, "tap-update-stream"),
        pace,
    )
    latest_df = latest_versions(feed.rows(), versions=count("*"))
    return feed.maintain(latest_df.drop("received_at"), "changed_taps", ["object_id"])
