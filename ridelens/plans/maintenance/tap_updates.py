"""Jobs that apply ``tap_updates`` to the stored raw taps, cleaned taps and daily usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ridelens.functions.dates import is_in_dates
from ridelens.layout import CALENDAR_DAYS, collect_bounded, collect_distinct_dates
from ridelens.operators.cleaning import STANDARD_RULES, CleaningRules, clean_taps
from ridelens.operators.updates import (
    latest_versions,
    reclean_dates,
    diff_rows,
    filter_taps_by_dates,
    get_affected_dates,
    usage_changes,
    with_date,
)
from ridelens.operators.usage import to_rides, period_usage
from ridelens.schemas import CLEAN_TAPS, RAW_TAP_COLUMNS, TAP_COLUMNS
from ridelens.session import run_concurrently
from ridelens.sources import files
from ridelens.sources.keyed_table import KeyedTable
from ridelens.sources.sinks import write_range_partitioned, write_table
from ridelens.sources.tables import Inputs, read_table
from ridelens.workspace import fingerprint, materialize, output_folder


def upsert_tap_updates(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected taps into the keyed table ``raw_taps``, one batch per received date.

    The table is initialised from the export. Versions are ordered by received time rather than merge time, so batches
    can be replayed or arrive out of order. Each tap is returned with its latest ``update_id`` and the net ``action``
    of its updates: ``inserted``, ``updated`` or ``untouched``.
    """
    updates = read_table(spark, inputs, "tap_updates")
    export = read_table(spark, inputs, "fare_taps").unionByName(
        updates.limit(0), allowMissingColumns=True
    )
    export = export.withColumn("exported", lit(True))
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output, 'raw-taps')}/raw_taps",
        export.schema,
        keys=["object_id"],
        newest_by=["received_at", "update_id"],
        accumulated={"exported": "max"},
    )
    table.start(export)
    received_date = col("received_at").cast("date")
    # The batch ID combines the date and a content fingerprint, so a date that gains updates is merged again.
    batches = updates.groupBy(received_date).agg(fingerprint("update_id"))
    for batch_date, batch_fingerprint in sorted(
        collect_bounded(batches, CALENDAR_DAYS, "days with updates")
    ):
        latest_updates = latest_versions(updates.filter(received_date == batch_date))
        table.upsert(
            latest_updates.withColumn("exported", lit(False)),
            f"{batch_date}-{batch_fingerprint}",
        )
    action = (
        when(col("update_id").isNull(), "untouched")
        .when(col("exported"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*RAW_TAP_COLUMNS, "update_id", action.alias("action"))


def reclean_updated_taps(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Apply all updates to the date-partitioned ``clean_taps`` table and return the removed and added rows.

    The first run cleans the export and writes a date-partitioned raw copy to ``exported_taps``. After that, only
    affected dates are read and recleaned, and only changed partitions are overwritten. The returned diff is against
    the export, not the stored table, so a rerun returns the same diff and also repairs an interrupted write.
    """
    raw_taps = read_table(spark, inputs, "fare_taps")
    updates = read_table(spark, inputs, "tap_updates")
    output_dir = output_folder(spark, output, "clean-taps")
    path = f"{output_dir}/clean_taps"

    def initialise_target() -> None:
        if not files.is_complete(spark, path):
            write_range_partitioned(
                clean_taps(raw_taps, rules),
                path,
                ["start_date"],
                ["route", "user_id", "start_time"],
            )

    def clean_affected_dates() -> tuple[list, DataFrame, DataFrame]:
        partitioned_taps = _partition_by_date(raw_taps, output_dir, rules)
        dates = get_affected_dates(partitioned_taps, updates, rules)
        return (
            dates,
            clean_taps(filter_taps_by_dates(partitioned_taps, dates), rules),
            materialize(reclean_dates(partitioned_taps, updates, dates, rules)),
        )

    _, (affected_dates, baseline_taps, updated_taps) = run_concurrently(
        spark, initialise_target, clean_affected_dates
    )
    target_df = (
        spark.read.schema(CLEAN_TAPS)
        .parquet(path)
        .filter(is_in_dates("start_date", affected_dates))
        .select(*TAP_COLUMNS)
    )
    if changed_dates := collect_distinct_dates(
        diff_rows(target_df, updated_taps), "start_date"
    ):
        write_table(
            updated_taps.filter(is_in_dates("start_date", changed_dates)),
            path,
            ["start_date"],
            only_partitions=True,
        )
        for empty_date in set(changed_dates) - set(
            collect_distinct_dates(updated_taps, "start_date")
        ):
            write_table(
                updated_taps.drop("start_date").limit(0),
                f"{path}/start_date={empty_date}",
            )
    return diff_rows(baseline_taps, updated_taps)


def refresh_route_daily_usage(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Incrementally refresh the keyed table ``route_daily_usage`` with all updates received so far.

    The table is initialised from the cleaned export's counts, which are saved to ``exported_usage`` and retained as
    ``sessions_before``. Affected dates are re-aggregated from the date-partitioned export in ``exported_taps``.
    Changed route days are upserted, and those with no remaining taps are deleted.
    """
    raw_taps = read_table(spark, inputs, "fare_taps")
    updates = read_table(spark, inputs, "tap_updates")
    output_dir = output_folder(spark, output, "daily-usage")
    export_usage = period_usage(
        to_rides(clean_taps(raw_taps, rules)), "date"
    ).withColumn("sessions_before", col("sessions"))
    table = KeyedTable(
        spark, f"{output_dir}/route_daily_usage", export_usage.schema, ["route", "date"]
    )

    def initialise_target() -> DataFrame:
        if not files.is_complete(spark, path := f"{output_dir}/exported_usage"):
            write_table(export_usage, path)
        initial_usage = spark.read.schema(export_usage.schema).parquet(path)
        table.start(initial_usage)
        return initial_usage

    def aggregate_affected_dates() -> tuple[list, DataFrame]:
        partitioned_taps = _partition_by_date(raw_taps, output_dir, rules)
        dates = get_affected_dates(partitioned_taps, updates, rules)
        return dates, materialize(
            period_usage(
                to_rides(reclean_dates(partitioned_taps, updates, dates, rules)), "date"
            )
        )

    baseline_usage, (affected_dates, updated_usage) = run_concurrently(
        spark, initialise_target, aggregate_affected_dates
    )
    target_df = table.read().filter(is_in_dates("date", affected_dates))
    changes = materialize(usage_changes(target_df, updated_usage, baseline_usage))
    if not changes.isEmpty():
        table.upsert(changes, deleted=col("sessions").isNull())
    return table.read()


def _partition_by_date(
    raw_taps: DataFrame, folder: str, rules: CleaningRules
) -> DataFrame:
    """Return a date-partitioned copy of the export, written once. The raw string dates don't allow file pruning."""
    taps_with_date = with_date(raw_taps, rules)
    if not files.is_complete(raw_taps.sparkSession, path := f"{folder}/exported_taps"):
        write_range_partitioned(taps_with_date, path, ["date"], ["object_id"])
    return raw_taps.sparkSession.read.schema(taps_with_date.schema).parquet(path)
