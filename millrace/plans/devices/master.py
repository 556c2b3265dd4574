"""Device master data: the current snapshot, a table maintained from the changelog, and configuration history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changelog import latest_per_key
from millrace.operators.ordered import SegmentedWindow, next_non_null, previous
from millrace.plans.catalog import job, query
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import DEVICE_UPDATES, LOG_ORDER, TIME_ORDER
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

CONFIGURATION_COLUMNS = ("id", "serial", "firmware", "model", "temperature_threshold")


def get_current_devices(updates: DataFrame, *columns: str) -> DataFrame:
    """Return record_key and `columns` from each key's latest update, excluding deleted devices."""
    keyed_updates = updates.filter("record_key IS NOT NULL").select(
        "record_key", *LOG_ORDER, "id", *columns
    )
    return (
        latest_per_key(keyed_updates, ["record_key"])
        .filter("id IS NOT NULL")
        .select("record_key", *columns)
    )


def device_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest update for each active device."""
    return KeyedTable(
        spark, path, DEVICE_UPDATES.schema, ["record_key"], version=LOG_ORDER
    )


def merge_device_changes(table: KeyedTable, updates: DataFrame, load_id: str) -> int:
    """Upsert and delete devices. The merge is idempotent, and loads may arrive out of order."""
    return table.merge(
        updates.filter("record_key IS NOT NULL"), load_id, keep_when=F.isnotnull("id")
    )


@job
def keep_device_table(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Merge new device changes into the stored device table."""
    table = device_table(spark, output)

    def merge_batch(batch: DataFrame, load_id: str) -> Report:
        return {"written": merge_device_changes(table, batch, load_id)}

    return for_each_batch(
        DEVICE_UPDATES.stream(spark, source, run.pace), merge_batch, state, run
    )


@query
def device_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the device table in two loads and return the result."""
    updates = DEVICE_UPDATES.load(spark, data_dir)
    table = device_table(spark, create_scratch_dir(spark) / "devices")
    merge_device_changes(table, updates.filter("id IS NOT NULL"), "upserts")
    merge_device_changes(table, updates.filter("id IS NULL"), "deletes")
    updated_at = F.col("log_time").alias("updated_at")
    return table.read().select(
        "record_key", *CONFIGURATION_COLUMNS, "latitude", "longitude", updated_at
    )


def build_configuration_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 configuration history for each key, with `valid_from` and `valid_to`.

    `valid_to` is exclusive, and null for the current configuration. Among updates with the same timestamp,
    the last in log order is used. Location changes and no-op updates do not open a new interval, and a
    delete only closes one.
    """
    keyed_updates = updates.filter("record_key IS NOT NULL")
    configs = keyed_updates.select(
        "record_key", *TIME_ORDER, F.struct(*CONFIGURATION_COLUMNS).alias("setup")
    )
    window = SegmentedWindow(keyed_updates, ["record_key"], ["log_time"])
    config = F.col("setup")
    with_previous = window.scan(
        latest_per_key(configs, ["record_key", "log_time"]), earlier=previous(config)
    )
    intervals = window.scan(
        with_previous.filter("NOT setup <=> earlier"),
        valid_to=next_non_null(F.col("log_time")),
    )
    active_intervals = intervals.filter("setup.id IS NOT NULL")
    return active_intervals.select(
        "record_key", F.col("log_time").alias("valid_from"), "valid_to", "setup.*"
    )


@query
def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's configurations with their validity intervals."""
    return build_configuration_history(DEVICE_UPDATES.load(spark, data_dir))
