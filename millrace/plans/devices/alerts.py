"""Per-device temperature alerts: streaming detection, historical replay and unmatched reading counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize, with_size_stats
from millrace.functions.numbers import null_unless
from millrace.operators.asof import join_as_of
from millrace.operators.skew import lookup_join
from millrace.plans.catalog import job, query
from millrace.plans.devices.master import device_table, merge_device_changes
from millrace.sinks.folders import LoadFolder, read_output
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import DEVICE_UPDATES, POSITION_COLUMNS, TELEMETRY
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch, side_stream

CRITICAL_TOPIC = "temperature-telemetry-critical-temperature"
CRITICAL_ALERTS_SCHEMA = """record_key string, id bigint, temperature int, temperature_threshold int, excess bigint,
    alert_level string, log_time timestamp, alert_timestamp timestamp_ntz"""

# Minimum degrees above the threshold for a HIGH alert. A smaller excess is a WARNING.
HIGH_EXCESS_THRESHOLD = 5


def _excess(threshold_column: str) -> Column:
    return F.col("temperature").cast("bigint") - F.col(threshold_column)


def alert_level(threshold_column: str = "temperature_threshold") -> Column:
    """Return HIGH or WARNING if the temperature exceeds `threshold_column`, otherwise null."""
    return F.when(_excess(threshold_column) >= HIGH_EXCESS_THRESHOLD, "HIGH").when(
        _excess(threshold_column) > 0, "WARNING"
    )


def classify_alerts(readings: DataFrame) -> DataFrame:
    """Filter to readings above their temperature_threshold and add `excess` and `alert_level`."""
    alert_columns = {
        "excess": _excess("temperature_threshold"),
        "alert_level": alert_level(),
    }
    return readings.filter("temperature > temperature_threshold").withColumns(
        alert_columns
    )


def build_critical_alerts(readings: DataFrame, devices: KeyedTable) -> DataFrame:
    """Apply `classify_alerts` to a batch using the current device thresholds and add a local timestamp."""
    thresholds = devices.lookup(readings.select("record_key")).select(
        "record_key", "temperature_threshold"
    )
    alerts = classify_alerts(lookup_join(readings, thresholds, ["record_key"]))
    return alerts.withColumn("alert_timestamp", F.localtimestamp())


@job
def raise_critical_alerts(
    spark: SparkSession,
    source: str,
    devices: str,
    output: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Join readings to the device table by key and publish an alert for each one above the threshold.

    Pending device changes are merged first. Changes that arrive later apply only to later readings, and a
    reading whose device is not in the table yet produces no alert.
    """
    alert_sink = LoadFolder(spark, output, CRITICAL_ALERTS_SCHEMA)
    table = device_table(spark, f"{state}/devices")

    def merge_batch(batch: DataFrame, load_id: str) -> Report:
        return {"written": merge_device_changes(table, batch, load_id)}

    def publish_alerts(batch: DataFrame, load_id: str) -> Report:
        sync_devices()
        return {
            "alerts": alert_sink.append(build_critical_alerts(batch, table), load_id)
        }

    readings = TELEMETRY.stream(spark, source, run.pace).select(
        "record_key", "id", "temperature", "log_time"
    )
    changes = DEVICE_UPDATES.stream(spark, devices)
    with side_stream(
        changes, merge_batch, f"{state}/device_changes", run
    ) as sync_devices:
        return for_each_batch(readings, publish_alerts, state, run)


@query
def critical_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical-temperature topic: a classified alert per reading above its device's threshold."""
    scratch_dir = create_scratch_dir(spark)
    source = TELEMETRY.path(data_dir)
    devices = DEVICE_UPDATES.path(data_dir)
    raise_critical_alerts(
        spark, source, devices, scratch_dir / CRITICAL_TOPIC, scratch_dir / "state"
    )
    return read_output(spark, scratch_dir / CRITICAL_TOPIC, CRITICAL_ALERTS_SCHEMA)


def replay_alerts(telemetry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one alert per record that exceeded its device's threshold as of the record's log time."""
    readings = telemetry.select(
        *POSITION_COLUMNS, "record_key", "log_time", "temperature"
    )
    # Most readings are below their device's lowest-ever threshold, so filter them out to avoid sorting them.
    min_thresholds = with_size_stats(
        updates.groupBy("record_key").agg(
            F.min("temperature_threshold").alias("lowest")
        )
    )
    candidates = (
        lookup_join(readings, min_thresholds, ["record_key"])
        .filter("temperature > lowest")
        .drop("lowest")
    )
    joined = join_as_of(
        materialize(candidates),
        updates,
        "record_key",
        ["id", "temperature_threshold"],
        "device",
    )
    matched = joined.filter("device.id IS NOT NULL")
    return classify_alerts(
        matched.select(*readings.columns, "device.temperature_threshold")
    )


@query
def critical_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay critical alerts using each device's threshold as of the time of the reading."""
    return replay_alerts(
        TELEMETRY.load(spark, data_dir), DEVICE_UPDATES.load(spark, data_dir)
    )


def count_unmatched_readings(telemetry: DataFrame, updates: DataFrame) -> DataFrame:
    """Count records with no active device as of their log time, by key and `reason`."""
    readings = telemetry.filter("temperature IS NOT NULL").select(
        *POSITION_COLUMNS, "record_key", "log_time"
    )
    lifecycles = updates.groupBy("record_key").agg(
        F.min("log_time").alias("registered_at"),
        F.min(null_unless("log_time", F.isnull("id"))).alias("first_deleted_at"),
    )
    reason = (
        F.when(F.isnull("record_key"), "null_key")
        .when(F.isnull("registered_at"), "unknown_device")
        .when(F.col("log_time") < F.col("registered_at"), "not_yet_registered")
        .when(F.col("log_time") >= F.col("first_deleted_at"), "deleted")
    )
    classified = lookup_join(
        readings, with_size_stats(lifecycles), ["record_key"], "left"
    ).withColumn("reason", reason)
    candidates = materialize(
        classified.filter("reason IS NOT NULL").select(*readings.columns, "reason")
    )

    # Only readings after a delete need the as-of join, because the device may have been re-registered.
    since_delete = join_as_of(
        candidates.filter("reason = 'deleted'"), updates, "record_key", ["id"], "device"
    )
    while_deleted = since_delete.filter("device.id IS NULL").drop("device")
    unmatched = (
        candidates.filter("reason != 'deleted'").distinct().unionByName(while_deleted)
    )
    return unmatched.groupBy("record_key", "reason").agg(
        F.count("*").alias("readings"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )


@query
def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped by a streaming join to the device table, by key and reason."""
    return count_unmatched_readings(
        TELEMETRY.load(spark, data_dir), DEVICE_UPDATES.load(spark, data_dir)
    )
