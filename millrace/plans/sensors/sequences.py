"""Sensor alert sequences: throttling with a cooldown, and detection of heat followed by drought.

Late readings update earlier results, so the output does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.numbers import null_unless
from millrace.functions.times import MICROS, MINUTE, shift_time
from millrace.operators.asof import with_next_time
from millrace.operators.changelog import filter_new_rows
from millrace.operators.skew import lookup_join, filter_by_batch_keys
from millrace.operators.throttle import throttle
from millrace.plans.catalog import job, query
from millrace.plans.sensors.alerts import alert_type, is_dry, is_hot
from millrace.plans.sensors.monitors import stream_keyed_readings
from millrace.sinks.folders import LoadFolder
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import LOG_ORDER, POSITION_COLUMNS, SENSOR_READINGS
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

COOLDOWN = 30 * MINUTE
DROUGHT_WINDOW_SECONDS = 30 * MINUTE

# Cooldowns are tracked per sensor and alert type.
_ALERT_KEYS = ["sensor_id", "alert_type"]
_READING_SCHEMA = (
    "log_partition int, log_offset bigint, log_time timestamp, sensor_id string"
)
_ALERTS_SCHEMA = f"{_READING_SCHEMA}, alert_type string"
_FLAGGED_READINGS_SCHEMA = f"{_READING_SCHEMA}, hot boolean, dry boolean"


def sent_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `throttle_field_alerts`."""
    schema = "sensor_id string, alert_type string, sent_at timestamp, held_back bigint"
    return KeyedTable(spark, path, schema, [*_ALERT_KEYS, "sent_at"])


def _get_alerts_to_reprocess(
    history: LoadFolder, load_id: str, sent: DataFrame, cooldown_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `sent` alerts that a new load may invalidate, and all alerts to reprocess from that point on."""
    time_range = (
        history.extent(load_id).widened(before=cooldown_seconds * MICROS).onwards()
    )
    earliest = (
        history.read(load_id)
        .groupBy(*_ALERT_KEYS)
        .agg(F.min("log_time").alias("restart_at"))
    )
    recent = lookup_join(time_range.select(sent, "sent_at"), earliest, _ALERT_KEYS)
    stale = recent.filter(shift_time("sent_at", cooldown_seconds) > F.col("restart_at"))
    candidates = earliest.unionByName(
        stale.select(*_ALERT_KEYS, F.col("sent_at").alias("restart_at"))
    )
    restart_times = candidates.groupBy(*_ALERT_KEYS).agg(
        F.min("restart_at").alias("restart_at")
    )
    alerts = lookup_join(
        history.within(time_range), materialize(restart_times), _ALERT_KEYS
    )
    return stale, materialize(alerts.filter("log_time >= restart_at"))


@job
def throttle_field_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    cooldown_seconds: int = COOLDOWN,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of alerts to send, one per sensor, type and cooldown period, with suppressed alert counts.

    For each sensor and type in a batch, alerts are reprocessed from the cooldown period containing the batch's
    earliest alert. Without late data, that is only the current cooldown period.
    """
    history = LoadFolder(spark, f"{state}/alerts", _ALERTS_SCHEMA, along="log_time")
    sent = sent_alert_table(spark, output)

    def throttle_batch(batch: DataFrame, load_id: str) -> Report:
        history.append(
            filter_new_rows(batch.distinct(), history.near(batch), POSITION_COLUMNS),
            load_id,
        )
        stale = sent.read(before=load_id)
        alerts = history.read(load_id)
        if history.loads() != [load_id]:
            stale, alerts = _get_alerts_to_reprocess(
                history, load_id, stale, cooldown_seconds
            )
        return {
            "written": sent.replace(
                stale,
                throttle(alerts, _ALERT_KEYS, "log_time", cooldown_seconds),
                load_id,
            )
        }

    readings = stream_keyed_readings(spark, source, run).filter(is_hot() | is_dry())
    alerts = readings.select(
        *POSITION_COLUMNS, "log_time", "sensor_id", alert_type().alias("alert_type")
    )
    return for_each_batch(alerts, throttle_batch, state, run)


@query
def sensor_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent under a 30-minute cooldown, with the number of alerts each one suppressed."""
    scratch = create_scratch_dir(spark)
    throttle_field_alerts(
        spark, SENSOR_READINGS.path(data_dir), scratch / "sent", scratch / "state"
    )
    return sent_alert_table(spark, scratch / "sent").read()


def heat_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `follow_heat_to_drought`."""
    schema = """log_partition int, log_offset bigint, sensor_id string, hot_time timestamp,
        first_dry_time timestamp"""
    # The log position is already unique; adding hot_time to the key enables file skipping on time range reads.
    return KeyedTable(spark, path, schema, [*POSITION_COLUMNS, "hot_time"])


def with_first_dry_time(
    hot: DataFrame, dry: DataFrame, within_seconds: int = DROUGHT_WINDOW_SECONDS
) -> DataFrame:
    """Return each hot reading's `hot_time` and its sensor's `first_dry_time` in the next `within_seconds`, if any."""
    matched = with_next_time(
        hot, dry, ["sensor_id"], "log_time", "next_dry", ties=LOG_ORDER
    )
    first_dry_time = null_unless(
        "next_dry", F.col("next_dry") <= shift_time("log_time", within_seconds)
    )
    return matched.select(
        *POSITION_COLUMNS,
        "sensor_id",
        F.col("log_time").alias("hot_time"),
        first_dry_time.alias("first_dry_time"),
    )


@job
def follow_heat_to_drought(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    within_seconds: int = DROUGHT_WINDOW_SECONDS,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of hot readings, each matched to its sensor's first dry reading in the next `within_seconds`.

    A stream-stream join would pair every hot reading with every dry one in range. This uses a forward as-of join
    to find only the nearest, and reprocesses only the stored hot readings that a batch can affect.
    """
    table = heat_table(spark, output)
    window_micros = within_seconds * MICROS
    history = LoadFolder(
        spark, f"{state}/readings", _FLAGGED_READINGS_SCHEMA, along="log_time"
    )

    def update_matches(batch: DataFrame, load_id: str) -> Report:
        history.append(batch, load_id)
        time_range = history.extent(load_id).widened(before=window_micros)
        candidates = history.within(time_range.widened(after=window_micros))
        if history.loads() != [load_id]:
            candidates = materialize(
                filter_by_batch_keys(
                    candidates, history.read(load_id).select("sensor_id")
                )
            )
        hot = time_range.select(candidates, "log_time").filter("hot").drop("hot", "dry")
        dry = candidates.filter("dry")
        existing = time_range.select(
            table.read(load_id, keys=hot.select(*POSITION_COLUMNS)), "hot_time"
        )
        return {
            "written": table.replace(
                existing, with_first_dry_time(hot, dry, within_seconds), load_id
            )
        }

    readings = stream_keyed_readings(spark, source, run).filter(is_hot() | is_dry())
    flagged = readings.select(
        *POSITION_COLUMNS,
        "sensor_id",
        "log_time",
        is_hot().alias("hot"),
        is_dry().alias("dry"),
    )
    return for_each_batch(flagged, update_matches, state, run)


@query
def heat_followed_by_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hot reading with the time of the sensor's first dry reading in the next 30 minutes, if any."""
    scratch = create_scratch_dir(spark)
    follow_heat_to_drought(
        spark, SENSOR_READINGS.path(data_dir), scratch / "heat", scratch / "state"
    )
    return heat_table(spark, scratch / "heat").read()
