"""Windowed telemetry aggregations: per-minute maxima and activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY, MINUTE, floor_time
from millrace.operators.lateness import flag_late
from millrace.plans.catalog import job, query
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import POSITION_COLUMNS, TELEMETRY
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import ChangelogTopic, publish_changes
from millrace.streaming.grace import GracePeriod
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch
from millrace.streaming.sessions import extend_sessions
from millrace.streaming.windows import aggregate_windows

MAXIMA_TOPIC = "temperature-telemetry-max"
# Maxima have a lower bound of 0, and each one-minute window accepts late data until 24 hours after its start.
MAXIMA_FLOOR = 0
MAXIMA_GRACE = DAY - MINUTE
SESSION_GAP = 5 * MINUTE


def select_keyed_readings(telemetry: DataFrame) -> DataFrame:
    """Select log position, key, time and temperature from rows with a non-null key and temperature."""
    valid_readings = telemetry.filter(
        "record_key IS NOT NULL AND temperature IS NOT NULL"
    )
    return valid_readings.select(
        *POSITION_COLUMNS, "record_key", "log_time", "temperature"
    )


def compute_minute_maxima(
    telemetry: DataFrame,
    floor: int | None = MAXIMA_FLOOR,
    grace: GracePeriod | None = None,
) -> DataFrame:
    """Compute the maximum temperature per key and minute, bounded below by `floor`, for a batch or stream."""
    max_temperature = F.greatest(F.max("temperature"), F.lit(floor)).alias(
        "max_temperature"
    )
    readings = select_keyed_readings(telemetry).drop(*POSITION_COLUMNS)
    return aggregate_windows(readings, ["record_key"], [max_temperature], MINUTE, grace)


def maxima_topic(spark: SparkSession, path: str) -> ChangelogTopic:
    """Return the changelog topic written by `publish_minute_maxima`."""
    schema = "record_key string, window_start timestamp, max_temperature string"
    return ChangelogTopic(spark, path, schema, ["record_key", "window_start"])


@job
def publish_minute_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    floor: int | None = MAXIMA_FLOOR,
    grace_seconds: int = MAXIMA_GRACE,
    run: Run = BACKLOG,
) -> Report:
    """Publish each key's per-minute maximum as text on every update, without waiting for the window to close."""
    grace = run.grace(spark, state, grace_seconds)
    maxima = compute_minute_maxima(
        TELEMETRY.stream(spark, source, run.pace), floor, grace
    )
    text_maxima = maxima.select(
        "record_key", "window_start", F.col("max_temperature").cast("string")
    )
    return publish_changes(
        text_maxima, state, run, topic=maxima_topic(spark, output), grace=grace
    )


@query
def max_temperature_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published maximum per key and minute, with a lower bound of 0."""
    scratch_dir = create_scratch_dir(spark)
    source = TELEMETRY.path(data_dir)
    publish_minute_maxima(
        spark, source, scratch_dir / MAXIMA_TOPIC, scratch_dir / "state"
    )
    return maxima_topic(spark, scratch_dir / MAXIMA_TOPIC).last_published()


def replay_minute_maxima(
    telemetry: DataFrame,
    floor: int | None = MAXIMA_FLOOR,
    grace_seconds: int = MAXIMA_GRACE,
) -> DataFrame:
    """Aggregate like `compute_minute_maxima`, but exclude and count readings that missed the grace period."""
    flagged = flag_late(
        select_keyed_readings(telemetry), MINUTE, late=grace_seconds
    ).distinct()
    return flagged.groupBy(
        "record_key", floor_time("log_time", MINUTE).alias("window_start")
    ).agg(
        F.max(F.when(~F.col("late"), F.greatest("temperature", F.lit(floor)))).alias(
            "max_temperature"
        ),
        F.count_if(~F.col("late")).alias("accepted"),
        F.count_if("late").alias("expired"),
    )


@query
def max_temperature_grace_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maxima a record-by-record log replay would produce, with accepted and expired reading counts."""
    return replay_minute_maxima(TELEMETRY.load(spark, data_dir))


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `keep_activity_sessions`."""
    schema = """record_key string, first_time timestamp, last_time timestamp, readings bigint,
        max_temperature int"""
    return KeyedTable(spark, path, schema, ["record_key", "first_time"])


@job
def keep_activity_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    gap_seconds: int = SESSION_GAP,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of sessions per key, including open ones. A late reading may merge two sessions."""
    table = session_table(spark, output)
    aggregations = {"readings": F.sum, "max_temperature": F.max}

    def update_sessions(batch: DataFrame, load_id: str) -> Report:
        return {
            "written": extend_sessions(
                table, batch, load_id, "record_key", gap_seconds, **aggregations
            )
        }

    readings = select_keyed_readings(TELEMETRY.stream(spark, source, run.pace))
    events = readings.selectExpr(
        "record_key", "log_time", "1L AS readings", "temperature AS max_temperature"
    )
    return for_each_batch(events, update_sessions, state, run)


@query
def device_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's sessions, split on inactivity gaps longer than five minutes."""
    scratch_dir = create_scratch_dir(spark)
    keep_activity_sessions(
        spark, TELEMETRY.path(data_dir), scratch_dir / "sessions", scratch_dir / "state"
    )
    return session_table(spark, scratch_dir / "sessions").read()
