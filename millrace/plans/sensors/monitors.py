"""Streaming monitors for field sensors: moving averages and inactivity detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.numbers import finite_or_null
from millrace.functions.times import HOUR, MICROS, MINUTE
from millrace.operators.extents import ValueRange
from millrace.plans.catalog import job, query
from millrace.sinks.folders import LoadFolder
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import SENSOR_READINGS
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import publish_changes
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch
from millrace.streaming.sessions import extend_sessions
from millrace.streaming.windows import aggregate_windows

AVERAGES_SLIDE_SECONDS = 15 * MINUTE
SILENCE_THRESHOLD_SECONDS = 6 * HOUR

_AVERAGED_COLUMNS = ("temperature", "humidity")


def stream_keyed_readings(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Stream the readings that have a non-null `sensor_id`."""
    return SENSOR_READINGS.stream(spark, source, run.pace).filter(
        "sensor_id IS NOT NULL"
    )


def averages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `keep_hopping_averages`."""
    schema = """sensor_id string, window_start timestamp, readings bigint, mean_temperature double,
        mean_humidity double"""
    return KeyedTable(spark, path, schema, ["sensor_id", "window_start"])


@job
def keep_hopping_averages(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    window_seconds: int = HOUR,
    step_seconds: int = AVERAGES_SLIDE_SECONDS,
    grace_seconds: int | None = None,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of per-sensor averages over hopping windows, by default one hour sliding every 15 minutes.

    Late readings are always accepted unless a grace period is set.
    """
    means = (
        F.avg(finite_or_null(name)).alias(f"mean_{name}") for name in _AVERAGED_COLUMNS
    )
    aggregations = [F.count("*").alias("readings"), *means]
    readings = stream_keyed_readings(spark, source, run).select(
        "sensor_id", "log_time", *_AVERAGED_COLUMNS
    )
    grace = run.grace(spark, state, grace_seconds)
    windows = aggregate_windows(
        readings, ["sensor_id"], aggregations, window_seconds, grace, step_seconds
    )
    return publish_changes(
        windows, state, run, table=averages_table(spark, output), grace=grace
    )


@query
def sensor_hopping_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean finite temperature and humidity over one-hour windows sliding every 15 minutes."""
    scratch = create_scratch_dir(spark)
    source = SENSOR_READINGS.path(data_dir)
    keep_hopping_averages(spark, source, scratch / "averages", scratch / "state")
    return averages_table(spark, scratch / "averages").read()


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `watch_for_silence`. `back_at` is null while the sensor is still inactive."""
    schema = "sensor_id string, last_seen timestamp, back_at timestamp"
    return KeyedTable(spark, path, schema, ["sensor_id", "last_seen"])


def find_session_gaps(sessions: DataFrame, cutoff_micros: int) -> DataFrame:
    """Return the gaps between each sensor's sessions, plus an open gap if its last session ended before the cutoff.

    `cutoff_micros` is in epoch microseconds. A sensor has at most one session per inactivity timeout interval,
    which bounds the size of each window partition.
    """
    back_at = F.lead("first_time").over(
        Window.partitionBy("sensor_id").orderBy("first_time")
    )
    gaps = sessions.select(
        "sensor_id", F.col("last_time").alias("last_seen"), back_at.alias("back_at")
    )
    return gaps.filter(
        F.isnotnull("back_at") | (F.unix_micros("last_seen") < cutoff_micros)
    )


@job
def watch_for_silence(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    silence_seconds: int = SILENCE_THRESHOLD_SECONDS,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of inactivity gaps, added once they exceed `silence_seconds` and closed when readings resume.

    The current time is the latest event time across all sensors. A late reading shortens or removes the gap it
    falls in. Each batch recomputes gaps for the sensors it contains and for those that have just timed out.
    """
    schema = "sensor_id string, first_time timestamp, last_time timestamp"
    sessions = KeyedTable(
        spark, f"{state}/activity", schema, ["sensor_id", "first_time"]
    )
    gaps_table = silence_table(spark, output)
    last_seen = LoadFolder(
        spark, f"{state}/signs", "sensor_id string, at timestamp", along="at"
    )

    def get_cutoff(load_ids: set[str]) -> int | None:
        max_times = (
            extent.greatest for extent in map(last_seen.extent, load_ids) if extent
        )
        return max(
            (time - silence_seconds * MICROS for time in max_times), default=None
        )

    def update_gaps(batch: DataFrame, load_id: str) -> Report:
        extend_sessions(sessions, batch, load_id, "sensor_id", silence_seconds)
        last_seen.append(
            batch.groupBy("sensor_id").agg(F.max("log_time").alias("at")), load_id
        )
        load_ids = set(last_seen.loads())
        sensor_ids = None
        previous_cutoff = get_cutoff(load_ids - {load_id})
        cutoff = get_cutoff(load_ids)
        if previous_cutoff is not None:
            affected = last_seen.read(load_id).union(
                last_seen.within(ValueRange(previous_cutoff, cutoff))
            )
            sensor_ids = materialize(affected.select("sensor_id").distinct())
        current_gaps = find_session_gaps(sessions.read(keys=sensor_ids), cutoff or 0)
        return {
            "written": gaps_table.replace(
                gaps_table.read(load_id, sensor_ids), current_gaps, load_id
            )
        }

    heartbeats = stream_keyed_readings(spark, source, run).select(
        "sensor_id", "log_time"
    )
    return for_each_batch(heartbeats, update_gaps, state, run)


@query
def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor inactivity gap longer than six hours, with the time readings resumed, if any."""
    scratch = create_scratch_dir(spark)
    watch_for_silence(
        spark, SENSOR_READINGS.path(data_dir), scratch / "silences", scratch / "state"
    )
    return silence_table(spark, scratch / "silences").read()
