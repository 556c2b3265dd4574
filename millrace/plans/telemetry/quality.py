"""Telemetry data quality: retry deduplication, per-key ordering, timestamp units and active device counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless
from millrace.functions.times import DAY, HOUR, MICROS, floor_time
from millrace.operators.changelog import filter_new_rows, records
from millrace.operators.ordered import SegmentedWindow, max_before
from millrace.plans.catalog import job, query
from millrace.sinks.folders import LoadFolder, read_output
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import POSITION_COLUMNS, TELEMETRY
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import publish_changes
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

# Fields sent by the producer. A retry duplicates all of them at a new offset.
MESSAGE_CONTENT_SCHEMA = """record_key string, log_time timestamp, schema_version int, id bigint, temperature int,
    humidity int, read_at bigint"""

# Sketches of 2 ** 14 buckets take at most 16 kB and have a standard error below 1%.
SKETCH_BITS = 14


@job
def remove_retries(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Deduplicate and append messages, regardless of how late their retries or redeliveries arrive."""
    sink = LoadFolder(spark, output, MESSAGE_CONTENT_SCHEMA, along="log_time")

    def append_new_messages(batch: DataFrame, load_id: str) -> Report:
        new_messages = filter_new_rows(
            batch.distinct(), sink.near(batch), batch.columns
        )
        return {"messages": sink.append(new_messages, load_id)}

    messages = TELEMETRY.stream(spark, source, run.pace).drop(*POSITION_COLUMNS)
    return for_each_batch(messages, append_new_messages, state, run)


@query
def telemetry_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return telemetry with duplicates from producer retries and redeliveries removed."""
    scratch_dir = create_scratch_dir(spark)
    remove_retries(
        spark, TELEMETRY.path(data_dir), scratch_dir / "messages", scratch_dir / "state"
    )
    return read_output(spark, scratch_dir / "messages", MESSAGE_CONTENT_SCHEMA)


def audit_key_order(telemetry: DataFrame) -> DataFrame:
    """Count records, partitions, out-of-order timestamps and ID mismatches per key, and report the maximum delay."""
    is_key_mismatch = (F.col("id").cast("string") != F.col("record_key")).alias(
        "is_foreign"
    )
    keyed = telemetry.filter("record_key IS NOT NULL").select(
        *POSITION_COLUMNS, "record_key", "log_time", is_key_mismatch
    )
    offset_window = SegmentedWindow(
        keyed, ["record_key", "log_partition"], ["log_offset"]
    )
    with_max_time = offset_window.scan(keyed, latest=max_before(F.col("log_time")))
    delay_micros = F.unix_micros("latest") - F.unix_micros("log_time")
    partition_stats = with_max_time.groupBy("record_key", "log_partition").agg(
        F.count("*").alias("records"),
        F.count_if(delay_micros > 0).alias("out_of_order"),
        F.max(F.greatest(delay_micros, F.lit(0))).alias("delay"),
        F.count_if("is_foreign").alias("wrong_key"),
    )
    return partition_stats.groupBy("record_key").agg(
        F.sum("records").alias("records"),
        F.count("*").cast("int").alias("partition_count"),
        F.sum("out_of_order").alias("out_of_order"),
        F.expr("max(delay) div 1000").alias("worst_delay_ms"),
        F.sum("wrong_key").alias("wrong_key"),
    )


@query
def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ordering issues per key: multiple partitions, out-of-order timestamps and mismatched device IDs."""
    return audit_key_order(TELEMETRY.load(spark, data_dir))


def audit_clock_units(telemetry: DataFrame, tolerance_seconds: int = DAY) -> DataFrame:
    """Count each device's `read_at` values that are near the log time as epoch milliseconds, seconds or neither.

    The default tolerance covers any time zone offset.
    """

    def is_near_log_time(micros_per_unit: int) -> Column:
        log_micros = F.unix_micros("log_time")
        tolerance = tolerance_seconds * MICROS
        return F.try_multiply("read_at", F.lit(micros_per_unit)).between(
            log_micros - tolerance, log_micros + tolerance
        )

    unit = F.when(is_near_log_time(1000), "millis").when(
        is_near_log_time(MICROS), "seconds"
    )
    timestamped = telemetry.filter("id IS NOT NULL AND read_at IS NOT NULL")
    classified = records(timestamped, "id", "log_time", unit.alias("unit"))
    return classified.groupBy("id").agg(
        F.count_if(F.col("unit") == "millis").alias("as_millis"),
        F.count_if(F.col("unit") == "seconds").alias("as_seconds"),
        F.count_if(F.isnull("unit")).alias("unexplained"),
        F.max(null_unless("log_time", F.col("unit") == "seconds")).alias(
            "last_seconds_time"
        ),
    )


@query
def read_at_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's `read_at` values by inferred unit: milliseconds, seconds or unknown."""
    return audit_clock_units(TELEMETRY.load(spark, data_dir))


def sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `sketch_active_devices`."""
    return KeyedTable(
        spark, path, "hour_start timestamp, devices binary", ["hour_start"]
    )


@job
def sketch_active_devices(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Maintain one HyperLogLog sketch of active devices per UTC hour, accepting arbitrarily late data."""
    readings = TELEMETRY.stream(spark, source, run.pace).filter("id IS NOT NULL")
    hourly_groups = readings.groupBy(floor_time("log_time", HOUR).alias("hour_start"))
    sketches = hourly_groups.agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("devices"))
    return publish_changes(sketches, state, run, table=sketch_table(spark, output))


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct device counts per hour, per day and overall using only the hourly sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices")

    def roll_up(period_seconds: int, grain: str) -> DataFrame:
        counts = sketches.groupBy(
            floor_time("hour_start", period_seconds).alias("period_start")
        ).agg(estimate)
        return counts.select(F.lit(grain).alias("grain"), "*")

    overall = sketches.agg(F.lit("all").alias("grain"), estimate)
    return (
        roll_up(HOUR, "hour")
        .unionByName(roll_up(DAY, "day"))
        .unionByName(overall, allowMissingColumns=True)
    )


@query
def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active devices per UTC hour, per UTC day and overall."""
    scratch_dir = create_scratch_dir(spark)
    source = TELEMETRY.path(data_dir)
    sketch_active_devices(
        spark, source, scratch_dir / "sketches", scratch_dir / "state"
    )
    return active_devices(sketch_table(spark, scratch_dir / "sketches").read())
