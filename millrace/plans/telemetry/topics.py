"""Telemetry jobs that read and write raw topics, each as a single stream with no intermediate decoded copy.

`source` is a broker or a directory of messages, and `topics` is a broker or a directory of topics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, floor_time
from millrace.operators.changelog import latest_per_key
from millrace.plans.catalog import job, query
from millrace.plans.schemas.readers import TELEMETRY_READERS
from millrace.plans.telemetry.filters import HIGH_TEMPERATURE, HIGH_TOPIC, LOW_TOPIC
from millrace.plans.telemetry.windows import (
    MAXIMA_FLOOR,
    MAXIMA_GRACE,
    MAXIMA_TOPIC,
    compute_minute_maxima,
)
from millrace.sinks.folders import read_output
from millrace.sinks.topics import addressed, open_topic
from millrace.sources.datasets import MESSAGES, SCHEMA_VERSIONS, TELEMETRY_TOPIC
from millrace.sources.registry import SUBJECT_SUFFIX, earliest_version
from millrace.storage import create_scratch_dir
from millrace.streaming.avro_topics import AvroSink, AvroSource
from millrace.streaming.runner import BACKLOG, Report, Run

_SUBJECT = TELEMETRY_TOPIC + SUBJECT_SUFFIX


def _run_and_read_topic(
    spark: SparkSession, data_dir: str, run_job: Callable[..., Report], topic: str
) -> DataFrame:
    """Run a job from this module and return its output topic's messages with hex-encoded payloads."""
    scratch_dir = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    registry = SCHEMA_VERSIONS.path(data_dir)
    run_job(
        spark,
        source,
        registry,
        scratch_dir.path,
        scratch_dir / "quarantine",
        scratch_dir / "state",
    )
    return read_output(spark, scratch_dir / topic, MESSAGES.schema).withColumn(
        "payload_hex", F.hex("payload")
    )


@job
def forward_high_avro_readings(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    limit: int = HIGH_TEMPERATURE,
    run: Run = BACKLOG,
) -> Report:
    """Forward Avro readings at or above a temperature threshold, encoded with the latest telemetry schema."""
    reader_schema = TELEMETRY_READERS[3]
    is_telemetry = F.col("subject") == _SUBJECT
    readings = AvroSource(
        spark,
        source,
        registry,
        TELEMETRY_TOPIC,
        reader_schema,
        quarantine,
        writers=is_telemetry,
    )
    sink = AvroSink(spark, topics, registry, HIGH_TOPIC, _SUBJECT)
    record = F.struct(*(field.name for field in reader_schema))

    def publish_batch(batch: DataFrame, load_id: str) -> Report:
        return {
            "published": sink.publish(
                batch.filter(F.col("temperature") >= limit), record, load_id
            )
        }

    return readings.relay(publish_batch, state, run)


@query
def high_temperature_avro_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings of 30 degrees or more as Avro messages encoded with the latest telemetry schema."""
    messages = _run_and_read_topic(
        spark, data_dir, forward_high_avro_readings, HIGH_TOPIC
    )
    return messages.select("topic", "record_key", "log_time", "payload_hex")


@job
def publish_low_avro_readings(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    limit: int = HIGH_TEMPERATURE,
    run: Run = BACKLOG,
) -> Report:
    """Publish every keyed Avro update below a temperature threshold, preserving per-key ordering.

    Messages use the earliest telemetry schema, which every consumer can read. Tombstones are not forwarded.
    """
    updates = AvroSource(
        spark, source, registry, TELEMETRY_TOPIC, TELEMETRY_READERS[1], quarantine
    )
    sink = AvroSink(spark, topics, registry, LOW_TOPIC, _SUBJECT, earliest_version)
    is_low = F.isnotnull("record_key") & (F.col("temperature") < limit)

    def publish_batch(batch: DataFrame, load_id: str) -> Report:
        return {
            "published": sink.publish(
                batch.filter(is_low), F.struct("id", "temperature"), load_id
            )
        }

    return updates.relay(publish_batch, state, run)


@query
def low_temperature_avro_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyed raw updates below 30 degrees as Avro messages, with their output partition and offset."""
    return _run_and_read_topic(
        spark, data_dir, publish_low_avro_readings, LOW_TOPIC
    ).selectExpr(
        "record_key",
        "log_time",
        "payload_hex",
        "log_partition AS new_partition",
        "log_offset AS new_offset",
    )


@job
def publish_avro_minute_maxima(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    floor: int | None = MAXIMA_FLOOR,
    grace_seconds: int = MAXIMA_GRACE,
    run: Run = BACKLOG,
) -> Report:
    """Publish each key's per-minute maximum of Avro readings as text whenever a batch updates the window.

    The message timestamp is the window start. A broker sets its own timestamp, so a header also carries the start.
    """
    readings = AvroSource(
        spark, source, registry, TELEMETRY_TOPIC, TELEMETRY_READERS[1], quarantine
    )
    topic = open_topic(spark, topics, MAXIMA_TOPIC)
    grace = run.grace(spark, state, grace_seconds)
    message_columns = {
        "log_time": F.col("window_start"),
        "payload": F.expr("binary(string(max_temperature))"),
    }

    def publish_batch(maxima: DataFrame, load_id: str) -> int:
        messages = addressed(
            maxima, MAXIMA_TOPIC, window_start=F.unix_millis("window_start")
        )
        return topic.append(
            messages.withColumns(message_columns),
            load_id,
            order=["window_start", "record_key"],
        )

    return readings.aggregate(
        lambda df: compute_minute_maxima(df, floor, grace),
        publish_batch,
        state,
        run,
        grace,
    )


@query
def max_temperature_avro_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest text-encoded maximum published for each key and minute of the raw readings."""
    messages = _run_and_read_topic(
        spark, data_dir, publish_avro_minute_maxima, MAXIMA_TOPIC
    )
    window_start = floor_time("log_time", MINUTE).alias("window_start")
    maxima = messages.select("record_key", window_start, "payload_hex", "log_offset")
    return latest_per_key(maxima, ["record_key", "window_start"], ["log_offset"]).drop(
        "log_offset"
    )
