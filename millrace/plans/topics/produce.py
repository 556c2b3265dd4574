"""Producer jobs for text, JSON and Avro messages.

`topics` is a broker or a directory of topics. Passing a `load` name makes writes to a directory idempotent.
Brokers do not track loads, so a rerun sends the messages again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import cached
from millrace.functions.messages import (
    extract_schema_id,
    get_header_text,
    split_keyed_line,
)
from millrace.operators.ordered import SegmentedWindow, row_number
from millrace.operators.serde import encode_messages
from millrace.plans.catalog import job, query
from millrace.sinks.folders import Quarantine, accepted, load_name, read_output
from millrace.sinks.topics import (
    DEFAULT_PARTITIONS,
    TO_PARTITION,
    addressed,
    open_topic,
)
from millrace.sources.broker import read_messages
from millrace.sources.datasets import (
    CONSOLE_LINES,
    LOG_ORDER,
    MESSAGES,
    POSITION_COLUMNS,
    SCHEMA_VERSIONS,
    TELEMETRY,
    TELEMETRY_TOPIC,
)
from millrace.sources.folders import read_lines
from millrace.sources.registry import SUBJECT_SUFFIX, load_registered_schemas
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import Report

# The exact JSON payload format, and the client names that consumers use to identify the two producers.
JSON_READING_TEMPLATE = '{"id":%s, "temperature":%s}'
JSON_CLIENT = "java"
AVRO_CLIENT = "python"

PARTITIONERS = ("key_hash", "round_robin")

_IS_COMPLETE = "id IS NOT NULL AND temperature IS NOT NULL"


def _lines(
    spark: SparkSession, source: str, plain_text: bool, separator: str
) -> DataFrame:
    """Read numbered lines and split each on the first separator into `record_key` and `record_value`.

    A line without a separator becomes a value with a null key.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    lines = (
        read_lines(spark, source) if plain_text else CONSOLE_LINES.read(spark, source)
    )
    key, value = split_keyed_line("line_text", separator)
    return lines.withColumns(
        {"record_key": key, "record_value": F.coalesce(value, "line_text")}
    )


def _to_messages(lines: DataFrame, topic: str, **headers: object) -> DataFrame:
    message_columns = {
        "payload": F.col("record_value").cast("binary"),
        "log_time": F.current_timestamp(),
    }
    return addressed(lines, topic, **headers).withColumns(message_columns)


@job
def produce_lines(
    spark: SparkSession,
    source: str,
    topics: str,
    quarantine: str,
    topic: str = TELEMETRY_TOPIC,
    separator: str = ",",
    partitions: int = DEFAULT_PARTITIONS,
    plain_text: bool = False,
    load: str | None = None,
) -> Report:
    """Publish `key,value` lines to a topic and quarantine malformed lines.

    The source is a dataset of numbered lines unless `plain_text` is set. Each line's ID is sent as a header.
    """
    load = load_name(load)
    sink = open_topic(spark, topics, topic, partitions)
    lines = _lines(spark, source, plain_text, separator)
    validated = lines.withColumn(
        "reason", F.when(F.isnull("record_key"), "no_separator")
    )
    messages = _to_messages(accepted(validated), topic, line_id=F.col("line_id"))
    return {
        "delivered": sink.append(messages, load, order=["line_id"]),
        "refused": Quarantine(spark, quarantine, CONSOLE_LINES.schema).set_aside(
            validated, load
        ),
    }


@query
def console_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the console lines to a three-partition topic and read it back from the earliest offset."""
    scratch_dir = create_scratch_dir(spark)
    produce_lines(
        spark,
        CONSOLE_LINES.path(data_dir),
        scratch_dir.path,
        scratch_dir / "quarantine",
    )
    return read_messages(spark, scratch_dir / TELEMETRY_TOPIC).select(
        get_header_text("headers", "line_id").cast("bigint").alias("line_id"),
        "record_key",
        F.col("payload").cast("string").alias("record_value"),
        *POSITION_COLUMNS,
    )


@job
def produce_text(
    spark: SparkSession,
    source: str,
    topics: str,
    topic: str,
    client: str = AVRO_CLIENT,
    partitioner: str = PARTITIONERS[0],
    partitions: int = DEFAULT_PARTITIONS,
    separator: str = ",",
    plain_text: bool = False,
    load: str | None = None,
    keep_order: bool = True,
) -> Report:
    """Publish text lines with an optional key and a client header, partitioned by key_hash or round_robin.

    The key is the text before the first separator, if any. Only null lines are rejected. Round-robin
    assignment starts at partition 0. A directory sink stores each line's ID alongside its message.

    With `keep_order` on a broker, a single task sends all messages for a key (or for a partition, with
    round_robin). Otherwise all tasks send in parallel, and lines reach the same partitions in any order.
    """
    if partitioner not in PARTITIONERS:
        raise ValueError(f"the partitioner must be one of {', '.join(PARTITIONERS)}")
    load = load_name(load)
    sink = open_topic(spark, topics, topic, partitions, notes="line_id bigint")
    lines = _lines(spark, source, plain_text, separator)
    messages = _to_messages(
        lines.filter("record_value IS NOT NULL"), topic, client=client
    )
    if partitioner == "round_robin":
        numbered = SegmentedWindow(messages, ["topic"], ["line_id"]).scan(
            messages, number=row_number()
        )
        messages = numbered.withColumn(
            TO_PARTITION, ((F.col("number") - 1) % partitions).cast("int")
        )
    delivered_count = sink.append(
        messages, load, order=["line_id"], keep_order=keep_order
    )
    return {
        "delivered": delivered_count,
        "refused": lines.filter("line_text IS NULL").count(),
    }


@query
def text_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all console lines, keyed or not, to one topic per partitioner and return both topics' messages."""
    scratch_dir = create_scratch_dir(spark)

    def produce_and_read(partitioner: str) -> DataFrame:
        produce_text(
            spark,
            CONSOLE_LINES.path(data_dir),
            scratch_dir.path,
            partitioner,
            partitioner=partitioner,
        )
        has_fixed_partition = F.isnotnull("record_key") | F.lit(
            partitioner == "round_robin"
        )
        return read_output(
            spark, scratch_dir / partitioner, f"{MESSAGES.schema}, line_id bigint"
        ).select(
            F.lit(partitioner).alias("partitioner"),
            "line_id",
            "record_key",
            F.col("payload").cast("string").alias("record_value"),
            get_header_text("headers", "client").alias("client"),
            "log_partition",
            F.when(has_fixed_partition, F.col("log_partition")).alias(
                "fixed_partition"
            ),
            "log_offset",
        )

    return reduce(DataFrame.unionByName, map(produce_and_read, PARTITIONERS))


def _key_by_device(readings: DataFrame, topic: str, client: str) -> DataFrame:
    return addressed(readings, topic, client=client).withColumn(
        "record_key", F.col("id").cast("string")
    )


@job
def produce_json_readings(
    spark: SparkSession,
    source: str,
    topics: str,
    topic: str = TELEMETRY_TOPIC,
    client: str = JSON_CLIENT,
    load: str | None = None,
) -> Report:
    """Publish readings as JSON messages, rejecting those with a null id or temperature.

    `topics` is a broker or a directory of topics.
    """
    load = load_name(load)
    sink = open_topic(spark, topics, topic)
    if load in sink:
        return {"delivered": 0, "refused": 0}
    readings = TELEMETRY.read(spark, source).select(
        *LOG_ORDER, "id", "temperature", "log_time"
    )
    valid_readings = readings.filter(_IS_COMPLETE)
    # Concatenating the template fragments is several times faster than `format_string`.
    prefix, middle, suffix = map(F.lit, JSON_READING_TEMPLATE.split("%s"))
    payload = F.concat_ws("", prefix, "id", middle, "temperature", suffix).cast(
        "binary"
    )
    delivered_count = sink.append(
        _key_by_device(valid_readings, topic, client).withColumn("payload", payload),
        load,
    )
    return {"delivered": delivered_count, "refused": readings.count() - delivered_count}


@query
def json_telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as JSON and return the messages with their value and client header as strings."""
    topics_dir = create_scratch_dir(spark)
    produce_json_readings(spark, TELEMETRY.path(data_dir), topics_dir.path)
    return read_messages(spark, topics_dir / TELEMETRY_TOPIC).selectExpr(
        "topic",
        "record_key",
        "string(payload) AS record_value",
        "headers[0].header_key AS header_key",
        "string(headers[0].header_value) AS header_value",
        "log_time",
    )


@job
def produce_avro_readings(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    topic: str = TELEMETRY_TOPIC,
    client: str = AVRO_CLIENT,
    load: str | None = None,
) -> Report:
    """Publish each reading as Avro using the registered schema for its version. Schemas are not auto-registered.

    `topics` is a broker or a directory of topics.
    """
    load = load_name(load)
    sink = open_topic(spark, topics, topic)
    schemas = load_registered_schemas(spark, registry).filter(
        F.col("subject") == topic + SUBJECT_SUFFIX
    )
    encoded = encode_messages(
        TELEMETRY.read(spark, source),
        writers=schemas.withColumnRenamed("version_no", "schema_version"),
        on=["schema_version"],
        record=F.struct("id", "temperature", "humidity", "read_at"),
    )
    reject_reason = F.when(F.expr(_IS_COMPLETE), F.col("reason")).otherwise(
        "missing_field"
    )
    with cached(encoded.withColumn("reason", reject_reason)) as validated:
        return {
            "delivered": sink.append(
                _key_by_device(accepted(validated), topic, client), load
            ),
            "refused": Quarantine(spark, quarantine, TELEMETRY.schema).set_aside(
                validated, load
            ),
        }


@query
def avro_telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as framed Avro and return the messages with hex-encoded payloads."""
    scratch_dir = create_scratch_dir(spark)
    source = TELEMETRY.path(data_dir)
    registry = SCHEMA_VERSIONS.path(data_dir)
    produce_avro_readings(
        spark, source, registry, scratch_dir.path, scratch_dir / "quarantine"
    )
    return read_messages(spark, scratch_dir / TELEMETRY_TOPIC).select(
        "record_key",
        "log_time",
        extract_schema_id("payload").alias("schema_id"),
        F.hex("payload").alias("payload_hex"),
    )
