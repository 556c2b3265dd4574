"""Generate heat and drought alerts from typed readings or raw messages, and store them as documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.avro_binary import ReaderField
from millrace.functions.numbers import exceeds
from millrace.functions.times import utc_date
from millrace.operators.serde import decode_messages
from millrace.plans.catalog import job, query
from millrace.plans.schemas.readers import SENSOR_READER
from millrace.plans.schemas.topic_tables import sink_topic_to_documents
from millrace.sinks.documents import FolderCollection, open_collection
from millrace.sinks.folders import read_output
from millrace.sources.datasets import (
    MESSAGES,
    POSITION_COLUMNS,
    SCHEMA_VERSIONS,
    SENSOR_READINGS,
    SENSOR_TOPIC,
    Dataset,
)
from millrace.sources.registry import load_registered_schemas
from millrace.storage import StoragePath, create_scratch_dir
from millrace.streaming.avro_topics import AvroSink, AvroSource
from millrace.streaming.runner import (
    BACKLOG,
    Report,
    Run,
    append_stream,
    observe_row_count,
    for_each_batch,
)

# Readings above this temperature or below this humidity trigger an alert.
MAX_TEMPERATURE = 35
MIN_HUMIDITY = 20
# Alert types and their messages. Consumers of the alert topic expect these exact strings.
HEAT, DROUGHT = "HIGH_TEMPERATURE", "LOW_HUMIDITY"
ALERT_DETAILS = {HEAT: "Temperature exceed 35ºC", DROUGHT: "humidity below 20%"}

ALERT_TOPIC = Dataset(
    "sensor-alerts",
    """log_partition int, log_offset bigint, log_time timestamp, record_key string, sensor_id string,
    alert_type string, details string, alert_ms bigint""",
)
ALERT_READER_FIELDS = (
    ReaderField("sensor_id", "string"),
    ReaderField("alert_type", "string"),
    ReaderField("details", "string"),
    ReaderField("timestamp", "long"),
)
ALERT_COLLECTION = "sensor_alerts"
ALERT_DOCUMENTS_SCHEMA = """log_partition int, log_offset bigint, document_id string, sensor_id string,
    alert_type string, details string, alert_ms bigint"""


def is_hot() -> Column:
    """Return a predicate for temperatures above `MAX_TEMPERATURE`. Null and NaN never match."""
    return exceeds("temperature", MAX_TEMPERATURE)


def is_dry() -> Column:
    """Return a predicate for humidity below `MIN_HUMIDITY`. Null and NaN never match."""
    return F.col("humidity") < MIN_HUMIDITY


def alert_type() -> Column:
    """Return a reading's alert type, or null if it has none. Heat takes precedence when both apply."""
    return F.when(is_hot(), HEAT).when(is_dry(), DROUGHT)


def build_sensor_alerts(readings: DataFrame) -> DataFrame:
    """Filter to readings that breach a threshold and add `alert_type`, `details` and `alert_ms` (processing time)."""
    return readings.filter(is_hot() | is_dry()).withColumns(
        {
            "alert_type": alert_type(),
            "details": F.when(is_hot(), ALERT_DETAILS[HEAT]).otherwise(
                ALERT_DETAILS[DROUGHT]
            ),
            "alert_ms": F.unix_millis(F.current_timestamp()),
        }
    )


@job
def raise_field_alerts(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Publish an alert, keyed by sensor, for every reading that is too hot or too dry."""
    alerts = build_sensor_alerts(
        SENSOR_READINGS.stream(spark, source, run.pace)
    ).selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "sensor_id AS record_key",
        "sensor_id",
        "alert_type",
        "details",
        "alert_ms",
    )
    return append_stream(observe_row_count(alerts, "alerts"), output, state, run)


@query
def farm_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published alerts, one per delivered reading above 35 degrees or below 20 percent humidity."""
    scratch = create_scratch_dir(spark)
    raise_field_alerts(
        spark,
        SENSOR_READINGS.path(data_dir),
        scratch / ALERT_TOPIC.name,
        scratch / "state",
    )
    alerts = read_output(spark, scratch / ALERT_TOPIC.name, ALERT_TOPIC.schema)
    return alerts.select("sensor_id", "alert_type", "details", "log_time", "alert_ms")


@job
def store_alert_documents(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Consume the alert topic and store one document per alerting record, keyed by partition and offset.

    `output` is a directory or a MongoDB collection URI.
    """
    collection = open_collection(spark, output, ALERT_DOCUMENTS_SCHEMA)

    def sink_batch(batch: DataFrame, load_id: str) -> Report:
        documents = batch.withColumn("document_id", F.concat_ws(":", *POSITION_COLUMNS))
        return {"documents": collection.insert(documents, load_id)}

    alerts = ALERT_TOPIC.stream(spark, source, run.pace)
    alerts_with_date = alerts.withColumn("log_date", utc_date("log_time")).drop(
        "log_time", "record_key"
    )
    return for_each_batch(alerts_with_date, sink_batch, state, run)


@query
def sensor_alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sensor alerts, load the alert topic into a collection, and return the documents."""
    scratch = create_scratch_dir(spark)
    raise_field_alerts(
        spark,
        SENSOR_READINGS.path(data_dir),
        scratch / ALERT_TOPIC.name,
        scratch / "alerter",
    )
    store_alert_documents(
        spark,
        scratch / ALERT_TOPIC.name,
        scratch / ALERT_COLLECTION,
        scratch / "storer",
    )
    return (
        FolderCollection(spark, scratch / ALERT_COLLECTION, ALERT_DOCUMENTS_SCHEMA)
        .read()
        .drop("log_date")
    )


@job
def raise_avro_field_alerts(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Decode raw sensor readings and publish their alerts as Avro using the alert topic's latest schema.

    `topics` is a broker or a directory of topics. Undecodable input is quarantined. An alert that cannot be
    serialized fails the job instead, because that indicates a registry problem that would block every alert.
    """
    alert_sink = AvroSink(spark, topics, registry, ALERT_TOPIC.name)
    record = F.struct(
        "sensor_id", "alert_type", "details", F.col("alert_ms").alias("timestamp")
    )

    def publish_alerts(batch: DataFrame, load_id: str) -> Report:
        return {
            "alerts": alert_sink.publish(build_sensor_alerts(batch), record, load_id)
        }

    sensor_source = AvroSource(
        spark, source, registry, SENSOR_TOPIC, SENSOR_READER, quarantine
    )
    return sensor_source.relay(publish_alerts, state, run)


@query
def sensor_alerts_avro_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Avro alerts from the raw sensor readings and return the decoded alerts."""
    scratch = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    registry = SCHEMA_VERSIONS.path(data_dir)
    raise_avro_field_alerts(
        spark, source, registry, scratch.path, scratch / "quarantine", scratch / "state"
    )
    messages = read_output(spark, scratch / ALERT_TOPIC.name, MESSAGES.schema)
    alerts = decode_messages(
        messages, load_registered_schemas(spark, registry), ALERT_READER_FIELDS
    )
    return alerts.select("record_key", "log_time", "record.*").withColumnRenamed(
        "timestamp", "alert_ms"
    )


@query
def avro_alerts_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Avro alerts from the raw sensor readings, load them into a collection, and return the documents."""
    scratch = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    registry = SCHEMA_VERSIONS.path(data_dir)
    topic_path = scratch / ALERT_TOPIC.name
    collection = scratch / ALERT_COLLECTION
    quarantine = scratch / "quarantine"
    StoragePath(spark, topic_path).create()
    raise_avro_field_alerts(
        spark, source, registry, scratch.path, quarantine, scratch / "alerter"
    )
    sink_topic_to_documents(
        spark,
        topic_path,
        registry,
        ALERT_TOPIC.name,
        collection,
        quarantine,
        scratch / "storer",
    )
    fields = ", ".join(
        f"{field.name} {field.sql_type}" for field in ALERT_READER_FIELDS
    )
    documents = FolderCollection(
        spark, collection, f"document_id string, {fields}"
    ).read()
    return documents.drop("log_date").withColumnRenamed("timestamp", "alert_ms")
