"""Device alerts on raw topics: join Avro readings to an Avro device topic and publish classified Avro alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.contracts import Contract
from millrace.operators.serde import decode_messages
from millrace.operators.typed_records import as_record, from_record, reader_of_columns
from millrace.plans.catalog import job, query
from millrace.plans.devices.alerts import CRITICAL_TOPIC, build_critical_alerts
from millrace.plans.devices.master import device_table, merge_device_changes
from millrace.plans.schemas.bridges import encode_to_topic
from millrace.plans.schemas.readers import TELEMETRY_READERS
from millrace.sinks.folders import read_output
from millrace.sinks.registry import copy_registry, register_topic
from millrace.sources.datasets import (
    DEVICE_UPDATES,
    MESSAGES,
    SCHEMA_VERSIONS,
    TELEMETRY_TOPIC,
)
from millrace.sources.registry import SUBJECT_SUFFIX, load_registered_schemas
from millrace.storage import StoragePath, create_scratch_dir
from millrace.streaming.avro_topics import AvroSink, AvroSource
from millrace.streaming.runner import BACKLOG, Report, Run, side_stream

DEVICE_TOPIC = "devices"
DEVICE_RECORD_SCHEMA = """id bigint NOT NULL, serial string, firmware string, model string,
    temperature_threshold int, latitude double, longitude double"""
ALERT_RECORD_SCHEMA = """id bigint NOT NULL, temperature int NOT NULL, temperature_threshold int NOT NULL,
    excess bigint NOT NULL, alert_level string NOT NULL, alert_timestamp timestamp_ntz NOT NULL"""


@job
def publish_devices(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Publish the device changelog in order to the Avro topic `devices`. A null id becomes a tombstone.

    The device schema is registered in the `registry` folder if it is missing.
    """
    register_topic(
        spark, registry, DEVICE_TOPIC, "Device", Contract.parse(DEVICE_RECORD_SCHEMA)
    )
    sink_args = (registry, topics, DEVICE_TOPIC, quarantine, state)
    return encode_to_topic(
        spark, source, DEVICE_UPDATES.schema, *sink_args, deletes="id IS NULL", run=run
    )


@job
def raise_avro_critical_alerts(
    spark: SparkSession,
    source: str,
    devices: str,
    registry: str,
    topics: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Join Avro readings by key to a table built from the Avro device topic and publish classified Avro alerts.

    `source` and `devices` are brokers or message folders. Pending device changes are merged first; later
    changes apply only to later readings. The alert schema is registered in the `registry` folder if it is
    missing.
    """
    alert_contract = Contract.parse(ALERT_RECORD_SCHEMA)
    table = device_table(spark, f"{state}/devices")
    register_topic(spark, registry, CRITICAL_TOPIC, "CriticalAlert", alert_contract)
    alert_sink = AvroSink(spark, topics, registry, CRITICAL_TOPIC)
    # Exclude the alert writer schema: alerts have the fields of a reading but must not be decoded as one.
    writer_filter = F.col("subject") != CRITICAL_TOPIC + SUBJECT_SUFFIX
    telemetry_reader = TELEMETRY_READERS[1]
    device_reader = reader_of_columns(Contract.parse(DEVICE_RECORD_SCHEMA))
    readings = AvroSource(
        spark,
        source,
        registry,
        TELEMETRY_TOPIC,
        telemetry_reader,
        quarantine,
        writers=writer_filter,
    )
    changes = AvroSource(
        spark,
        devices,
        registry,
        DEVICE_TOPIC,
        device_reader,
        quarantine,
        keeps_deletes=True,
    )

    def merge_batch(batch: DataFrame, load_id: str) -> Report:
        return {"written": merge_device_changes(table, batch, load_id)}

    def publish_alerts(batch: DataFrame, load_id: str) -> Report:
        sync_devices()
        alerts = build_critical_alerts(batch, table)
        return {
            "alerts": alert_sink.publish(
                alerts, as_record(alerts.select(*alert_contract.names)), load_id
            )
        }

    with side_stream(
        changes.messages(),
        changes.handling(merge_batch),
        f"{state}/device_changes",
        run,
    ) as sync_devices:
        return readings.relay(publish_alerts, state, run)


@query
def critical_alerts_avro_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate Avro alerts from raw readings and an Avro device topic, and return the decoded alerts."""
    scratch_dir = create_scratch_dir(spark)
    alert_contract = Contract.parse(ALERT_RECORD_SCHEMA)
    registry = copy_registry(
        spark, SCHEMA_VERSIONS.path(data_dir), scratch_dir / "registry"
    )
    paths = (registry, scratch_dir.path)
    devices = scratch_dir / DEVICE_TOPIC
    StoragePath(spark, devices).create()
    publish_devices(
        spark,
        DEVICE_UPDATES.path(data_dir),
        *paths,
        scratch_dir / "refused",
        scratch_dir / "publisher",
    )
    raise_avro_critical_alerts(
        spark,
        MESSAGES.path(data_dir),
        devices,
        *paths,
        scratch_dir / "bad",
        scratch_dir / "state",
    )
    messages = read_output(spark, scratch_dir / CRITICAL_TOPIC, MESSAGES.schema)
    decoded = decode_messages(
        messages,
        load_registered_schemas(spark, registry),
        reader_of_columns(alert_contract),
    )
    return decoded.select("record_key", "log_time", *from_record(alert_contract))
