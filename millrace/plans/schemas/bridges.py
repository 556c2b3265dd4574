"""Bridges between Avro topics and typed folders, for jobs that do not read or write topics directly.

`renames` maps source field names to target field names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import cached
from millrace.operators.contracts import Contract
from millrace.operators.serde import (
    decode_messages,
    encode_with_schema,
    get_undecodable_messages,
)
from millrace.operators.typed_records import (
    STORABLE_MILLIS,
    as_record,
    from_record,
    reader_of_columns,
    refuse_far_times,
)
from millrace.plans.catalog import job, query
from millrace.plans.sales.export import (
    EXPORT_TOPIC,
    EXPORTED_SALES,
    SOURCE_TOPIC,
    export_sales,
    when_all_is_due,
)
from millrace.sinks.folders import LoadFolder, Quarantine, accepted, read_output
from millrace.sinks.topics import addressed, open_topic
from millrace.sources.broker import stream_messages
from millrace.sources.datasets import LOG_ORDER, MESSAGES, SALES_TABLE, SCHEMA_VERSIONS
from millrace.sources.folders import stream_folder
from millrace.sources.registry import (
    SUBJECT_SUFFIX,
    latest_version,
    load_registered_schemas,
)
from millrace.storage import StoragePath, create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

# Typed log columns that come from message metadata rather than from the payload.
_ENVELOPE_COLUMNS = (
    "log_offset",
    "log_partition",
    "log_time",
    "record_key",
    "schema_version",
)


@job
def decode_to_log(
    spark: SparkSession,
    source: str,
    registry: str,
    topic: str,
    fields: str,
    output: str,
    quarantine: str,
    state: str,
    renames: Mapping[str, str] | None = None,
    subject: str | None = None,
    run: Run = BACKLOG,
) -> Report:
    """Stream a registry-backed Avro topic into a typed log with `fields`, such as "id bigint, at timestamp".

    Only schemas under `subject` (default: the topic's subject) are accepted. Fields missing from the writer
    schema are null, as are all fields of a tombstone. Records with out-of-range timestamps are quarantined.
    """
    contract = Contract(
        tuple(
            field
            for field in Contract.parse(fields).fields
            if field.name not in _ENVELOPE_COLUMNS
        )
    )
    reader_schema = reader_of_columns(contract)
    matches_subject = F.col("subject") == (subject or topic + SUBJECT_SUFFIX)
    quarantine_sink = Quarantine(spark, quarantine, MESSAGES.schema)

    def decode_batch(batch: DataFrame, load: str) -> Report:
        decoded = decode_messages(
            batch,
            load_registered_schemas(spark, registry).filter(matches_subject),
            reader_schema,
        )
        with cached(
            refuse_far_times(decoded, contract, -STORABLE_MILLIS, STORABLE_MILLIS)
        ) as validated:
            rows = (
                validated.filter("status IN ('ok', 'deleted')")
                .withColumnRenamed("writer_version", "schema_version")
                .select(*_ENVELOPE_COLUMNS, *from_record(contract))
                .withColumnsRenamed(dict(renames or {}))
            )
            return {
                "decoded": LoadFolder(spark, output, rows.schema.toDDL()).append(
                    rows, load
                ),
                "quarantined": quarantine_sink.set_aside(
                    get_undecodable_messages(validated), load
                ),
            }

    StoragePath(spark, output).create()
    return for_each_batch(
        stream_messages(spark, source, [topic], run.pace), decode_batch, state, run
    )


@job
def encode_to_topic(
    spark: SparkSession,
    source: str,
    schema: str,
    registry: str,
    topics: str,
    topic: str,
    quarantine: str,
    state: str,
    subject: str | None = None,
    key: str = "record_key",
    time: str = "log_time",
    renames: Mapping[str, str] | None = None,
    order: Sequence[str] = (),
    deletes: str = "false",
    run: Run = BACKLOG,
) -> Report:
    """Stream rows from a typed folder and publish them as Avro using a subject's latest schema.

    `schema` declares the folder's columns; the `key` and `time` columns become the message key and timestamp.
    `topics` is a broker or a folder of topics, and `subject` defaults to the topic's subject. Messages are
    sorted by the `order` columns, which default to revision and log position (where present), then time.
    Rows matching the SQL predicate `deletes` are published as tombstones.
    """
    topic_sink = open_topic(spark, topics, topic)
    quarantine_sink = Quarantine(spark, quarantine, schema)
    envelope = {"record_key": F.col(key).cast("string"), "log_time": F.col(time)}
    rows = stream_folder(spark, source, schema, run.pace_in_order)
    order = order or [
        name for name in ("revision", *LOG_ORDER, time) if name in rows.columns
    ]
    record = as_record(rows, renames)
    has_value = ~F.expr(deletes).eqNullSafe(True)
    tombstone_overrides = {
        name: F.when(has_value, F.col(name)) for name in ("payload", "reason")
    }

    def encode_batch(batch: DataFrame, load: str) -> Report:
        writer_schema = latest_version(
            load_registered_schemas(spark, registry), subject or topic + SUBJECT_SUFFIX
        )
        with cached(
            encode_with_schema(batch, writer_schema, record).withColumns(
                tombstone_overrides
            )
        ) as encoded:
            messages = addressed(accepted(encoded), topic).withColumns(envelope)
            delivered_count = topic_sink.append(messages, load, [*order, "payload"])
            return {
                "delivered": delivered_count,
                "refused": quarantine_sink.set_aside(encoded, load),
            }

    return for_each_batch(rows, encode_batch, state, run)


@query
def sales_table_to_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's rows as Avro messages, keyed by category and timestamped with their poll time."""
    scratch_dir = create_scratch_dir(spark)
    now = when_all_is_due(SALES_TABLE.load(spark, data_dir))
    export_sales(
        spark,
        SALES_TABLE.path(data_dir),
        scratch_dir / "typed",
        scratch_dir / "exporter",
        now,
    )
    encode_to_topic(
        spark,
        source=scratch_dir / f"typed/{EXPORT_TOPIC}",
        schema=EXPORTED_SALES,
        registry=SCHEMA_VERSIONS.path(data_dir),
        topics=scratch_dir.path,
        topic=EXPORT_TOPIC,
        quarantine=scratch_dir / "refused",
        state=scratch_dir / "encoder",
        subject=SOURCE_TOPIC + SUBJECT_SUFFIX,
        time="poll_time",
        renames={"sold_ms": "timestamp"},
        order=["inserted_at"],
    )
    messages = read_output(spark, scratch_dir / EXPORT_TOPIC, MESSAGES.schema)
    return messages.select(
        "topic", "record_key", "log_time", F.hex("payload").alias("payload_hex")
    )
