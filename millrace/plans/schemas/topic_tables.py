"""Stream Avro topics into tables and collections whose schemas come from the schema registry.

Tables are deduplicated by log position (partition and offset), and the position columns precede the record fields.
Spark column names are case-insensitive, so a field whose name collides with an existing column is stored as
`name#index`, such as `ID#3` alongside `id`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from functools import cache, reduce
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.frames import cached, materialize, empty_dataframe
from millrace.functions.avro_binary import ReaderField
from millrace.functions.messages import extract_schema_id
from millrace.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS, utc_date
from millrace.operators.changelog import earliest_per_key, filter_new_rows
from millrace.operators.contracts import Contract, Field
from millrace.operators.serde import decode_messages, get_undecodable_messages
from millrace.operators.skew import lookup_join, filter_by_batch_keys
from millrace.operators.typed_records import (
    STORABLE_MILLIS,
    columns_of_schema,
    from_record,
    reader_of_columns,
    reader_of_schema,
    refuse_far_times,
)
from millrace.plans.catalog import job, query
from millrace.plans.users.tables import USERS_TOPIC
from millrace.sinks.documents import open_collection
from millrace.sinks.folders import LoadFolder, Quarantine
from millrace.sinks.tables import Table, open_table
from millrace.sources.broker import stream_messages
from millrace.sources.database import is_database
from millrace.sources.datasets import (
    MESSAGES,
    POSITION_COLUMNS,
    SCHEMA_VERSIONS,
    TELEMETRY_TOPIC,
)
from millrace.sources.registry import (
    SUBJECT_SUFFIX,
    latest_versions,
    load_registered_schemas,
    subject_for_topic,
)
from millrace.storage import create_scratch_dir, write_rows
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

COLUMN_DESCRIPTIONS_SCHEMA = """topic string, column_name string, column_no int, column_type string,
    nullable boolean, filled_rows bigint"""
EVOLVED_TABLES_SCHEMA = """topic string, log_partition int, log_offset bigint, registertime bigint, userid string,
    regionid string, gender string, id bigint, temperature int, humidity int, read_at timestamp_ntz"""

_POSITION_CONTRACT = Contract(
    (Field("log_partition", "int", True), Field("log_offset", "bigint", True))
)
_DOCUMENT_CONTRACT = Contract(
    (Field("document_id", "string"), Field("log_date", "date"))
)
# Process topics concurrently, since a single small topic underutilizes the cluster.
_MAX_CONCURRENT_TOPICS = 64


def topic_table(spark: SparkSession, tables: str, topic: str) -> Table:
    """Open a topic's table in a directory of tables or a database."""
    name = topic if is_database(tables) else f"topic={quote(topic, safe='')}"
    return open_table(spark, tables, name, along="log_offset")


def _get_table_contract(table: Table) -> Contract:
    return table.definition if table.exists else _POSITION_CONTRACT


def _field_name(column: Field) -> str:
    return column.name.partition("#")[0]


def _record_columns(columns: Contract) -> Contract:
    """Return the contract without its two leading identifier columns."""
    return Contract(columns.fields[2:])


def _add_missing_fields(
    columns: Contract, fields: Contract, required: bool = False
) -> Contract:
    """Append missing fields as columns, nullable unless both `required` and `field.required` are true."""
    existing_names = set(map(_field_name, _record_columns(columns).fields))
    for field in (field for field in fields.fields if field.name not in existing_names):
        has_collision = field.name.lower() in map(str.lower, columns.names)
        name = f"{field.name}#{len(columns.fields)}" if has_collision else field.name
        columns = Contract(
            (
                *columns.fields,
                replace(field, name=name, required=required and field.required),
            )
        )
    return columns


def _decode_with_contract(
    messages: DataFrame,
    writer_schemas: DataFrame,
    columns: Contract,
    overrides: Sequence[ReaderField] = (),
) -> DataFrame:
    """Decode messages into a `record` struct of `columns`. Only fields in `overrides` are required or defaulted."""
    overrides_by_name = {field.name: field for field in overrides}
    reader_fields = [
        overrides_by_name.get(_field_name(column), optional)._replace(
            name=_field_name(column), type=optional.type
        )
        for column, optional in zip(columns.fields, reader_of_columns(columns))
    ]
    return decode_messages(messages, writer_schemas, reader_fields, names=columns.names)


def _insert_new_records(
    table: Table, decoded: DataFrame, quarantine_sink: Quarantine, load_id: str
) -> Counter:
    """Insert valid records that are not already in the table, and quarantine undecodable messages."""
    with cached(decoded):
        fields = from_record(_record_columns(table.definition))
        records = decoded.filter("status = 'ok'").select(*POSITION_COLUMNS, *fields)
        quarantined = quarantine_sink.set_aside(
            get_undecodable_messages(decoded), load_id
        )
        loaded = table.append(
            filter_new_rows(records, table.near(records), POSITION_COLUMNS), load_id
        )
        return Counter(loaded=loaded, quarantined=quarantined)


def _run_sinks_concurrently(
    spark: SparkSession, sink: Callable[[Row], Counter], targets: Sequence[Row]
) -> Report:
    """Run `sink` for each target in threads that inherit the current batch's context, and sum the counts."""
    report = Counter()
    thread_target = inheritable_thread_target(spark)(sink)
    with ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_TOPICS)
    ) as pool:
        for future in [
            pool.submit(copy_context().run, thread_target, target) for target in targets
        ]:
            report.update(future.result())
    return report


def _get_referenced_schemas(schemas: DataFrame, messages: DataFrame) -> list[Row]:
    """Return the registered schemas referenced by the messages, in ascending version order."""
    schema_ids = messages.select(extract_schema_id("payload").alias("schema_id"))
    return (
        filter_by_batch_keys(schemas, schema_ids)
        .orderBy("version_no", "schema_id")
        .collect()
    )


def _stage_by_schema_id(messages: DataFrame, latest: DataFrame) -> dict[int, str]:
    """Stage deduplicated messages partitioned by their topic's latest schema_id, and return the path for each ID.

    All topics are staged in a single pass.
    """
    with_subject = messages.withColumn("subject", subject_for_topic("topic"))
    deduped = (
        lookup_join(with_subject, latest.select("subject", "schema_id"), ["subject"])
        .drop("subject")
        .distinct()
    )
    staging_dir = create_scratch_dir(messages.sparkSession)
    write_rows(deduped, staging_dir.path, ["schema_id"])
    return {int(name.partition("=")[2]): staging_dir / name for name in staging_dir}


def _column_counts_folder(spark: SparkSession, tables: str) -> LoadFolder:
    """Open the folder of non-null counts per load and column, computed from each load's stored files."""
    return LoadFolder(spark, f"{tables}/column_counts", COLUMN_DESCRIPTIONS_SCHEMA)


def _describe_columns(topic: str, columns: Contract, df: DataFrame) -> DataFrame:
    descriptions = (
        F.struct(
            F.lit(topic).alias("topic"),
            F.lit(_field_name(column)).alias("column_name"),
            F.lit(ordinal).alias("column_no"),
            F.lit(column.type).alias("column_type"),
            F.lit(not column.required).alias("nullable"),
            F.count(column.name).alias("filled_rows"),
        )
        for ordinal, column in enumerate(columns.fields, start=1)
    )
    return df.agg(F.array(*descriptions).alias("columns")).select(F.inline("columns"))


@job
def sink_registered_topics(
    spark: SparkSession,
    source: str,
    registry: str,
    tables: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Stream every registered topic into a table in the `tables` directory, using the topic's latest schema.

    Only schemas registered under the topic's subject are accepted. Fields missing from an older writer schema
    take their default. Records with a timestamp outside the storable range are quarantined.
    """

    def sink_batch(batch: DataFrame, load_id: str) -> Report:
        schemas = materialize(load_registered_schemas(spark, registry))
        latest = latest_versions(schemas).filter("size(fields) > 0")
        staged_paths = _stage_by_schema_id(batch, latest)

        def sink(target: Row) -> Counter:
            topic = target.subject.removesuffix(SUBJECT_SUFFIX)
            schema_load_id = f"{load_id}-{target.schema_id}"
            table = topic_table(spark, tables, topic)
            fields = columns_of_schema(target.fields)
            table.admit(
                _add_missing_fields(
                    _get_table_contract(table), fields, required=not table.exists
                )
            )
            columns = _record_columns(table.definition)
            writer_schemas = schemas.filter(F.col("subject") == target.subject)
            messages = MESSAGES.read(spark, staged_paths[target.schema_id])
            decoded = _decode_with_contract(
                messages, writer_schemas, columns, reader_of_schema(target.fields)
            )
            validated = refuse_far_times(
                decoded, columns, -STORABLE_MILLIS, STORABLE_MILLIS
            )
            report = _insert_new_records(
                table,
                validated,
                Quarantine(spark, quarantine, MESSAGES.schema),
                schema_load_id,
            )
            column_counts = _describe_columns(
                topic, columns, table.storage().read(schema_load_id)
            )
            _column_counts_folder(spark, tables).append(column_counts, schema_load_id)
            return report

        # Collects only one row per table with messages in this batch.
        return _run_sinks_concurrently(
            spark,
            sink,
            latest.filter(F.col("schema_id").isin(list(staged_paths))).collect(),
        )

    return for_each_batch(
        stream_messages(spark, source, pace=run.pace), sink_batch, state, run
    )


def describe_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Return field metadata and non-null counts for every table written by `sink_registered_topics`."""
    counts = _column_counts_folder(spark, tables).read()
    return counts.groupBy(*counts.columns[:-1]).agg(
        F.sum("filled_rows").alias("filled_rows")
    )


@query
def topics_to_auto_created_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables from the registered topics and return their column metadata and non-null counts."""
    scratch = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    registry = SCHEMA_VERSIONS.path(data_dir)
    sink_registered_topics(
        spark,
        source,
        registry,
        scratch / "tables",
        scratch / "quarantine",
        scratch / "state",
    )
    return describe_tables(spark, scratch / "tables")


@job
def sink_topics_to_evolving_tables(
    spark: SparkSession,
    source: str,
    registry: str,
    topics: Sequence[str],
    tables: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Stream Avro topics into tables created from their first schema version, adding columns as new fields arrive.

    `tables` is a directory of tables or a JDBC URL. Only schemas registered under the topic's subject are
    accepted. Missing fields are null. Column types never change, so records with incompatible types are
    quarantined, as are those with a timestamp outside the years 1000 to 9999. Tombstones are ignored.
    """
    tables_by_subject = {
        topic + SUBJECT_SUFFIX: topic_table(spark, tables, topic) for topic in topics
    }

    def evolve_schema(table: Table, versions: Sequence[Row]) -> None:
        fields = (columns_of_schema(version.fields) for version in versions)
        table.admit(reduce(_add_missing_fields, fields, _get_table_contract(table)))

    def create_tables(schemas: DataFrame) -> list[Row]:
        topic_schemas = schemas.filter(F.col("subject").isin(*tables_by_subject))
        targets = earliest_per_key(topic_schemas, ["subject"], ["version_no"]).collect()
        for first_version in targets:
            evolve_schema(tables_by_subject[first_version.subject], [first_version])
        return targets

    def sink_batch(batch: DataFrame, load_id: str) -> Report:
        schemas = materialize(load_registered_schemas(spark, registry))
        targets = create_tables(schemas)
        deduped = materialize(
            batch.distinct().withColumn("subject", subject_for_topic("topic"))
        )

        def sink(target: Row) -> Counter:
            table = tables_by_subject[target.subject]
            matches_subject = F.col("subject") == target.subject
            evolve_schema(
                table,
                _get_referenced_schemas(
                    schemas.filter(matches_subject), deduped.filter(matches_subject)
                ),
            )
            columns = _record_columns(table.definition)
            decoded = _decode_with_contract(
                deduped.filter(matches_subject),
                schemas.filter(matches_subject),
                columns,
            )
            validated = refuse_far_times(
                decoded, columns, MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
            )
            quarantine_sink = Quarantine(spark, quarantine, MESSAGES.schema)
            return _insert_new_records(
                table, validated, quarantine_sink, f"{load_id}-{target.schema_id}"
            )

        report = _run_sinks_concurrently(spark, sink, targets)
        if unregistered := tables_by_subject.keys() - {
            target.subject for target in targets
        }:
            unregistered_messages = deduped.filter(F.col("subject").isin(*unregistered))
            report["quarantined"] += _quarantine_unregistered(
                unregistered_messages, quarantine, load_id
            )
        return report

    create_tables(load_registered_schemas(spark, registry))
    return for_each_batch(
        stream_messages(spark, source, topics, run.pace), sink_batch, state, run
    )


def _quarantine_unregistered(messages: DataFrame, quarantine: str, load_id: str) -> int:
    """Quarantine messages without a registered schema. Tombstones need no schema and are skipped."""
    reason = F.when(extract_schema_id("payload").isNull(), "bad_frame").otherwise(
        "unknown_schema"
    )
    quarantine_sink = Quarantine(messages.sparkSession, quarantine, MESSAGES.schema)
    return quarantine_sink.append(
        messages.filter("payload IS NOT NULL").withColumn("reason", reason), load_id
    )


@query
def avro_topics_to_evolving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw users and telemetry topics into tables with schema evolution and return their union."""
    scratch = create_scratch_dir(spark)
    topics = [USERS_TOPIC, TELEMETRY_TOPIC]
    sources = MESSAGES.path(data_dir), SCHEMA_VERSIONS.path(data_dir)
    sink_topics_to_evolving_tables(
        spark, *sources, topics, scratch / "tables", scratch / "bad", scratch / "state"
    )
    result = template = empty_dataframe(spark, EVOLVED_TABLES_SCHEMA)
    for topic in topics:
        if (table := topic_table(spark, scratch / "tables", topic)).exists:
            topic_df = table.read().withColumn("topic", F.lit(topic))
            common_cols = (
                F.col(name).try_cast(dtype)
                for name, dtype in template.dtypes
                if name in topic_df.columns
            )
            result = result.unionByName(
                topic_df.select(*common_cols), allowMissingColumns=True
            )
    return result


@job
def sink_topic_to_documents(
    spark: SparkSession,
    source: str,
    registry: str,
    topic: str,
    collection: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Store each record of an Avro topic as a document with the fields of its writer schema.

    `collection` is a directory or a MongoDB collection URI. The document ID is `topic:partition:offset`.
    """
    id_columns = (F.concat_ws(":", "topic", *POSITION_COLUMNS), utc_date("log_time"))
    get_collection = cache(
        lambda schema: open_collection(
            spark, collection, f"document_id string, {schema}"
        )
    )
    quarantine_sink = Quarantine(spark, quarantine, MESSAGES.schema)

    def sink_batch(batch: DataFrame, load_id: str) -> Report:
        schemas = materialize(
            load_registered_schemas(spark, registry).filter("size(fields) > 0")
        )
        writer_schemas = _get_referenced_schemas(schemas, batch)
        schema_id = extract_schema_id("payload")
        is_known = schema_id.isin(
            [writer.schema_id for writer in writer_schemas]
        ).eqNullSafe(True)
        report = Counter(
            documents=0,
            quarantined=_quarantine_unregistered(
                batch.filter(~is_known), quarantine, load_id
            ),
        )
        for writer in writer_schemas:
            fields = (
                Field(field.name, field.sql_type)
                for field in reader_of_schema(writer.fields)
            )
            columns = _record_columns(
                _add_missing_fields(_DOCUMENT_CONTRACT, Contract(tuple(fields)))
            )
            schema_load_id = f"{load_id}-{writer.schema_id}"
            messages = batch.filter(schema_id == writer.schema_id)
            with cached(_decode_with_contract(messages, schemas, columns)) as decoded:
                records = decoded.filter("status = 'ok'").select(
                    *id_columns, "record.*"
                )
                documents = records.toDF(*_DOCUMENT_CONTRACT.names, *columns.names)
                report["documents"] += get_collection(columns.schema).insert(
                    documents, schema_load_id
                )
                report["quarantined"] += quarantine_sink.set_aside(
                    get_undecodable_messages(decoded), schema_load_id
                )
        return report

    return for_each_batch(
        stream_messages(spark, source, [topic], run.pace), sink_batch, state, run
    )
