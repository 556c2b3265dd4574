"""Jobs that compact, repartition and archive topics, or route them to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import key_hash
from millrace.functions.numbers import null_unless, total
from millrace.functions.times import utc_date
from millrace.operators.changelog import latest_per_key, filter_new_rows
from millrace.operators.ordered import SegmentedWindow, row_number
from millrace.operators.transforms import routed_topic, table_name_column
from millrace.plans.catalog import job, query
from millrace.plans.sales.export import EXPORT_TOPIC, SOURCE_TOPIC
from millrace.plans.users.tables import TYPED_TABLE_TEMPLATE
from millrace.sinks.folders import read_output
from millrace.sources.broker import read_messages, stream_messages
from millrace.sources.datasets import MESSAGES, POSITION_COLUMNS
from millrace.sources.folders import read_folder
from millrace.storage import StoragePath, create_scratch_dir, write_rows
from millrace.streaming.runner import (
    BACKLOG,
    Report,
    Run,
    append_stream,
    observe_row_count,
    for_each_batch,
)

HASHED_MESSAGES_SCHEMA = f"{MESSAGES.schema}, key_hash int, new_partition int"
ROUND_ROBIN_MESSAGES_SCHEMA = f"{MESSAGES.schema}, new_partition int, new_offset bigint"
ROUTED_MESSAGES_SCHEMA = f"table_name string, routed_topic string, {MESSAGES.schema}"
ARCHIVED_MESSAGES_SCHEMA = f"{MESSAGES.schema}, log_date date"

_REPARTITION_COLUMNS = ("topic", "new_partition")
_ARCHIVE_PARTITION_COLUMNS = ("topic", "log_date")


@job
def compact_topics(spark: SparkSession, source: str, output: str) -> Report:
    """Write a compacted log that keeps only the latest message per key in each partition.

    Tombstones are retained so that consumers still see deletes. Messages with a null key are dropped.
    """
    keyed = read_messages(spark, source).filter("record_key IS NOT NULL")
    compacted = latest_per_key(
        keyed, ["topic", "log_partition", "record_key"], ["log_offset"]
    )
    return {"kept": write_rows(compacted.select(*keyed.columns), output)}


@query
def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all topics and return the latest message per key in each partition."""
    output = create_scratch_dir(spark).path
    compact_topics(spark, MESSAGES.path(data_dir), output)
    payload_hex = F.hex("payload").alias("payload_hex")
    compacted = read_output(spark, output, MESSAGES.schema)
    return compacted.select(
        "topic", "log_partition", "record_key", "log_offset", "log_time", payload_hex
    )


@job
def place_by_key(
    spark: SparkSession, source: str, output: str, partitions: int = 6
) -> Report:
    """Repartition records by key hash, matching the default producer partitioner.

    Records with a null key are hashed on their original partition and offset, so task retries are deterministic.
    """
    hashed = (
        read_messages(spark, source)
        .distinct()
        .withColumn("key_hash", key_hash("record_key"))
    )
    new_partition = F.pmod(
        F.coalesce("key_hash", F.hash(*POSITION_COLUMNS)), partitions
    )
    # Rebalance to write few files per new partition while still splitting large partitions across tasks.
    repartitioned = hashed.withColumn("new_partition", new_partition).hint(
        "rebalance", *_REPARTITION_COLUMNS
    )
    return {"placed": write_rows(repartitioned, output, _REPARTITION_COLUMNS)}


@query
def key_hash_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's key hash and assigned partition out of six. Both are null for unkeyed records."""
    output = create_scratch_dir(spark).path
    place_by_key(spark, MESSAGES.path(data_dir), output)
    new_partition = null_unless("new_partition", F.isnotnull("record_key")).alias(
        "new_partition"
    )
    repartitioned = read_output(
        spark, output, HASHED_MESSAGES_SCHEMA, _REPARTITION_COLUMNS
    )
    return repartitioned.select(
        "topic", *POSITION_COLUMNS, "record_key", "key_hash", new_partition
    )


@job
def place_in_turn(
    spark: SparkSession, source: str, output: str, partitions: int = 3
) -> Report:
    """Repartition each topic round-robin in timestamp order and assign contiguous offsets."""
    messages = read_messages(spark, source)
    topic_window = SegmentedWindow(messages, ["topic"], ["log_time", *POSITION_COLUMNS])
    row_index = F.col("number") - 1
    repartitioned = topic_window.scan(messages, number=row_number()).select(
        *messages.columns,
        (row_index % partitions).cast("int").alias("new_partition"),
        F.floor(row_index / partitions).alias("new_offset"),
    )
    return {"placed": write_rows(repartitioned, output, _REPARTITION_COLUMNS)}


@query
def round_robin_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's partition and offset after round-robin repartitioning into three partitions."""
    output = create_scratch_dir(spark).path
    place_in_turn(spark, MESSAGES.path(data_dir), output)
    repartitioned = read_output(
        spark, output, ROUND_ROBIN_MESSAGES_SCHEMA, _REPARTITION_COLUMNS
    )
    return repartitioned.select(
        "topic", *POSITION_COLUMNS, "new_partition", "new_offset"
    )


@job
def route_to_tables(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pattern: str = SOURCE_TOPIC,
    replacement: str = EXPORT_TOPIC,
    name_template: str = TYPED_TABLE_TEMPLATE,
    run: Run = BACKLOG,
) -> Report:
    """Rename the topics that match a pattern, and write each message unchanged to its topic's table."""
    routed = (
        stream_messages(spark, source, pace=run.pace)
        .withColumn("routed_topic", routed_topic("topic", pattern, replacement))
        .withColumn("table_name", table_name_column(name_template, "routed_topic"))
    )
    return append_stream(
        observe_row_count(routed, "routed"),
        output,
        state,
        run,
        partition_by=["table_name"],
    )


@query
def topic_routing_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered message with its routed topic and target table."""
    scratch_dir = create_scratch_dir(spark)
    route_to_tables(
        spark, MESSAGES.path(data_dir), scratch_dir / "tables", scratch_dir / "state"
    )
    payload_bytes = F.length("payload").alias("payload_bytes")
    routed = read_output(spark, scratch_dir / "tables", ROUTED_MESSAGES_SCHEMA)
    return routed.select(
        "table_name",
        "routed_topic",
        "topic",
        *POSITION_COLUMNS,
        "record_key",
        payload_bytes,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages written by `archive_topics`, including their log_date."""
    return read_output(
        spark, path, ARCHIVED_MESSAGES_SCHEMA, _ARCHIVE_PARTITION_COLUMNS
    )


def _read_archive_for_batch_dates(
    spark: SparkSession, path: str, batch: DataFrame
) -> DataFrame:
    """Read the archive partitions for the dates in `batch`, without listing files for other dates."""
    archive = StoragePath(spark, path)
    partition_dirs = []
    if topic_dirs := list(archive):
        dates = batch.select(F.col("log_date").cast("string")).distinct().collect()
        candidate_dirs = (
            f"{topic}/log_date={day}" for topic in topic_dirs for (day,) in dates
        )
        partition_dirs = [
            directory for directory in candidate_dirs if directory in archive
        ]
    return read_folder(
        spark, path, ARCHIVED_MESSAGES_SCHEMA, only=partition_dirs
    ).fillna({"topic": ""})


@job
def archive_topics(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Write deduplicated records to an archive partitioned by topic and UTC date.

    Each batch appends only the records missing from its date partitions. This drops duplicates however late
    they arrive, and makes it safe to retry a partially written batch.
    """
    sort_columns = (*_ARCHIVE_PARTITION_COLUMNS, *POSITION_COLUMNS)

    def archive_batch(batch: DataFrame, load: str) -> Report:
        new_rows = filter_new_rows(
            batch.distinct(),
            _read_archive_for_batch_dates(spark, output, batch),
            ["topic", *POSITION_COLUMNS],
        )
        sorted_rows = new_rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return {
            "archived": write_rows(
                sorted_rows, output, _ARCHIVE_PARTITION_COLUMNS, mode="append"
            )
        }

    messages = stream_messages(spark, source, pace=run.pace)
    return for_each_batch(
        messages.withColumn("log_date", utc_date("log_time")), archive_batch, state, run
    )


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Summarize record counts, offset ranges, payload bytes and header counts per topic, date and partition."""
    return archive.groupBy(*_ARCHIVE_PARTITION_COLUMNS, "log_partition").agg(
        F.count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        total(F.length("payload")).alias("payload_bytes"),
        total(F.array_size("headers")).alias("header_count"),
    )


@query
def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics and return the manifest, with one row per topic, UTC date and partition."""
    scratch_dir = create_scratch_dir(spark)
    archive_topics(
        spark, MESSAGES.path(data_dir), scratch_dir / "archive", scratch_dir / "state"
    )
    return build_archive_manifest(read_archive(spark, scratch_dir / "archive"))
