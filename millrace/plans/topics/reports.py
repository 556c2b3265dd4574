"""Reports on topic contents, producer clients, partition skew and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.messages import extract_schema_id, get_header_text
from millrace.functions.numbers import null_unless, total
from millrace.operators.changelog import records
from millrace.operators.ranking import prune_to_log_start, top_n_per_group
from millrace.plans.catalog import job, query
from millrace.sinks.keyed import KeyedTable
from millrace.sources.broker import stream_messages
from millrace.sources.datasets import (
    LOG_ORDER,
    MESSAGES,
    POSITION_COLUMNS,
    SCHEMA_VERSIONS,
)
from millrace.sources.registry import (
    latest_versions,
    load_registered_schemas,
    subject_for_topic,
)
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import publish_changes
from millrace.streaming.runner import BACKLOG, Report, Run

# A key is hot if its estimated share of the topic exceeds this threshold, so fewer than 100 keys can qualify.
# A sketch that tracks 3,000 keys has an error below 0.1% of the topic's row count.
HOT_KEY_SHARE_THRESHOLD = 0.015
NUM_CANDIDATE_KEYS = 100
MAX_TRACKED_KEYS = 3000


def get_first_records(messages: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` records of each topic in log order, with their rank in `place`."""
    candidates = prune_to_log_start(messages, limit, ["topic"])
    return top_n_per_group(
        records(candidates, "topic", "record_key", "payload"),
        ["topic"],
        LOG_ORDER,
        limit,
    )


@query
def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each topic."""
    first_records = get_first_records(MESSAGES.load(spark, data_dir))
    return first_records.select(
        "topic",
        "place",
        *POSITION_COLUMNS,
        "record_key",
        F.hex("payload").alias("payload_hex"),
    )


def describe_topics(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Summarize each topic's size and time range, plus the version and fields of its latest schema, if any."""
    deduped = records(
        messages, "topic", "log_time", F.isnull("payload").alias("is_delete")
    )
    topic_stats = deduped.groupBy("topic").agg(
        F.count_distinct("log_partition").cast("int").alias("partition_count"),
        F.count("*").alias("records"),
        F.count_if("is_delete").alias("delete_markers"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    latest_schemas = latest_versions(schemas).select(
        "subject",
        F.col("version_no").alias("latest_version"),
        F.array_join("fields.name", ",").alias("field_names"),
    )
    return topic_stats.join(
        latest_schemas, F.col("subject") == subject_for_topic("topic"), "left"
    ).drop("subject")


@query
def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic with its size, time range and latest schema fields."""
    schemas = load_registered_schemas(spark, SCHEMA_VERSIONS.path(data_dir))
    return describe_topics(MESSAGES.load(spark, data_dir), schemas)


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute each partition's share of its topic, payload bytes, distinct key count and most frequent key."""
    deduped = records(
        messages, "topic", "record_key", F.length("payload").alias("size")
    )
    key_stats = deduped.groupBy("topic", "log_partition", "record_key").agg(
        F.count("*").alias("uses"), total("size").alias("bytes")
    )
    has_key = F.isnotnull("record_key")
    topic_window = Window.partitionBy("topic")
    return key_stats.groupBy("topic", "log_partition").agg(
        F.sum("uses").alias("records"),
        (F.sum("uses") / F.sum(F.sum("uses")).over(topic_window)).alias("topic_share"),
        F.sum("bytes").alias("payload_bytes"),
        F.count("record_key").alias("distinct_keys"),
        F.min_by(
            "record_key", F.when(has_key, F.struct(-F.col("uses"), "record_key"))
        ).alias("top_key"),
        F.zeroifnull(F.max(null_unless("uses", has_key))).alias("top_key_records"),
    )


@query
def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic, including the most frequent key in each partition."""
    return compute_partition_stats(MESSAGES.load(spark, data_dir))


def compute_client_error_counts(
    messages: DataFrame, schema_versions: DataFrame
) -> DataFrame:
    """Count total records and key, framing and schema errors per topic and client header."""
    deduped = records(
        messages,
        "topic",
        get_header_text("headers", "client").alias("client"),
        extract_schema_id("payload").alias("schema_id"),
        F.isnull("payload").alias("is_delete"),
        F.isnull("record_key").alias("is_unkeyed"),
    )
    message_counts = deduped.groupBy(*deduped.drop(*POSITION_COLUMNS).columns).agg(
        F.count("*").alias("sent")
    )
    error_conditions = {
        "unkeyed": F.col("is_unkeyed"),
        "unframed": F.isnull("schema_id") & ~F.col("is_delete"),
        "unknown_schema": F.isnotnull("schema_id") & F.isnull("subject"),
        "foreign_schema": F.col("subject") != subject_for_topic("topic"),
    }
    error_counts = (
        total(null_unless("sent", condition)).alias(name)
        for name, condition in error_conditions.items()
    )
    with_subject = message_counts.join(
        schema_versions.select("schema_id", "subject"), "schema_id", "left"
    )
    return with_subject.groupBy("topic", "client").agg(
        F.sum("sent").alias("records"), *error_counts
    )


@query
def producer_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per topic, which clients send messages with a null key, an unframed payload or the wrong schema."""
    return compute_client_error_counts(
        MESSAGES.load(spark, data_dir), SCHEMA_VERSIONS.load(spark, data_dir)
    )


def hot_key_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `watch_hot_keys`."""
    schema = "topic string, topic_rows bigint, candidates array<struct<item string, count bigint>>"
    return KeyedTable(spark, path, schema, ["topic"])


@job
def watch_hot_keys(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Maintain a table of each topic's most frequent keys. The state is one frequent-items sketch per topic."""
    top_keys = F.call_function(
        "approx_top_k",
        F.col("record_key"),
        F.lit(NUM_CANDIDATE_KEYS),
        F.lit(MAX_TRACKED_KEYS),
    )
    topic_stats = (
        stream_messages(spark, source, pace=run.pace)
        .filter("record_key IS NOT NULL")
        .groupBy("topic")
        .agg(F.count("*").alias("topic_rows"), top_keys.alias("candidates"))
    )
    return publish_changes(topic_stats, state, run, table=hot_key_table(spark, output))


def hot_keys(
    topic_stats: DataFrame, share_threshold: float = HOT_KEY_SHARE_THRESHOLD
) -> DataFrame:
    """Return the stored candidate keys whose estimated share of their topic's keyed rows exceeds the threshold."""
    candidate_columns = F.inline("candidates").alias("record_key", "estimated_rows")
    candidates = topic_stats.select("topic", candidate_columns, "topic_rows")
    return candidates.filter(
        F.col("estimated_rows") > share_threshold * F.col("topic_rows")
    )


@query
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's approximate hot keys, including all with a share above 2% and none below 1%."""
    scratch_dir = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    watch_hot_keys(spark, source, scratch_dir / "hot_keys", scratch_dir / "state")
    return hot_keys(hot_key_table(spark, scratch_dir / "hot_keys").read())
