"""Consumer jobs that read topics, for a limited time or until caught up, and write the messages to a sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.messages import get_header_text
from millrace.plans.catalog import job, query
from millrace.sinks.folders import read_output
from millrace.sinks.topics import BrokerTopics
from millrace.sources.broker import is_broker, stream_messages
from millrace.sources.datasets import MESSAGES, POSITION_COLUMNS, TELEMETRY_TOPIC
from millrace.sources.folders import BatchLimit
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import (
    BACKLOG,
    Report,
    Run,
    append_stream,
    observe_row_count,
    for_each_batch,
)

DEFAULT_GROUP = "console"
DESCRIBED_MESSAGES_SCHEMA = """topic string, log_partition int, log_offset bigint, log_ms bigint, record_key string,
    payload_hex string, header_count int, client string"""

_RECORDS_PER_CORE = 100_000


def describe_messages(messages: DataFrame) -> DataFrame:
    """Format messages for display, including their partition, offset, timestamp and client header."""
    return messages.select(
        "topic",
        *POSITION_COLUMNS,
        F.unix_millis("log_time").alias("log_ms"),
        "record_key",
        F.hex("payload").alias("payload_hex"),
        F.zeroifnull(F.array_size("headers")).alias("header_count"),
        get_header_text("headers", "client").alias("client"),
    )


@job
def consume_topics(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    topics: Sequence[str] = (),
    group: str = DEFAULT_GROUP,
    run: Run = BACKLOG,
) -> Report:
    """Consume `topics` (all by default) and write the formatted messages to the group's directory in `output`.

    Each group starts at the earliest offset and resumes from its own checkpoint. Unless it sets its own batch
    limit, a time-limited run caps each micro-batch at one task's worth of input per core, so it can stop
    partway through a backlog and leave the rest to the next run.
    """
    batch_limit = run.pace
    num_cores = spark.sparkContext.defaultParallelism
    if run.seconds is not None:
        batch_limit = BatchLimit(
            batch_limit.files or num_cores,
            batch_limit.records or num_cores * _RECORDS_PER_CORE,
        )
    messages = describe_messages(stream_messages(spark, source, topics, batch_limit))
    return append_stream(
        observe_row_count(messages, "consumed"),
        f"{output}/{group}",
        f"{state}/{group}",
        run,
    )


@query
def topic_dump_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered messages with their topic, partition, offset, timestamp and client header."""
    scratch_dir = create_scratch_dir(spark)
    consume_topics(
        spark, MESSAGES.path(data_dir), scratch_dir.path, scratch_dir / "state"
    )
    return read_output(spark, scratch_dir / DEFAULT_GROUP, DESCRIBED_MESSAGES_SCHEMA)


@query
def timed_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the telemetry topic for one second, resume to drain the backlog, and return all messages."""
    scratch_dir = create_scratch_dir(spark)
    for run in (Run(interval=0.1, seconds=1), BACKLOG):
        consume_topics(
            spark,
            MESSAGES.path(data_dir),
            scratch_dir.path,
            scratch_dir / "state",
            [TELEMETRY_TOPIC],
            run=run,
        )
    return read_output(spark, scratch_dir / DEFAULT_GROUP, DESCRIBED_MESSAGES_SCHEMA)


@job
def relay_messages(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    topics: Sequence[str] = (),
    run: Run = BACKLOG,
) -> Report:
    """Copy raw messages between brokers and directories: exactly once to a directory, at least once to a broker."""
    messages = stream_messages(spark, source, topics, run.pace)
    if not is_broker(output):
        return append_stream(observe_row_count(messages, "relayed"), output, state, run)
    broker = BrokerTopics(output)
    return for_each_batch(
        messages,
        lambda batch, load: {"relayed": broker.append(batch, load)},
        state,
        run,
    )
