"""Read raw messages from a folder or a Kafka broker into a common schema.

A location of the form `kafka://host:port[,host:port]` refers to a broker and requires Spark's Kafka connector
on the classpath. Any other location is a Parquet file or folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.datasets import MESSAGES
from millrace.sources.folders import BatchLimit

BROKER_SCHEME = "kafka://"
CONNECTOR = "kafka"

# Split large Kafka partitions for parallelism: topics have only a few, and by default each is read by one task.
_PARTITION_SPLIT_OPTIONS = {"maxRecordsPerPartition": "2000000"}


def is_broker(location: str) -> bool:
    """Return whether the location is a Kafka broker URL rather than a path."""
    return location.startswith(BROKER_SCHEME)


def connection_options(location: str) -> dict[str, str]:
    """Return the format and connection options for a Kafka reader or writer."""
    return {
        "format": CONNECTOR,
        "kafka.bootstrap.servers": location.removeprefix(BROKER_SCHEME).rstrip("/"),
    }


def _subscription_options(location: str, topics: Sequence[str]) -> dict[str, str]:
    """Build options to read `topics`, or all non-internal topics, from the earliest offsets with headers."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    read_options = {"startingOffsets": "earliest", "includeHeaders": "true"}
    return (
        connection_options(location)
        | subscription
        | read_options
        | _PARTITION_SPLIT_OPTIONS
    )


def _from_broker_columns(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message log schema."""
    return df.selectExpr(
        "offset AS log_offset",
        "partition AS log_partition",
        "timestamp AS log_time",
        "topic",
        "string(key) AS record_key",
        "value AS payload",
        "transform(headers, h -> named_struct('header_key', h.key, 'header_value', h.value)) AS headers",
    )


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def read_messages(
    spark: SparkSession, location: str, topics: Sequence[str] = ()
) -> DataFrame:
    """Batch-read the messages currently in `topics`, or in all topics if none are given."""
    if is_broker(location):
        return _from_broker_columns(
            spark.read.load(**_subscription_options(location, topics))
        )
    return _filter_topics(MESSAGES.read(spark, location), topics)


def stream_messages(
    spark: SparkSession,
    location: str,
    topics: Sequence[str] = (),
    pace: BatchLimit = BatchLimit(),
) -> DataFrame:
    """Stream messages from `topics`, or from all topics if none are given."""
    if is_broker(location):
        limit_options = {"maxOffsetsPerTrigger": pace.records} if pace.records else {}
        return _from_broker_columns(
            spark.readStream.load(
                **_subscription_options(location, topics), **limit_options
            )
        )
    return _filter_topics(MESSAGES.stream(spark, location, pace), topics)
