"""Test how jobs call the Kafka and MongoDB connectors, using a fake data source that needs no server.

Hostnames are fictitious.
"""

from __future__ import annotations

import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace.plans.sensors.alerts import ALERT_TOPIC, store_alert_documents
from millrace.plans.topics.consume import relay_messages
from millrace.plans.topics.produce import produce_lines
from millrace.sinks import documents
from millrace.sources import broker
from millrace.sources.datasets import CONSOLE_LINES, MESSAGES
from tests.support import add_file, at, create_df, make_log_row, collect_rows

KAFKA_URL = "kafka://one:9092,two:9092"
KAFKA_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key string, value binary>>"""
KAFKA_RECORDS = [
    ("ñ".encode(), b"\0\xff", "users", 2, 7, at(0), 0, [("client", b"java")])
]


@pytest.fixture
def sent(spark, tmp_path_factory, monkeypatch):
    """Replace both connectors with a fake. `sent()` returns an (options, row) pair per written row."""
    output_dir = str(tmp_path_factory.mktemp("outbox"))
    messages = KAFKA_RECORDS

    class FakeReader(DataSourceReader):
        def read(self, partition):
            return iter(messages)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(messages[start["read"] :]), {"read": len(messages)}

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                Path(output_dir, uuid.uuid4().hex).write_bytes(
                    pickle.dumps((self.options, row.asDict(True)))
                )
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        def schema(self):
            expected_options = {
                "subscribe": "users",
                "startingoffsets": "earliest",
                "includeheaders": "true",
            }
            assert expected_options.items() <= dict(self.options).items()
            return KAFKA_SCHEMA

        def reader(self, schema):
            return FakeReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeWriter(dict(self.options))

    spark.dataSource.register(FakeDataSource)
    for module in (broker, documents):
        monkeypatch.setattr(module, "CONNECTOR", FakeDataSource.name())
    return lambda: [
        pickle.loads(file.read_bytes()) for file in Path(output_dir).iterdir()
    ]


def test_kafka_source_matches_messages_dataset_format(spark, sent):
    expected_df = create_df(
        spark,
        MESSAGES.schema,
        [(7, 2, at(0), "users", "ñ", b"\0\xff", [("client", b"java")])],
    )
    messages_df = broker.read_messages(spark, KAFKA_URL, ["users"])
    assert (messages_df.dtypes, collect_rows(messages_df)) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )


def test_relay_preserves_key_value_and_headers(spark, work, sent):
    assert relay_messages(spark, KAFKA_URL, KAFKA_URL, work / "state", ["users"]) == {
        "relayed": 1
    }
    ((options, message),) = sent()
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.acks": "all",
    }
    headers = [{"key": "client", "value": b"java"}]
    assert message == {
        "topic": "users",
        "key": "ñ".encode(),
        "value": b"\0\xff",
        "headers": headers,
    }


def test_lines_are_produced_to_kafka_as_key_value_pairs(spark, work, sent):
    source = add_file(work.path, CONSOLE_LINES, [(1, "k,a,b"), (2, "no key")])
    assert produce_lines(spark, source, KAFKA_URL, work / "bad", "notes") == {
        "delivered": 1,
        "refused": 1,
    }
    ((_, message),) = sent()
    headers = [{"key": "line_id", "value": b"1"}]
    assert message == {
        "topic": "notes",
        "key": b"k",
        "value": b"a,b",
        "headers": headers,
    }


def test_alert_documents_are_keyed_by_partition_and_offset(spark, work, sent):
    uri = "mongodb://host/farm.alerts"
    alerts = [make_log_row(7, 0, 2, alert_ms=alert_ms) for alert_ms in (5, 4)]
    source = add_file(work.path, ALERT_TOPIC, alerts)
    assert store_alert_documents(spark, source, uri, work / "state") == {"documents": 1}
    ((options, document),) = sent()
    assert (options, document["_id"], document["alert_ms"]) == (
        {"connection.uri": uri},
        "2:7",
        4,
    )
