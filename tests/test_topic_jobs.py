"""Tests for ordering, offsets and schemas in jobs that move data between topics, tables and collections.

All messages and schemas are synthetic test data.
"""

from __future__ import annotations
from functools import partial

import pytest

from millrace.operators.contracts import CURRENT_TIMESTAMP_SQL
from millrace.plans.devices.topics import (
    DEVICE_TOPIC,
    publish_devices,
    raise_avro_critical_alerts,
)
from millrace.plans.sales.existing_table import build_shop_contract
from millrace.plans.schemas.bridges import decode_to_log
from millrace.plans.schemas.topic_tables import (
    describe_tables,
    sink_registered_topics,
    sink_topic_to_documents,
    sink_topics_to_evolving_tables,
    topic_table,
)
from millrace.plans.telemetry.filters import HIGH_TOPIC
from millrace.plans.telemetry.topics import forward_high_avro_readings
from millrace.plans.topics.groups import (
    deliver_to_groups,
    delivery_folder,
    get_committed_offsets,
)
from millrace.plans.topics.produce import produce_text
from millrace.sinks.folders import read_output
from millrace.sinks.registry import copy_registry
from millrace.sinks.tables import open_table
from millrace.sources.datasets import (
    CONSOLE_LINES,
    DEVICE_UPDATES,
    GROUP_COMMITS,
    MESSAGES,
    SCHEMA_VERSIONS,
    TELEMETRY,
    TELEMETRY_TOPIC,
)
from tests import plain
from tests.awkward import schema_text
from tests.support import add_file, assert_same_rows, at, make_log_row, collect_rows

READING_SCHEMA = schema_text(("id", "long"), ("temperature", "int"))
SUBJECT = f"{TELEMETRY_TOPIC}-value"


def message(
    offset, schema_id=1, text=READING_SCHEMA, topic=TELEMETRY_TOPIC, key="1", **record
):
    payload = plain.frame_payload(
        schema_id, plain.write_record(plain.parse_flat_fields(text), {"id": 1} | record)
    )
    return make_log_row(offset, 0, topic=topic, record_key=key, payload=payload)


@pytest.fixture
def registry(work):
    return add_file(work.path, SCHEMA_VERSIONS, [(1, SUBJECT, 1, READING_SCHEMA)])


def test_new_or_rewound_consumer_group_receives_earlier_messages(spark, work):
    def deliver(offsets=(), *commits):
        source = add_file(
            work.path,
            MESSAGES,
            [make_log_row(offset, 0, topic="t") for offset in offsets],
        )
        commits_path = add_file(
            work.path,
            GROUP_COMMITS,
            [(*commit[:2], "t", 0, commit[2], at(0)) for commit in commits],
        )
        return deliver_to_groups(
            spark, source, commits_path, work / "out", work / "state"
        )["delivered"]

    assert deliver(range(10), (1, "a", 0)) == 10
    assert deliver([10], (2, "b", 0)) == 12
    assert [deliver((), (3, "a", 8)), deliver([4, 10])] == [3, 0]
    expected = [(group, offset) for group in "ab" for offset in range(11)] + [
        ("a", 8),
        ("a", 9),
        ("a", 10),
    ]
    assert_same_rows(
        delivery_folder(spark, work / "out").read().select("group_name", "log_offset"),
        expected,
    )
    committed_df = get_committed_offsets(
        GROUP_COMMITS.read(spark, work / "state/commits")
    )
    assert_same_rows(
        committed_df.select("group_name", "next_offset", "commit_id"),
        [("a", 11, 3), ("b", 11, 2)],
    )


def test_decodes_topic_with_subject_override(spark, work, registry):
    source = add_file(
        work.path, MESSAGES, [message(1, temperature=29), message(2, temperature=30)]
    )
    forward_high_avro_readings(
        spark, source, registry, work.path, work / "bad", work / "filter"
    )
    locations = (work / "log", work / "bad", work / "decoder")
    report = decode_to_log(
        spark,
        work / HIGH_TOPIC,
        registry,
        HIGH_TOPIC,
        "id bigint",
        *locations,
        subject=SUBJECT,
    )
    assert report == {"decoded": 1, "quarantined": 0}


def test_device_topic_updates_apply_to_later_readings(spark, work, registry):
    registry_copy = copy_registry(spark, registry, work / "registry")

    def count_alerts_after_update(offset, **device_fields):
        updates = add_file(
            work.path,
            DEVICE_UPDATES,
            [make_log_row(offset, 0, record_key="1", **device_fields)],
        )
        publish_devices(
            spark,
            updates,
            registry_copy,
            work.path,
            work / "refused",
            work / "publisher",
        )
        source = add_file(work.path, MESSAGES, [message(offset, temperature=33)])
        locations = (
            work / DEVICE_TOPIC,
            registry_copy,
            work.path,
            work / "bad",
            work / "state",
        )
        return raise_avro_critical_alerts(spark, source, *locations)["alerts"]

    assert [
        count_alerts_after_update(1, id=1, temperature_threshold=30),
        count_alerts_after_update(2),
    ] == [1, 0]
    assert SCHEMA_VERSIONS.read(spark, registry_copy).count() == 3


def test_registered_topic_sink_deduplicates_records_and_preserves_column_case(
    spark, work
):
    avro_schema = schema_text(
        ("id", "long"),
        ("ID", "int"),
        ("at", {"type": "long", "logicalType": "timestamp-millis"}),
    )
    registry = add_file(work.path, SCHEMA_VERSIONS, [(1, "t-value", 1, avro_schema)])
    make_message = partial(message, text=avro_schema, topic="t", ID=2, at=0)
    for messages in (
        [make_message(1)],
        [make_message(1), make_message(2), make_message(3, at=2**63 - 1)],
    ):
        source = add_file(work.path, MESSAGES, messages)
        report = sink_registered_topics(
            spark, source, registry, work / "tables", work / "bad", work / "state"
        )
    assert report == {"loaded": 1, "quarantined": 1}
    assert collect_rows(
        read_output(spark, work / "bad", "log_offset bigint, reason string")
    ) == [(3, "time_out_of_range")]
    columns_df = describe_tables(spark, work / "tables").select(
        "column_name", "column_type", "filled_rows"
    )
    assert_same_rows(
        columns_df, [("id", "bigint", 2), ("ID", "int", 2), ("at", "timestamp", 2)]
    )


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_schema_evolution_adds_column_for_newly_registered_field(
    spark, work, registry, database, in_database
):
    tables = database if in_database else work / "tables"

    def run_sink(*messages):
        source = add_file(work.path, MESSAGES, messages)
        locations = (tables, work / "bad", work / "state")
        return sink_topics_to_evolving_tables(
            spark, source, registry, [TELEMETRY_TOPIC], *locations
        )

    assert run_sink(message(1, temperature=5)) == {"loaded": 1, "quarantined": 0}
    evolved_schema = schema_text(
        ("id", "long"), ("temperature", "int"), ("zone", ["null", "int"], None)
    )
    incompatible_schema = schema_text(("id", "long"), ("temperature", "string"))
    add_file(
        work.path,
        SCHEMA_VERSIONS,
        [(2, SUBJECT, 2, evolved_schema), (3, SUBJECT, 3, incompatible_schema)],
    )
    new_messages = [
        message(2, 2, evolved_schema, temperature=6, zone=7),
        message(3, 3, incompatible_schema, temperature="hot"),
    ]
    assert run_sink(message(1, temperature=5), *new_messages) == {
        "loaded": 1,
        "quarantined": 1,
    }
    assert_same_rows(
        topic_table(spark, tables, TELEMETRY_TOPIC).read(),
        [(0, 1, 1, 5, None), (0, 2, 1, 6, 7)],
    )


def test_document_fields_match_writer_schema(spark, work, registry):
    note_schema = schema_text(("note", "string"))
    add_file(work.path, SCHEMA_VERSIONS, [(2, SUBJECT, 2, note_schema)])
    messages = [
        message(1, temperature=5),
        message(2, 2, note_schema, note="ñ"),
        message(3, 9, temperature=5),
    ]
    source = add_file(work.path, MESSAGES, [*messages, messages[0]])
    locations = (work / "bad", work / "state")
    report = sink_topic_to_documents(
        spark, source, registry, TELEMETRY_TOPIC, work / "documents", *locations
    )
    assert report == {"documents": 2, "quarantined": 1}
    documents_df = read_output(
        spark, work / "documents", "temperature int, note string", file_format="json"
    )
    assert_same_rows(documents_df, [(5, None), (None, "ñ")])


@pytest.mark.parametrize("partitioner", ["key_hash", "round_robin"])
def test_produce_text_preserves_order_and_rejects_only_nulls(spark, work, partitioner):
    lines = [
        (3 * index, text)
        for index, text in enumerate(["abc,1", None, "no key", ",", ""] * 20)
    ]
    source = add_file(work.path, CONSOLE_LINES, reversed(lines))
    report = produce_text(
        spark, source, work.path, "notes", "till", partitioner, partitions=4
    )
    assert report == {"delivered": 80, "refused": 20}
    topic_df = read_output(spark, work / "notes", f"{MESSAGES.schema}, line_id bigint")
    produced = topic_df.orderBy("log_offset").collect()
    assert [row.line_id for row in produced] == [
        line_id for line_id, text in lines if text is not None
    ]
    assert len({row.log_offset for row in produced}) == 80 and {
        row.log_partition for row in produced
    } == {0, 1, 2, 3}
    assert produced[0].headers == [("client", b"till")]


def test_created_database_table_preserves_full_contract(spark, database):
    open_table(spark, database, "shop").admit(build_shop_contract())
    definition = open_table(spark, database, "shop").definition
    assert (
        definition == build_shop_contract()
        and definition.fields[-1].default == CURRENT_TIMESTAMP_SQL
    )
