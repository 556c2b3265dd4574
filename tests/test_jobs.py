"""Test operational job behaviour: metrics, quarantining, grace periods, timing and graceful shutdown.

The malformed messages and lines are synthetic test data.
"""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from millrace.operators.contracts import ContractError
from millrace.plans.devices.alerts import raise_critical_alerts
from millrace.plans.sales import snapshots
from millrace.plans.sales.lateness import (
    backfill_late_sales,
    publish_strict_summary,
    split_late_sales,
    summary_table,
)
from millrace.plans.sales.refinements import push_sales_changes
from millrace.plans.schemas.bridges import decode_to_log, encode_to_topic
from millrace.plans.schemas.registration import register_schemas
from millrace.plans.schemas.writers import conform_field_readings
from millrace.plans.sensors.monitors import silence_table, watch_for_silence
from millrace.plans.sensors.sequences import follow_heat_to_drought, heat_table
from millrace.plans.telemetry.filters import forward_high_temperatures
from millrace.plans.telemetry.windows import maxima_topic, publish_minute_maxima
from millrace.plans.topics.consume import consume_topics, relay_messages
from millrace.plans.topics.groups import deliver_to_groups
from millrace.plans.topics.produce import produce_json_readings, produce_lines
from millrace.plans.users.tables import sink_users
from millrace.session import session_settings
from millrace.sinks.folders import read_output
from millrace.sinks.tables import open_table
from millrace.sources.datasets import (
    CONSOLE_LINES,
    DEVICE_UPDATES,
    GROUP_COMMITS,
    MESSAGES,
    SALES_TABLE,
    SALES_TOPIC,
    SCHEMA_PROPOSALS,
    SCHEMA_VERSIONS,
    SENSOR_READINGS,
    SENSOR_TOPIC,
    TELEMETRY,
    USER_RECORDS,
    Dataset,
)
from millrace.streaming.runner import Run
from tests import plain
from tests.awkward import SCHEMAS, schema_text
from tests.support import add_file, assert_same_rows, at, make_log_row, collect_rows

SECONDS_PER_DAY = 86_400


def reading(offset, seconds, temperature):
    return make_log_row(offset, seconds, record_key="1", id=1, temperature=temperature)


def threshold(offset, degrees):
    return make_log_row(offset, 0, record_key="1", id=1, temperature_threshold=degrees)


def sale(offset, seconds, price, **overrides):
    defaults = {
        "record_key": "seeds",
        "transaction_id": f"tx{offset}",
        "product_id": "p",
        "category": "seeds",
    }
    return make_log_row(
        offset, seconds, quantity=1, price=price, **defaults | overrides
    )


def test_filter_reports_input_and_output_counts_per_run(spark, work):
    source = add_file(work.path, TELEMETRY, [reading(1, 0, 29), reading(2, 0, 30)])
    add_file(work.path, TELEMETRY, [reading(3, 0, 31)])
    paths = (source, work / "high", work / "state")
    report = forward_high_temperatures(spark, *paths, run=Run(files_per_batch=1))
    assert report == {"incoming": 3, "outgoing": 2}
    assert forward_high_temperatures(spark, *paths) == {}


def test_minute_window_accepts_updates_until_one_day_after_start(spark, work):
    on_time_rows = [reading(1, 0, 5), reading(2, 60, 5), reading(3, SECONDS_PER_DAY, 5)]
    for rows in (on_time_rows, [reading(4, 59, 9), reading(5, 60, 9)]):
        publish_minute_maxima(
            spark, add_file(work.path, TELEMETRY, rows), work / "maxima", work / "state"
        )
    published_df = maxima_topic(spark, work / "maxima").read().drop("record_key")
    assert_same_rows(
        published_df,
        [
            (at(0), "5", 0),
            (at(60), "5", 0),
            (at(SECONDS_PER_DAY), "5", 0),
            (at(60), "9", 1),
        ],
    )


def test_streaming_join_applies_device_updates_to_later_readings_only(spark, work):
    def await_alerts(count):
        deadline = time.monotonic() + 120
        while (
            len(
                alerts := collect_rows(
                    read_output(spark, work / "alerts", "excess bigint")
                )
            )
            < count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return sorted(alerts)

    devices = add_file(work.path, DEVICE_UPDATES, [threshold(1, 35)])
    source = add_file(work.path, TELEMETRY, [reading(1, 0, 33), reading(2, 0, 36)])
    run = Run(interval=0.1, stop=threading.Event())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            raise_critical_alerts,
            spark,
            source,
            devices,
            work / "alerts",
            work / "state",
            run,
        )
        try:
            assert await_alerts(1) == [(1,)]
            add_file(work.path, DEVICE_UPDATES, [threshold(2, 30)])
            add_file(work.path, TELEMETRY, [reading(3, 0, 32)])
            assert await_alerts(2) == [(1,), (2,)]
        finally:
            run.stop.set()
    assert future.result() == {"alerts": 2}


def test_consumer_stops_at_time_limit_and_groups_resume_independently(spark, work):
    def consume(group, **options):
        return consume_topics(
            spark, source, work / "out", work / "state", ["users"], group, **options
        )

    source = add_file(
        work.path,
        MESSAGES,
        [make_log_row(1, 0, topic="users"), make_log_row(2, 0, topic="other")],
    )
    assert consume("audit", run=Run(interval=0.1, seconds=0.5)) == {"consumed": 1}
    add_file(work.path, MESSAGES, [make_log_row(3, 0, topic="users")])
    assert [consume("audit"), consume("billing")] == [{"consumed": 1}, {"consumed": 2}]
    assert relay_messages(spark, source, work / "copy", work / "relay") == {
        "relayed": 3
    }


def test_resuming_from_committed_offsets_does_not_redeliver(spark, work):
    source = add_file(
        work.path,
        MESSAGES,
        [make_log_row(offset, 0, offset % 2, topic="users") for offset in range(6)],
    )
    commits = add_file(
        work.path,
        GROUP_COMMITS,
        [(1, "g", "users", 0, 9, at(0)), (2, "g", "users", 0, 3, at(0))],
    )
    assert deliver_to_groups(spark, source, commits, work / "out", work / "a") == {
        "delivered": 4,
        "commits": 2,
    }
    assert (
        deliver_to_groups(spark, source, work / "a/commits", work / "out", work / "b")[
            "delivered"
        ]
        == 0
    )


def test_subscription_stops_stream_at_limit(spark, work):
    received = []
    for start_offset, run in ((0, Run()), (2, Run(interval=0.1))):
        source = add_file(
            work.path,
            SALES_TOPIC,
            [sale(start_offset, 0, 1.0), sale(start_offset + 1, 0, 1.0)],
        )
        push_sales_changes(
            spark, source, work / "out", work / "state", 3, received.append, run
        )
    assert [(change.change_no, change.total_revenue) for change in received] == [
        (1, 1.0),
        (2, 2.0),
        (3, 3.0),
    ]


def test_late_sales_are_counted_and_backfilled_once(spark, work):
    source = add_file(
        work.path, SALES_TOPIC, [sale(1, 0, 1.0), sale(2, 60, 2.0), sale(3, 59, 4.0)]
    )
    assert (
        publish_strict_summary(spark, source, work / "topic", work / "state")[
            "dropped_late"
        ]
        == 1
    )
    assert split_late_sales(spark, source, work / "summary", work / "late", "a") == {
        "windows": 2,
        "late": 1,
    }
    assert [
        backfill_late_sales(spark, work / "summary", work / "late")["corrected"]
        for _ in "12"
    ] == [1, 0]
    assert_same_rows(
        summary_table(spark, work / "summary").read(),
        [("seeds", at(0), 5.0), ("seeds", at(60), 2.0)],
    )


def test_batch_of_only_late_sales_writes_nothing_and_reports_drops(spark, work):
    for rows in (
        [sale(1, 0, 1.0), sale(2, 600, 2.0)],
        [sale(3, 1, 4.0), sale(4, 61, 8.0)],
    ):
        source = add_file(work.path, SALES_TOPIC, rows)
        report = publish_strict_summary(spark, source, work / "topic", work / "state")
    assert report == {"written": 0, "dropped_late": 2}


def test_ongoing_sensor_gap_is_reported_and_retracted_by_late_reading(spark, work):
    def ingest_and_get_gaps(*heartbeats):
        rows = [
            make_log_row(hours, hours * 3600, sensor_id=sensor)
            for sensor, hours in heartbeats
        ]
        watch_for_silence(
            spark,
            add_file(work.path, SENSOR_READINGS, rows),
            work / "out",
            work / "state",
        )
        return collect_rows(silence_table(spark, work / "out").read())

    assert ingest_and_get_gaps(("quiet", 0), ("other", 7)) == [("quiet", at(0), None)]
    assert ingest_and_get_gaps(("quiet", 4)) == []


def test_batch_of_only_late_readings_preserves_later_matches(spark, work):
    hot = {"sensor_id": "s", "temperature": 40}
    dry = {"sensor_id": "s", "humidity": 5}
    for rows in (
        [make_log_row(1, 1700, **hot), make_log_row(2, 3400, **dry)],
        [make_log_row(3, 0, **hot)],
    ):
        source = add_file(work.path, SENSOR_READINGS, rows)
        follow_heat_to_drought(spark, source, work / "out", work / "state")
    matches_df = (
        heat_table(spark, work / "out").read().select("hot_time", "first_dry_time")
    )
    assert_same_rows(matches_df, [(at(0), None), (at(1700), at(3400))])


def test_snapshot_replaces_previous_only_if_allowed_and_verified(
    spark, work, monkeypatch
):
    def add_sale(number):
        return add_file(
            work.path,
            SALES_TABLE,
            [(f"tx{number}", "p", "seeds", 1, Decimal(number), at(0))],
        )

    for number in (1, 2):
        assert snapshots.snapshot_sales(spark, add_sale(number), work / "copies") == {
            "copied": number
        }
    with pytest.raises(PermissionError):
        snapshots.snapshot_sales(spark, add_sale(3), work / "copies", table="payroll")
    write_rows = snapshots.write_rows
    monkeypatch.setattr(
        snapshots, "write_rows", lambda df, *args: write_rows(df.limit(3), *args)
    )
    with pytest.raises(snapshots.SnapshotMismatchError):
        snapshots.snapshot_sales(spark, add_sale(4), work / "copies")
    assert snapshots.read_snapshot(spark, work / "copies").count() == 2


def test_users_table_adds_new_columns_but_rejects_type_changes(spark, work):
    user = {"registertime": 1000, "userid": "u", "regionid": "", "gender": "OTHER"}
    source = add_file(
        work.path,
        USER_RECORDS,
        [make_log_row(1, 0, **user), make_log_row(2, 0, **user | {"gender": None})],
    )
    paths = (source, work / "tables", work / "bad", work / "state")
    assert sink_users(spark, *paths) == {"inserted": 1, "rejected": 1}
    assert collect_rows(
        read_output(spark, work / "bad", "log_offset bigint, reason string")
    ) == [(2, "missing_gender")]

    evolved_dataset = Dataset(
        USER_RECORDS.name, f"{USER_RECORDS.schema}, nickname string"
    )
    add_file(work.path, evolved_dataset, [make_log_row(3, 0, nickname="n", **user)])
    sink_users(spark, *paths, new_fields=["nickname string"])
    with pytest.raises(ContractError, match="cannot change"):
        sink_users(spark, *paths, timestamp_fields=["registertime"])
    stored_df = open_table(spark, work / "tables", "users").read()
    assert_same_rows(stored_df, [(*user.values(), None), (*user.values(), "n")])


@pytest.mark.parametrize(
    "first, last", [(-1, 2), (-(2**63), 2**63 - 1)], ids=["near", "far"]
)
def test_produced_lines_continue_from_partition_end_offset(spark, work, first, last):
    source = add_file(
        work.path, CONSOLE_LINES, [(first, "k=a=b"), (0, "no separator"), (last, "k=")]
    )
    for load_id in ("first", "first", "second"):
        produce_lines(
            spark,
            source,
            work.path,
            work / "bad",
            topic="notes",
            separator="=",
            load=load_id,
        )
    topic_df = MESSAGES.read(spark, work / "notes")
    assert_same_rows(
        topic_df.select("log_offset", "payload"), enumerate([b"a=b", b""] * 2)
    )
    assert collect_rows(topic_df.select("log_partition").distinct()) in (
        [(0,)],
        [(1,)],
        [(2,)],
    )
    assert (
        collect_rows(read_output(spark, work / "bad", "line_text string"))
        == [("no separator",)] * 2
    )


def test_line_order_is_preserved_across_files_and_splits(spark, work, tmp_path):
    (tmp_path / "text").mkdir()
    for name, numbers in {"b.txt": range(20, 300), "a.txt": range(20)}.items():
        (tmp_path / "text" / name).write_text(
            "".join(f"k{number % 20},{number}\n" for number in numbers)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        produce_lines(
            spark,
            work / "text",
            work.path,
            work / "bad",
            topic="notes",
            plain_text=True,
        )
    topic_df = MESSAGES.read(spark, work / "notes")
    assert_same_rows(
        topic_df.selectExpr("log_offset", "string(payload)"),
        enumerate(map(str, range(300))),
    )
    key_partitions = set(collect_rows(topic_df.select("record_key", "log_partition")))
    assert len(key_partitions) == 20 and {
        partition for _, partition in key_partitions
    } == {0, 1, 2}


def test_later_proposals_are_validated_against_registered_schema(spark, work):
    def make_schema_with_zone(zone_type):
        return schema_text(("id", "long"), ("zone", ["null", zone_type], None))

    schemas = [
        schema_text(("id", "long")),
        make_schema_with_zone("int"),
        make_schema_with_zone("string"),
    ]
    proposals = add_file(
        work.path,
        SCHEMA_PROPOSALS,
        [(n, "s", schema, True) for n, schema in enumerate(schemas)],
    )
    assert [
        register_schemas(spark, proposals, work / "registry")["registered"]
        for _ in "123"
    ] == [1, 1, 0]
    assert_same_rows(
        SCHEMA_VERSIONS.read(spark, work / "registry"),
        [(1, "s", 1, schemas[0]), (2, "s", 2, schemas[1])],
    )


def test_producer_reports_delivered_and_rejected_counts(spark, work):
    source = add_file(work.path, TELEMETRY, [reading(1, 0, -3), reading(2, 0, None)])
    assert produce_json_readings(spark, source, work.path, topic="json") == {
        "delivered": 1,
        "refused": 1,
    }
    assert collect_rows(read_output(spark, work / "json", "payload binary")) == [
        (b'{"id":1, "temperature":-3}',)
    ]


def test_topic_round_trips_and_corrupt_payloads_are_quarantined(spark, work):
    schema_id, *_, schema_json = next(
        schema for schema in SCHEMAS if schema[1] == f"{SENSOR_TOPIC}-value"
    )
    record = {
        "sensor_id": "ñ",
        "timestamp": -1,
        "temperature": 0.1,
        "humidity": 2,
        "soil_fertility": 3,
    }
    payload = plain.frame_payload(
        schema_id, plain.write_record(plain.parse_flat_fields(schema_json), record)
    )
    messages = [
        make_log_row(n, 0, topic=SENSOR_TOPIC, payload=data)
        for n, data in enumerate([payload, payload[:-1], None])
    ]
    source = add_file(work.path, MESSAGES, messages)
    registry = add_file(work.path, SCHEMA_VERSIONS, SCHEMAS)

    fields = SENSOR_READINGS.schema.replace("measured_at", "timestamp")
    args = (work / "log", work / "bad", work / "decoder")
    decode_to_log(
        spark,
        source,
        registry,
        SENSOR_TOPIC,
        fields,
        *args,
        {"timestamp": "measured_at"},
    )
    assert collect_rows(
        read_output(spark, work / "bad", "payload binary, reason string")
    ) == [(payload[:-1], "corrupt")]
    args = (work.path, SENSOR_TOPIC, work / "refused", work / "encoder")
    options = {"key": "sensor_id", "renames": {"measured_at": "timestamp"}}
    report = encode_to_topic(
        spark, work / "log", SENSOR_READINGS.schema, registry, *args, **options
    )
    assert report == {"delivered": 1, "refused": 1}
    assert collect_rows(read_output(spark, work / SENSOR_TOPIC, "payload binary")) == [
        (payload,)
    ]


def test_conform_job_fails_on_column_type_change(spark, work):
    retyped_dataset = Dataset(
        "retyped", SENSOR_READINGS.schema.replace("humidity float", "humidity string")
    )
    with pytest.raises(ContractError, match="humidity is string"):
        conform_field_readings(
            spark,
            add_file(work.path, retyped_dataset, []),
            work / "table",
            work / "bad",
        )
