"""Example-based tests with explicit expected results, including boundary cases for each rule."""

from __future__ import annotations

from datetime import UTC, datetime

from millrace.plans.devices.alerts import classify_alerts
from millrace.plans.schemas.compatibility import evaluate_proposals
from millrace.plans.sensors.alerts import build_sensor_alerts
from millrace.plans.telemetry.filters import low_temperature_changelog
from millrace.plans.telemetry.tables import low_temperature_table
from millrace.plans.telemetry.windows import compute_minute_maxima
from millrace.plans.topics.produce import avro_telemetry_publish
from millrace.plans.users.reports import get_latest_registrations
from millrace.sources import datasets
from millrace.sources.registry import valid_schemas
from tests.awkward import INF, NAN, SCHEMAS, schema_text
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    create_df,
    make_log_row,
    collect_rows,
)


def test_sensor_thresholds_are_exclusive_and_temperature_takes_precedence(spark):
    temperature_alert = ("HIGH_TEMPERATURE", "Temperature exceed 35ºC")
    humidity_alert = ("LOW_HUMIDITY", "humidity below 20%")
    measurements = [
        (35, 20),
        (36, 50),
        (30, 19.9),
        (40, 10),
        (NAN, NAN),
        (NAN, 5),
        (INF, None),
    ]
    readings_df = create_df(
        spark,
        "n int, temperature float, humidity float",
        [(n, *m) for n, m in enumerate(measurements)],
    )
    expected = [
        (1, *temperature_alert),
        (2, *humidity_alert),
        (3, *temperature_alert),
        (5, *humidity_alert),
        (6, *temperature_alert),
    ]
    assert_same_rows(
        build_sensor_alerts(readings_df).select("n", "alert_type", "details"), expected
    )


def test_high_alert_level_starts_five_degrees_above_threshold(spark):
    readings_df = create_df(
        spark,
        "temperature int, temperature_threshold int",
        [(t, 35) for t in (35, 36, 39, 40)],
    )
    expected = [(1, "WARNING"), (4, "WARNING"), (5, "HIGH")]
    assert_same_rows(
        classify_alerts(readings_df).select("excess", "alert_level"), expected
    )


def test_key_reaching_threshold_is_removed_from_table_but_not_changelog(
    spark, tmp_path
):
    updates = [("back", 25), ("back", 32), ("back", 28), ("gone", 29), ("gone", 30)]
    rows = [
        make_log_row(n, -n, record_key=key, id=1, temperature=value)
        for n, (key, value) in enumerate(updates)
    ]
    add_file(tmp_path, datasets.TELEMETRY, rows)
    table_df, changelog_df = (
        query(spark, str(tmp_path))
        for query in (low_temperature_table, low_temperature_changelog)
    )
    assert_same_rows(table_df.select("record_key", "temperature"), [("back", 28)])
    assert_same_rows(
        changelog_df.select("record_key", "temperature"),
        [("back", 25), ("back", 28), ("gone", 29)],
    )


def test_minute_window_is_end_exclusive_and_max_is_floored_at_zero(spark):
    readings = [(0, -9), (59.999, -4), (60, 12)]
    rows = [
        make_log_row(n, seconds, record_key="1", temperature=value)
        for n, (seconds, value) in enumerate(readings)
    ]
    telemetry_df = create_df(spark, datasets.TELEMETRY.schema, rows)
    assert_same_rows(
        compute_minute_maxima(telemetry_df),
        [("1", at(0), 0, at(60)), ("1", at(60), 12, at(120))],
    )
    assert_same_rows(
        compute_minute_maxima(telemetry_df, floor=None).select("max_temperature"),
        [(-4,), (12,)],
    )


def test_registration_time_preserves_milliseconds(spark):
    users_df = create_df(
        spark,
        datasets.USER_RECORDS.schema,
        [make_log_row(1, 0, registertime=1_700_000_000_108)],
    )
    expected = datetime(2023, 11, 14, 22, 13, 20, 108_000, tzinfo=UTC)
    assert collect_rows(get_latest_registrations(users_df).select("registered_at")) == [
        (expected,)
    ]


def test_avro_message_contains_wire_format_header_and_encoded_fields(spark, tmp_path):
    add_file(tmp_path, datasets.SCHEMA_VERSIONS, SCHEMAS)
    add_file(
        tmp_path,
        datasets.TELEMETRY,
        [make_log_row(1, 0, schema_version=1, id=70, temperature=-2)],
    )
    assert collect_rows(avro_telemetry_publish(spark, str(tmp_path))) == [
        ("70", at(0), 3, "00000000038C0103")
    ]


def test_new_field_requires_default_and_auto_registration(spark):
    subject = SCHEMAS[0][1]
    existing_fields = (("id", "int"), ("temperature", "int"))
    optional_field_schema = schema_text(
        *existing_fields, ("humidity", ["null", "int"], None)
    )
    required_field_schema = schema_text(*existing_fields, ("humidity", "int"))
    proposals = [
        (schema_text(*existing_fields), False),
        (optional_field_schema, True),
        (optional_field_schema, False),
        (required_field_schema, True),
    ]
    proposals_df = create_df(
        spark,
        datasets.SCHEMA_PROPOSALS.schema,
        [(n, subject, *proposal) for n, proposal in enumerate(proposals)],
    )
    registry_df = valid_schemas(
        create_df(spark, datasets.SCHEMA_VERSIONS.schema, SCHEMAS[:1])
    )
    expected = [
        (0, "known", 1),
        (1, "registered", 2),
        (2, "not_found", None),
        (3, "incompatible", None),
    ]
    assert_same_rows(
        evaluate_proposals(proposals_df, registry_df).drop("subject"), expected
    )
