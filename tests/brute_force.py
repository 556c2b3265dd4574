"""Row-by-row Python reference implementations of queries that cannot be expressed in SQL.

Each function is named after its query and takes a DuckDB connection that has the datasets as views.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import numpy as np
from duckdb import DuckDBPyConnection as Duck

from tests import plain

REFERENCE_QUERIES: dict[str, Callable[[Duck], Iterable[tuple]]] = {}
# Columns generated at job runtime, which the reference results omit.
JOB_GENERATED_COLUMNS = {
    "avro_alerts_to_documents": ["document_id", "alert_ms"],
    "critical_alerts_avro_to_avro": ["alert_timestamp"],
    "low_temperature_avro_to_avro": ["new_partition", "new_offset"],
    "sensor_alerts_avro_to_avro": ["alert_ms"],
    "text_messages_publish": ["log_partition", "log_offset"],
}

_READING_TYPES = {"id": "long", "temperature": "int"}
_SENSOR_READING_TYPES = {
    "sensor_id": "string",
    "timestamp": "long",
    "temperature": "float",
    "humidity": "float",
    "soil_fertility": "float",
}


def _result(
    function: Callable[[Duck], Iterable[tuple]],
) -> Callable[[Duck], Iterable[tuple]]:
    REFERENCE_QUERIES[function.__name__] = function
    return function


def _rows(duck: Duck, statement: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in duck.sql(statement).to_arrow_table().to_pylist()
    ]


def _load_registry(duck: Duck) -> dict[int, SimpleNamespace]:
    """Return the valid schemas keyed by ID, in ascending version order."""
    schemas = _rows(duck, "FROM schema_versions ORDER BY version_no")
    for schema in schemas:
        schema.fields = plain.parse_flat_fields(schema.schema_text)
    return {schema.schema_id: schema for schema in schemas if schema.fields is not None}


def _load_latest_schemas(duck: Duck) -> dict[str, SimpleNamespace]:
    return {schema.subject: schema for schema in _load_registry(duck).values()}


def _from_millis(millis: int | None, tz: object = None) -> datetime | None:
    if millis is None or not -30_610_224_000_000 <= millis < 253_402_300_800_000:
        return None
    return datetime(1970, 1, 1, tzinfo=tz) + timedelta(milliseconds=millis)


def _decode(
    payload: bytes | None,
    writer: SimpleNamespace | None,
    required_types: dict[str, str],
) -> tuple[str, dict]:
    if payload is None:
        return "deleted", {}
    if writer is None:
        return (
            "bad_frame" if plain.read_schema_id(payload) is None else "unknown_schema"
        ), {}
    writer_types = {field["name"]: plain.branches(field)[0] for field in writer.fields}
    if not all(
        plain.is_type_compatible(writer_types.get(name), dtype)
        for name, dtype in required_types.items()
    ):
        return "incompatible", {}
    try:
        record = plain.read_record(writer.fields, payload[5:])
        reader_types = {"humidity": "int", "read_at": "long", **required_types}
        return "ok", {
            name: value.decode() if reader_types[name] == "string" else value
            for name, (dtype, value) in record.items()
            if plain.is_type_compatible(dtype, reader_types.get(name))
        }
    except (plain.Damaged, UnicodeDecodeError):
        return "corrupt", {}


def _decode_messages(
    duck: Duck, topic: str, required_types: dict[str, str], distinct: str = ""
) -> Iterator[SimpleNamespace]:
    registry = _load_registry(duck)
    for message in _rows(
        duck, f"SELECT {distinct} * FROM wire_messages WHERE topic = '{topic}'"
    ):
        message.place = (message.log_partition, message.log_offset)
        message.writer = registry.get(plain.read_schema_id(message.payload))
        message.status, message.record = _decode(
            message.payload, message.writer, required_types
        )
        yield message


@_result
def telemetry_read_as_v2(duck: Duck) -> Iterator[tuple]:
    for message in _decode_messages(duck, "temperature-telemetry", _READING_TYPES):
        if message.status == "ok":
            yield (
                *message.place,
                message.record_key,
                *map(message.record.get, ("id", "temperature", "humidity")),
            )


@_result
def telemetry_read_as_v1(duck: Duck) -> list[tuple]:
    return [row[:-1] for row in telemetry_read_as_v2(duck)]


@_result
def telemetry_read_as_v3(duck: Duck) -> Iterator[tuple]:
    for message in _decode_messages(
        duck, "temperature-telemetry", _READING_TYPES, "DISTINCT"
    ):
        values = map(message.record.get, ("id", "temperature", "humidity"))
        version = message.writer and message.writer.version_no
        yield (
            *message.place,
            message.status,
            version,
            *values,
            _from_millis(message.record.get("read_at")),
        )


@_result
def mixed_format_telemetry(duck: Duck) -> Iterator[tuple]:
    for message in _decode_messages(
        duck, "temperature-telemetry", _READING_TYPES, "DISTINCT"
    ):
        record = message.record or plain.parse_json_object(message.payload) or {}
        if plain.is_integer(record.get("id"), 64) and plain.is_integer(
            record.get("temperature"), 32
        ):
            humidity = (
                record["humidity"]
                if plain.is_integer(record.get("humidity"), 32)
                else None
            )
            wire_format = "avro" if message.record else "json"
            yield (
                *message.place,
                message.record_key,
                wire_format,
                record["id"],
                record["temperature"],
                humidity,
            )


@_result
def avro_sensor_decode(duck: Duck) -> Iterator[tuple]:
    for message in _decode_messages(
        duck, "sensor-telemetry", _SENSOR_READING_TYPES, "DISTINCT"
    ):
        if message.status == "ok":
            sensor_id, millis, *measurements = map(
                message.record.get, _SENSOR_READING_TYPES
            )
            yield (*message.place, sensor_id, _from_millis(millis, UTC), *measurements)


@_result
def sensor_alerts_avro_to_avro(duck: Duck) -> Iterator[tuple]:
    for message in _decode_messages(duck, "sensor-telemetry", _SENSOR_READING_TYPES):
        if message.status == "ok":
            common_fields = (
                message.record_key,
                message.log_time,
                message.record["sensor_id"],
            )
            if message.record["temperature"] > 35:
                yield (*common_fields, "HIGH_TEMPERATURE", "Temperature exceed 35ºC")
            elif message.record["humidity"] < 20:
                yield (*common_fields, "LOW_HUMIDITY", "humidity below 20%")


@_result
def avro_telemetry_publish(duck: Duck) -> Iterator[tuple]:
    schemas_by_version = {
        schema.version_no: schema
        for schema in _load_registry(duck).values()
        if schema.subject == "temperature-telemetry-value"
    }
    for reading in _rows(
        duck,
        "FROM temperature_telemetry WHERE id IS NOT NULL AND temperature IS NOT NULL",
    ):
        try:
            writer = schemas_by_version[reading.schema_version]
            payload = _payload_hex(writer, vars(reading))
        except (KeyError, plain.Damaged):
            continue
        yield (str(reading.id), reading.log_time, writer.schema_id, payload)


def _payload_hex(writer: SimpleNamespace, record: dict) -> str:
    return (
        plain.frame_payload(writer.schema_id, plain.write_record(writer.fields, record))
        .hex()
        .upper()
    )


@_result
def high_temperature_avro_to_avro(duck: Duck) -> Iterator[tuple]:
    latest_schemas = _load_latest_schemas(duck)
    subject = "temperature-telemetry-value"
    for message in _decode_messages(duck, "temperature-telemetry", _READING_TYPES):
        if (
            message.record.get("temperature", 0) >= 30
            and message.writer.subject == subject
        ):
            payload = _payload_hex(latest_schemas[subject], message.record)
            yield (
                "temperature-telemetry-high-temperature",
                message.record_key,
                message.log_time,
                payload,
            )


@_result
def low_temperature_avro_to_avro(duck: Duck) -> Iterator[tuple]:
    versions = [
        s
        for s in _load_registry(duck).values()
        if s.subject == "temperature-telemetry-value"
    ]
    for message in _decode_messages(duck, "temperature-telemetry", _READING_TYPES):
        if (
            message.record_key is not None
            and message.record.get("temperature", 30) < 30
        ):
            record = {name: message.record[name] for name in _READING_TYPES}
            yield (
                message.record_key,
                message.log_time,
                _payload_hex(versions[0], record),
            )


def _truncate_to_minute(message: SimpleNamespace) -> datetime:
    return message.log_time.replace(second=0, microsecond=0)


@_result
def max_temperature_avro_to_text(duck: Duck) -> list[tuple]:
    max_by_window = defaultdict(int)
    for message in _decode_messages(duck, "temperature-telemetry", _READING_TYPES):
        if message.record_key is not None and message.status == "ok":
            window = (message.record_key, _truncate_to_minute(message))
            max_by_window[window] = max(
                max_by_window[window], message.record["temperature"]
            )
    return [
        (*window, str(maximum).encode().hex())
        for window, maximum in max_by_window.items()
    ]


@_result
def sales_summary_avro_to_avro(duck: Duck) -> Iterator[tuple]:
    string_fields = dict.fromkeys(
        ("transaction_id", "product_id", "category"), "string"
    )
    sales_by_window = defaultdict(list)
    for message in _decode_messages(
        duck,
        "mysql-sales_transactions",
        string_fields | {"quantity": "int", "price": "double"},
    ):
        if message.status == "ok":
            sales_by_window[
                message.record["category"], _truncate_to_minute(message)
            ].append(message.record)
    for (category, window_start), sales in sales_by_window.items():
        totals = (sum(sale[name] for sale in sales) for name in ("quantity", "price"))
        yield (
            category,
            category,
            *totals,
            window_start,
            window_start + timedelta(minutes=1),
        )


@_result
def critical_alerts_avro_to_avro(duck: Duck) -> Iterator[tuple]:
    updates = _rows(
        duck,
        "FROM device_updates WHERE record_key NOT NULL ORDER BY log_offset, log_partition",
    )
    thresholds = {
        row.record_key: None if row.id is None else row.temperature_threshold
        for row in updates
    }
    for message in _decode_messages(duck, "temperature-telemetry", _READING_TYPES):
        threshold = thresholds.get(message.record_key)
        if (
            message.status == "ok"
            and threshold is not None
            and message.record["temperature"] > threshold
        ):
            excess = message.record["temperature"] - threshold
            details = (threshold, excess, "HIGH" if excess >= 5 else "WARNING")
            yield (
                message.record_key,
                message.log_time,
                *map(message.record.get, _READING_TYPES),
                *details,
            )


@_result
def avro_alerts_to_documents(duck: Duck) -> list[tuple]:
    return [alert[2:] for alert in sensor_alerts_avro_to_avro(duck)]


@_result
def avro_topics_to_evolving_tables(duck: Duck) -> Iterator[tuple]:
    columns = (
        "registertime",
        "userid",
        "regionid",
        "gender",
        "id",
        "temperature",
        "humidity",
        "read_at",
    )
    for topic in ("users", "temperature-telemetry"):
        versions = [
            s for s in _load_registry(duck).values() if s.subject == f"{topic}-value"
        ]
        first_types = {
            field["name"]: plain.branches(field)
            for s in versions[::-1]
            for field in s.fields
        }
        fields = [
            {"name": name, "type": ["null", *types], "default": None}
            for name, types in first_types.items()
        ]
        for message in _decode_messages(duck, topic, {}, "DISTINCT"):
            row = message.writer in versions and _as_table_row(
                message.payload, message.writer, fields
            )
            if row and (row.get("read_at") is None or _from_millis(row["read_at"])):
                row["read_at"] = _from_millis(row.get("read_at"))
                yield (topic, *message.place, *map(row.get, columns))


@_result
def text_messages_publish(duck: Duck) -> Iterator[tuple]:
    for index, line in enumerate(_rows(duck, "FROM console_lines ORDER BY line_id")):
        key, value = (
            line.line_text.split(",", 1)
            if "," in line.line_text
            else (None, line.line_text)
        )
        message = (line.line_id, key, value, "python")
        yield ("round_robin", *message, index % 3)
        yield ("key_hash", *message, None if key is None else plain.murmur2(key) % 3)


@_result
def sales_table_to_avro_topic(duck: Duck) -> Iterator[tuple]:
    writer = _load_latest_schemas(duck).get("mysql-sales_transactions-value")
    sales_sql = """SELECT * REPLACE (price::DOUBLE AS price), epoch_ms(inserted_at) AS timestamp,
        date_trunc('hour', inserted_at + INTERVAL 3605 SECOND) AS poll_time FROM sales_transactions"""
    for sale in _rows(duck, sales_sql) if writer else ():
        yield (
            "sales-transactions",
            sale.category,
            sale.poll_time,
            _payload_hex(writer, vars(sale)),
        )


def _as_table_row(
    payload: bytes, writer: SimpleNamespace, fields: list[dict]
) -> dict | None:
    row = {}
    try:
        record = plain.read_record(writer.fields, payload[5:])
        for field in fields:
            dtype, row[field["name"]] = record.get(field["name"]) or (
                None,
                field["default"],
            )
            if dtype and not any(
                plain.is_type_compatible(dtype, branch)
                for branch in plain.branches(field)
            ):
                return None
            if dtype in ("string", "bytes") and "string" in plain.branches(field):
                row[field["name"]] = row[field["name"]].decode()
            if (
                "timestamp-millis" in str(field["type"])
                and abs(row[field["name"]] or 0) > 2**63 // 1000
            ):
                return None
    except (KeyError, plain.Damaged, UnicodeDecodeError):
        return None
    return row


@_result
def topics_to_auto_created_tables(duck: Duck) -> Iterator[tuple]:
    registry = _load_registry(duck)
    latest_schemas = _load_latest_schemas(duck)
    tables = defaultdict(list)
    for message in _rows(
        duck, "SELECT DISTINCT *, topic || '-value' AS subject FROM wire_messages"
    ):
        if message.subject in latest_schemas:
            writer = registry.get(plain.read_schema_id(message.payload))
            subject_matches = writer and writer.subject == message.subject
            tables[message.topic].append(
                subject_matches
                and _as_table_row(
                    message.payload, writer, latest_schemas[message.subject].fields
                )
            )
    for topic, rows in tables.items():
        for ordinal, field in enumerate(
            latest_schemas[f"{topic}-value"].fields, start=1
        ):
            branch_types = plain.branches(field)
            declared_type = str(field["type"])
            sql_type = {"long": "bigint", "bytes": "binary"}.get(
                branch_types[-1], branch_types[-1]
            )
            if "timestamp-millis" in declared_type:
                sql_type = "timestamp_ntz" if "local-" in declared_type else "timestamp"
            non_null_count = sum(row[field["name"]] is not None for row in rows if row)
            yield (
                topic,
                field["name"],
                ordinal,
                sql_type,
                "null" in branch_types,
                non_null_count,
            )


@_result
def topic_catalog(duck: Duck) -> Iterator[tuple]:
    latest_schemas = _load_latest_schemas(duck)
    stats_sql = """SELECT topic, count(DISTINCT log_partition), count(*), count(*) - count(payload),
        min(log_time), max(log_time) FROM (SELECT DISTINCT * FROM wire_messages) GROUP BY topic"""
    for row in duck.execute(stats_sql).fetchall():
        schema = latest_schemas.get(f"{row[0]}-value")
        yield (
            *row,
            schema and schema.version_no,
            schema and ",".join(field["name"] for field in schema.fields),
        )


def _find_incompatible_fields(
    reader: list[dict], writer: list[dict]
) -> tuple[str, str]:
    """Return the reader-only fields without a default and the fields incompatible with the writer's type."""
    writer_types = {field["name"]: plain.branches(field) for field in writer}
    missing = {
        field["name"]
        for field in reader
        if field["name"] not in writer_types and "default" not in field
    }
    conflicts = {
        field["name"]
        for field in reader
        for writer_type in writer_types.get(field["name"], ())
        if not any(
            plain.is_type_compatible(writer_type, branch)
            for branch in plain.branches(field)
        )
    }
    return ",".join(sorted(missing)), ",".join(sorted(conflicts))


@_result
def schema_backward_check(duck: Duck) -> Iterator[tuple]:
    latest_schemas = _load_latest_schemas(duck)
    for proposal in _rows(duck, "FROM schema_proposals"):
        fields = plain.parse_flat_fields(proposal.schema_text)
        current = latest_schemas.get(proposal.subject)
        if fields is None or current is None:
            yield (
                proposal.proposal_id,
                "invalid" if fields is None else "new_subject",
                None,
                "",
                "",
            )
        else:
            incompatible_fields = _find_incompatible_fields(fields, current.fields)
            status = "incompatible" if any(incompatible_fields) else "compatible"
            yield (
                proposal.proposal_id,
                status,
                current.version_no,
                *incompatible_fields,
            )


@_result
def schema_compatibility_levels(duck: Duck) -> Iterator[tuple]:
    registry = _load_registry(duck).values()
    for proposal in _rows(duck, "FROM schema_proposals"):
        fields = plain.parse_flat_fields(proposal.schema_text)
        if fields is not None:
            versions = [
                schema.fields
                for schema in registry
                if schema.subject == proposal.subject
            ]
            backward = [
                not any(_find_incompatible_fields(fields, version))
                for version in versions
            ]
            forward = [
                not any(_find_incompatible_fields(version, fields))
                for version in versions
            ]
            yield (
                proposal.proposal_id,
                all(backward[-1:]),
                all(forward[-1:]),
                all(backward),
                all(forward),
            )


@_result
def schema_write_gate(duck: Duck) -> Iterator[tuple]:
    registry = _load_registry(duck)
    checks = {row[0]: row[1:3] for row in schema_backward_check(duck)}
    for proposal in _rows(duck, "FROM schema_proposals"):
        status, version = checks[proposal.proposal_id]
        matching_versions = [
            schema.version_no
            for schema in registry.values()
            if schema.subject == proposal.subject
            and plain.parse_json_object(schema.schema_text)
            == plain.parse_json_object(proposal.schema_text)
        ]
        if status == "invalid":
            yield (proposal.proposal_id, "invalid", None)
        elif matching_versions:
            yield (proposal.proposal_id, "known", min(matching_versions))
        elif not proposal.auto_register:
            yield (proposal.proposal_id, "not_found", None)
        elif status == "incompatible":
            yield (proposal.proposal_id, "incompatible", None)
        else:
            yield (proposal.proposal_id, "registered", (version or 0) + 1)


@_result
def schema_registration(duck: Duck) -> Iterator[tuple]:
    outcomes = {row[0]: row[1:] for row in schema_write_gate(duck)}
    new_schemas = {}
    for proposal in _rows(duck, "FROM schema_proposals ORDER BY proposal_id"):
        if outcomes[proposal.proposal_id][0] == "registered":
            new_schemas.setdefault(proposal.subject, proposal.schema_text)
    versions = duck.sql(
        "SELECT schema_id, subject, version_no, schema_text FROM schema_versions"
    ).fetchall()
    yield from versions
    for schema_id, subject in enumerate(
        new_schemas, start=max((row[0] for row in versions), default=0) + 1
    ):
        last_version = max((row[2] for row in versions if row[1] == subject), default=0)
        yield (schema_id, subject, last_version + 1, new_schemas[subject])


@_result
def json_decode_quarantine(duck: Duck) -> Iterator[tuple]:
    for line in _rows(duck, "FROM console_lines"):
        key, separator, value = line.line_text.partition(",")
        record = plain.parse_json_object(value)
        if not separator:
            yield (line.line_id, None, "no_separator", None, None)
        elif record is None:
            yield (line.line_id, key, "malformed", None, None)
        elif record.get("id") is None or record.get("temperature") is None:
            yield (line.line_id, key, "missing_field", None, None)
        elif plain.is_integer(record["id"], 64) and plain.is_integer(
            record["temperature"], 32
        ):
            yield (line.line_id, key, "ok", record["id"], record["temperature"])
        else:
            yield (line.line_id, key, "wrong_type", None, None)


@_result
def json_field_profile(duck: Duck) -> list[tuple]:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        int: "integer",
        float: "number",
    }
    object_count, line_ids = 0, defaultdict(list)
    for line in _rows(duck, "FROM console_lines"):
        record = plain.parse_json_object(line.line_text.partition(",")[2])
        object_count += record is not None
        for name, value in (record or {}).items():
            line_ids[name, json_types[type(value)]].append(line.line_id)
    return [
        (*field, len(ids), len(ids) / object_count, min(ids))
        for field, ids in line_ids.items()
    ]


@_result
def key_hash_placement(duck: Duck) -> Iterator[tuple]:
    keys_sql = "SELECT DISTINCT topic, log_partition, log_offset, record_key FROM wire_messages"
    for *log_position, key in duck.execute(keys_sql).fetchall():
        yield (
            (*log_position, None, None, None)
            if key is None
            else (
                *log_position,
                key,
                plain.murmur2(key),
                plain.murmur2(key) % 6,
            )
        )


def sigma_clip(values: list[float]) -> tuple:
    """Apply 3-sigma clipping and return (inlier count, outlier count, passes, mean, standard deviation)."""
    remaining, passes = values, 0
    while len(remaining) > 1:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [
            value
            for value in remaining
            if not stddev or abs(value - mean) <= 3 * stddev
        ]
        if len(inliers) == len(remaining):
            return (len(remaining), len(values) - len(remaining), passes, mean, stddev)
        remaining, passes = inliers, passes + 1
    return (1, len(values) - 1, passes, remaining[0], None)


@_result
def sensor_clipped_baseline(duck: Duck) -> list[tuple]:
    series_sql = """SELECT sensor_id, list(temperature) FROM (SELECT DISTINCT * FROM sensor_telemetry)
        WHERE sensor_id IS NOT NULL AND isfinite(temperature) GROUP BY sensor_id"""
    return [
        (sensor_id, *sigma_clip(values))
        for sensor_id, values in duck.execute(series_sql).fetchall()
    ]


@_result
def sensor_anomaly_scores(duck: Duck) -> Iterator[tuple]:
    readings = _rows(
        duck,
        "SELECT DISTINCT *, [temperature, humidity, soil_fertility] AS point FROM sensor_telemetry",
    )
    readings = [
        row
        for row in readings
        if None not in row.point and all(map(math.isfinite, row.point))
    ]
    last_day = max((row.log_time.date() for row in readings), default=None)
    history = np.array(
        [row.point for row in readings if row.log_time.date() < last_day]
    )
    can_fit = len(history) >= 4 and np.linalg.matrix_rank(np.cov(history.T)) == 3
    mean, inv_cov = (
        (history.mean(axis=0), np.linalg.inv(np.cov(history.T)))
        if can_fit
        else (None, None)
    )
    for row in readings:
        if row.log_time.date() == last_day:
            score = (
                float((row.point - mean) @ inv_cov @ (row.point - mean))
                if can_fit
                else None
            )
            yield (
                row.log_partition,
                row.log_offset,
                row.sensor_id,
                score,
                score > 16.27 if can_fit else None,
            )
