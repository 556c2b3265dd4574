"""Simple, unoptimized row-by-row reference implementations of the library's column operations."""

from __future__ import annotations

import io
import json
import re
import struct

PRIMITIVE_TYPES = (
    "null",
    "boolean",
    "int",
    "long",
    "float",
    "double",
    "bytes",
    "string",
)
NUMERIC_TYPES = ("int", "long", "float", "double")
STRUCT_FORMATS = {"float": "<f", "double": "<d"}


class Damaged(Exception):
    """Raised when a record cannot be encoded or decoded with the given schema."""


def branches(field: dict) -> list[str]:
    union = field["type"] if isinstance(field["type"], list) else [field["type"]]
    return [branch["type"] if isinstance(branch, dict) else branch for branch in union]


def is_type_compatible(writer_type: str, reader_type: str) -> bool:
    if writer_type in NUMERIC_TYPES and reader_type in NUMERIC_TYPES:
        return NUMERIC_TYPES.index(writer_type) <= NUMERIC_TYPES.index(reader_type)
    return writer_type == reader_type or {writer_type, reader_type} == {
        "string",
        "bytes",
    }


def parse_json_object(text: str | bytes | None) -> dict | None:
    """Parse `text` as a single standard JSON object, returning None for any other input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def is_integer(value: object, bits: int) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def parse_flat_fields(text: str | None) -> list[dict] | None:
    """Return the fields of a flat Avro record schema, or None if it is invalid or not flat."""
    schema = parse_json_object(text) or {}
    fields = schema.get("fields")
    is_record = schema.get("type") == "record" and isinstance(schema.get("name"), str)
    if not is_record or not isinstance(fields, list):
        return None
    names = [field.get("name", "") for field in fields]
    if len(
        {name for name in names if re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)}
    ) < len(names):
        return None
    for branch_types in map(branches, fields):
        if not branch_types or any(
            avro_type not in PRIMITIVE_TYPES or branch_types.count(avro_type) > 1
            for avro_type in branch_types
        ):
            return None
    return fields


def write_long(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def write_record(fields: list[dict], record: dict) -> bytes:
    encoded = b""
    for field in fields:
        value, branch_types = record.get(field["name"], field.get("default")), branches(
            field
        )
        avro_type = (
            "null"
            if value is None
            else next(branch for branch in branch_types if branch != "null")
        )
        if avro_type not in branch_types or (
            avro_type == "int" and not is_integer(value, 32)
        ):
            raise Damaged
        if isinstance(field["type"], list):
            encoded += write_long(branch_types.index(avro_type))
        if avro_type in ("int", "long"):
            encoded += write_long(value)
        elif avro_type in STRUCT_FORMATS:
            encoded += struct.pack(STRUCT_FORMATS[avro_type], value)
        elif avro_type == "boolean":
            encoded += bytes([value])
        elif avro_type != "null":
            data = value.encode() if isinstance(value, str) else value
            encoded += write_long(len(data)) + data
    return encoded


def frame_payload(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body


def read_schema_id(payload: bytes | None) -> int | None:
    return (
        int.from_bytes(payload[1:5], "big")
        if payload and len(payload) >= 5 and payload[0] == 0
        else None
    )


def read_record(fields: list[dict], body: bytes) -> dict[str, tuple[str, object]]:
    """Decode an Avro record into a (writer type, value) pair per field. Strings are left as bytes."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise Damaged
        return stream.read(size)

    def read_zigzag_varint(bits: int) -> int:
        unsigned = 0
        for shift in range(0, bits, 7):
            (byte,) = read_bytes(1)
            unsigned += (byte % 128) << shift
            if byte < 128 and unsigned < 2**bits:
                return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
        raise Damaged

    record = {}
    for field in fields:
        branch_index = read_zigzag_varint(32) if isinstance(field["type"], list) else 0
        if branch_index not in range(len(branches(field))):
            raise Damaged
        avro_type = branches(field)[branch_index]
        value = None
        if avro_type in ("int", "long"):
            value = read_zigzag_varint(32 if avro_type == "int" else 64)
        elif avro_type in STRUCT_FORMATS:
            (value,) = struct.unpack(
                STRUCT_FORMATS[avro_type],
                read_bytes(struct.calcsize(STRUCT_FORMATS[avro_type])),
            )
        elif avro_type == "boolean":
            value = {b"\0": False, b"\1": True}.get(read_bytes(1))
            if value is None:
                raise Damaged
        elif avro_type != "null":
            value = read_bytes(read_zigzag_varint(64))
        record[field["name"]] = (avro_type, value)
    return record


def murmur2(key: str) -> int:
    data, multiplier = key.encode(), 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 <= len(data):
            word = word * multiplier % 2**32
            state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
        else:
            state = (state ^ word) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31
