"""Avro binary codec for flat records, vectorized field by field over Arrow batches.

Spark's `from_avro` and `to_avro` require an optional package and take one fixed schema, while a topic mixes
schemas and contains corrupt messages. Here each row carries its writer layout, joined from the schema
registry, and rows with the same layout are processed together with NumPy.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.functions.avro_schema import TYPE_PROMOTIONS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strings stay binary here; UTF-8 validation happens in Spark.
_ARROW_TYPES = {
    "null": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.binary(),
}
# Avro primitives whose Spark SQL type names differ.
_SQL_TYPE_NAMES = {"long": "bigint", "bytes": "binary", "null": "binary"}
_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}


class ReaderField(NamedTuple):
    """A field of the reader schema.

    If the writer schema lacks the field, `default_json` is used; with no default, the schemas are incompatible.
    An unreadable writer type is also incompatible, unless the field is `lenient` and reads as null instead.
    """

    name: str
    type: str
    nullable: bool = False
    default_json: str | None = None
    lenient: bool = False

    @property
    def sql_type(self) -> str:
        return _SQL_TYPE_NAMES.get(self.type, self.type)


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _build_default_array(
    default_json: str, kind: str, num_rows: int
) -> pa.Array | None:
    """Return an array filled with the default value, or None if the default is invalid for type `kind`."""
    value = json.loads(default_json)
    try:
        if isinstance(value, str):
            value = value.encode("latin-1" if kind == "bytes" else "utf-8")
        elif value is not None and kind in ("float", "double"):
            value = float(value)
        return pa.repeat(pa.scalar(value, _ARROW_TYPES[kind]), num_rows)
    except (ValueError, TypeError, OverflowError):
        return None


class _BatchReader:
    """Tracks a read offset per message in a batch, and flags truncated or malformed messages as `broken`."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.broken = np.zeros(len(bodies), bool)

    def take(
        self, mask: np.ndarray, num_bytes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read `num_bytes` from the rows selected by `mask`; return the bytes and the per-row lengths."""
        self.broken |= mask & ((num_bytes < 0) | (num_bytes > self.end - self.position))
        lengths = np.where(mask & ~self.broken, num_bytes, 0)
        self.position += lengths
        indices = np.repeat(self.position - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        return self.data[indices], lengths

    def zigzag(self, mask: np.ndarray, max_bits: int) -> np.ndarray:
        """Read a zigzag varint of at most `max_bits` bits from the rows selected by `mask`."""
        unsigned = np.zeros(len(mask), np.uint64)
        pending = np.flatnonzero(mask & ~self.broken)
        for shift in range(0, max_bits, 7):
            truncated = self.position[pending] >= self.end[pending]
            self.broken[pending[truncated]] = True
            pending = pending[~truncated]
            byte = self.data[self.position[pending]]
            self.position[pending] += 1
            unsigned[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte >> min(7, max_bits - shift) != 0]
        self.broken[pending] = True
        return (unsigned >> 1).astype(np.int64) ^ -(unsigned & 1).astype(np.int64)

    def read(self, kind: str, mask: np.ndarray) -> pa.Array:
        """Read one value from the rows selected by `mask`. Results for other rows are undefined."""
        if kind == "null":
            return pa.nulls(len(mask))
        if kind in ("int", "long"):
            return pa.array(self.zigzag(mask, 32 if kind == "int" else 64))
        if kind in ("bytes", "string"):
            return _build_binary_array(*self.take(mask, self.zigzag(mask, 64)))
        values = np.zeros(len(mask), _FIXED_WIDTH_DTYPES[kind])
        data, lengths = self.take(mask, values.itemsize)
        values[lengths > 0] = data.view(values.dtype)
        if kind == "boolean":
            self.broken |= values > 1
        return pa.array(values)


def _can_read_type(field: ReaderField, writer_type: str) -> bool:
    return (
        field.nullable
        if writer_type == "null"
        else field.type in TYPE_PROMOTIONS[writer_type]
    )


def decode_bodies(
    layout: list, bodies: pa.Array, reader_fields: Sequence[ReaderField]
) -> pa.Array:
    """Decode records of one writer layout as struct<status, field_0, field_1, ...>, in reader field order."""
    num_rows = len(bodies)
    decoder = _BatchReader(bodies)
    all_rows = np.ones(num_rows, bool)
    unmatched_fields = {field.name: field for field in reader_fields}
    values = {
        field.name: pa.nulls(num_rows, _ARROW_TYPES[field.type])
        for field in reader_fields
    }
    schema_incompatible = False
    row_incompatible = np.zeros(num_rows, bool)

    for name, branches, _ in layout:
        field, kinds = unmatched_fields.pop(name, None), _kinds(branches)
        branch_indices = (
            decoder.zigzag(all_rows, 32)
            if isinstance(branches, list)
            else np.zeros(num_rows, int)
        )
        decoder.broken |= (branch_indices < 0) | (branch_indices >= len(kinds))
        strict = field is not None and not field.lenient
        schema_incompatible |= strict and not any(
            _can_read_type(field, kind) for kind in kinds
        )
        for index, kind in enumerate(kinds):
            mask = branch_indices == index
            decoded = decoder.read(kind, mask)
            if field and _can_read_type(field, kind):
                values[name] = pc.if_else(
                    mask, decoded.cast(values[name].type, safe=False), values[name]
                )
            elif strict:
                row_incompatible |= mask

    for name, field in unmatched_fields.items():
        default = field.default_json and _build_default_array(
            field.default_json, field.type, num_rows
        )
        if default is None or (default.null_count and not field.nullable):
            schema_incompatible = True
        else:
            values[name] = default

    status_codes = np.select(
        [all_rows & schema_incompatible, decoder.broken, row_incompatible], [1, 2, 1], 0
    )
    status = pa.array(["ok", "incompatible", "corrupt"]).take(status_codes)
    return pa.StructArray.from_arrays(
        [status, *values.values()], fields=list(_decoded_type(reader_fields))
    )


def _kinds(branches: list[str] | str) -> list[str]:
    return branches if isinstance(branches, list) else [branches]


def _decoded_type(reader_fields: Sequence[ReaderField]) -> pa.StructType:
    value_fields = [
        (f"field_{index}", _ARROW_TYPES[field.type])
        for index, field in enumerate(reader_fields)
    ]
    return pa.struct([("status", pa.string()), *value_fields])


def _encode_zigzag(numbers: np.ndarray) -> pa.Array:
    numbers = numbers.astype(np.int64)
    unsigned = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(
        0, max(1, int(unsigned.max(initial=0)).bit_length()), 7, dtype=np.uint64
    )
    remaining = unsigned[:, None] >> shifts
    byte_mask = (remaining > 0) | (shifts == 0)
    varint_bytes = (remaining & 0x7F).astype(np.uint8) | (
        (remaining > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_primitive(kind: str, values: pa.Array) -> pa.Array:
    """Encode each value as the Avro primitive `kind`; null where the value is invalid for that type."""
    is_integer = pa.types.is_integer(values.type)
    valid = values.is_valid()
    is_numeric = is_integer or pa.types.is_floating(values.type)
    is_string_or_binary = values.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    )
    if kind == "null":
        encoded, valid = pa.scalar(b""), values.is_null()
    elif kind in ("int", "long") and is_integer:
        np_values = values.fill_null(0).to_numpy()
        encoded = _encode_zigzag(np_values)
        if kind == "int":
            valid = pc.and_(valid, np_values == np_values.astype(np.int32))
    elif kind in ("bytes", "string") and is_string_or_binary:
        data = values.cast(pa.binary()).fill_null(b"")
        encoded = pc.binary_join_element_wise(
            _encode_zigzag(pc.binary_length(data).to_numpy()), data, b""
        )
    elif kind in _FIXED_WIDTH_DTYPES and (
        values.type == pa.bool_() if kind == "boolean" else is_numeric
    ):
        filled = values.fill_null(False if kind == "boolean" else 0)
        np_values = filled.to_numpy(zero_copy_only=False).astype(
            _FIXED_WIDTH_DTYPES[kind]
        )
        encoded = _build_binary_array(
            np_values.view(np.uint8), np.full(len(np_values), np_values.itemsize)
        )
    else:
        return pa.nulls(len(values), pa.binary())
    return pc.if_else(valid, encoded, pa.scalar(None, pa.binary()))


def encode_records(layout: list, records: pa.StructArray) -> pa.Array:
    """Encode records in one writer layout, matching fields by name; null where a record does not conform."""
    num_rows = len(records)
    columns = dict(zip(records.type.names, records.flatten()))
    parts = [pa.repeat(b"", num_rows)]
    for name, branches, default_json in layout:
        kinds, values = _kinds(branches), columns.get(name)
        if values is None and default_json is not None:
            values = _build_default_array(default_json, kinds[0], num_rows)
        if values is None:
            return pa.nulls(num_rows, pa.binary())
        encodings = [_encode_primitive(kind, values) for kind in kinds]
        if isinstance(branches, list):
            indexed = enumerate(encodings)
            encodings = [
                pc.binary_join_element_wise(bytes([2 * i]), body, b"")
                for i, body in indexed
            ]
        parts.append(pc.coalesce(*encodings))
    return pc.binary_join_element_wise(*parts, b"")


def _apply_per_layout(
    layouts: pa.Array, values: pa.Array, convert: Callable, result_type: pa.DataType
) -> pa.Array:
    """Group rows by layout and apply `convert(layout, values)` to each group; null where there is no layout."""
    encoded = layouts.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    groups = np.split(order, np.cumsum(np.bincount(codes))[:-1])
    parts = [
        (
            convert(json.loads(layout), values.take(indices))
            if layout
            else pa.nulls(len(indices), result_type)
        )
        for layout, indices in zip(encoded.dictionary.to_pylist(), groups)
    ]
    return pa.concat_arrays([pa.nulls(0, result_type), *parts]).take(np.argsort(order))


def decode_avro(
    layout: str, body: Column, reader_fields: Sequence[ReaderField]
) -> Column:
    """Decode to struct<status, field_0, ...> with status ok, incompatible or corrupt; null without a layout.

    Trailing bytes after a record are ignored.
    """
    result_type = _decoded_type(reader_fields)

    def read_avro(layouts: pa.Array, bodies: pa.Array) -> pa.Array:
        return _apply_per_layout(
            layouts,
            bodies,
            lambda writer, group: decode_bodies(writer, group, reader_fields),
            result_type,
        )

    return F.arrow_udf(read_avro, from_arrow_type(result_type)).asNondeterministic()(
        layout, body
    )


def encode_avro(layout: str, record: Column) -> Column:
    """Encode a struct as Avro binary; null if the layout is missing or the struct does not conform to it."""

    def write_avro(layouts: pa.Array, records: pa.Array) -> pa.Array:
        return _apply_per_layout(layouts, records, encode_records, pa.binary())

    return F.arrow_udf(write_avro, "binary").asNondeterministic()(layout, record)
