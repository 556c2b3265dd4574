"""Column expressions for parsing flat Avro record schemas and checking reader/writer compatibility."""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each Avro primitive writer type to its compatible reader types.
TYPE_PROMOTIONS = {
    "null": ("null",),
    "boolean": ("boolean",),
    "int": ("int", "long", "float", "double"),
    "long": ("long", "float", "double"),
    "float": ("float", "double"),
    "double": ("double",),
    "bytes": ("bytes", "string"),
    "string": ("string", "bytes"),
}

_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
_PARSED_SCHEMA_DDL = """fingerprint string, layout string,
    fields array<struct<name string, branches array<string>, logical_type string, default_json string>>"""


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("not a flat Avro record schema")


def _parse_number(text: str) -> float | int:
    number = float(text)
    return int(number) if number.is_integer() else number


def _parse_field(field: dict) -> dict:
    union = field["type"] if isinstance(field["type"], list) else [field["type"]]
    types = [
        branch if isinstance(branch, dict) else {"type": branch} for branch in union
    ]
    branches = [branch["type"] for branch in types]
    _require(re.fullmatch(_NAME_PATTERN, field["name"]))
    _require(branches and len(TYPE_PROMOTIONS.keys() & branches) == len(branches))
    logical_type = next(
        (branch.get("logicalType") for branch in types if branch["type"] != "null"),
        None,
    )
    return {
        "name": field["name"],
        "branches": branches,
        "logical_type": (
            logical_type
            if isinstance(logical_type, str) and logical_type.isascii()
            else None
        ),
        "default_json": json.dumps(field["default"]) if "default" in field else None,
    }


def describe_schema(text: str) -> dict | None:
    """Parse one schema string into the structure described in `parse_schema`, or return None if invalid."""
    try:
        schema = json.loads(
            text, parse_float=_parse_number, parse_constant=lambda name: _require(False)
        )
        _require(schema["type"] == "record" and isinstance(schema["fields"], list))
        _require(re.fullmatch(rf"{_NAME_PATTERN}(\.{_NAME_PATTERN})*", schema["name"]))
        fields = [_parse_field(field) for field in schema["fields"]]
        _require(len({field["name"] for field in fields}) == len(fields))
        canonical = json.dumps(schema, sort_keys=True)
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    # Even a single-branch union is encoded with a branch index, so the layout keeps it as a list.
    union_flags = [isinstance(field["type"], list) for field in schema["fields"]]
    layout = [
        (
            field["name"],
            field["branches"] if is_union else field["branches"][0],
            field["default_json"],
        )
        for field, is_union in zip(fields, union_flags)
    ]
    return {
        "fingerprint": hashlib.sha256(canonical.encode()).hexdigest(),
        "layout": json.dumps(layout, separators=(",", ":")),
        "fields": fields,
    }


def parse_schema(text: str) -> Column:
    """Parse a schema string into struct<fingerprint, layout, fields>; null unless it is a valid flat record.

    Schemas that are equal as parsed JSON share a `fingerprint`. `layout` is the compact representation used
    by the binary codec.
    """
    result_type = StructType.fromDDL(_PARSED_SCHEMA_DDL)
    arrow_type = to_arrow_type(result_type)

    def parse_avro_schema(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(describe_schema, texts.to_pylist())), arrow_type)

    # Marked nondeterministic so that filter pushdown does not duplicate the UDF call.
    return F.arrow_udf(parse_avro_schema, result_type).asNondeterministic()(text)


def _filter_field_names(fields: str, predicate: Callable[[Column], Column]) -> Column:
    return F.sort_array(F.filter(fields, predicate)["name"])


def added_fields_without_default(reader: str, writer: str) -> Column:
    """Return the sorted names of `reader` fields that are missing from `writer` and have no default."""

    def is_added_without_default(field: Column) -> Column:
        return field["default_json"].isNull() & ~F.array_contains(
            F.col(writer)["name"], field["name"]
        )

    return _filter_field_names(reader, is_added_without_default)


def fields_with_incompatible_types(reader: str, writer: str) -> Column:
    """Return the sorted names of shared fields where a writer branch has no compatible reader branch."""
    promotions = F.from_json(
        F.lit(json.dumps(TYPE_PROMOTIONS)), "map<string, array<string>>"
    )

    def has_incompatible_type(field: Column) -> Column:
        def is_unreadable(branch: Column) -> Column:
            return ~F.arrays_overlap(promotions[branch], field["branches"])

        matching_fields = F.filter(
            writer, lambda writer_field: writer_field["name"] == field["name"]
        )
        return F.exists(F.flatten(matching_fields["branches"]), is_unreadable)

    return _filter_field_names(reader, has_incompatible_type)
