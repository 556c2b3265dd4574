"""Column expressions for topic messages: key-value lines, headers and schema id framing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A framed payload starts with magic byte 0, followed by the writer schema id as four big-endian bytes.
FRAME_BYTES = 5
MAX_SCHEMA_ID = 0xFFFFFFFF

HEADERS_TYPE = "array<struct<header_key string, header_value binary>>"


def split_keyed_line(line: str, separator: str = ",") -> tuple[Column, Column]:
    """Split a line at the first separator into an untrimmed key and value; both null if there is none."""
    separator_pos = F.nullif(F.instr(line, separator), F.lit(0))
    return F.substr(line, F.lit(1), separator_pos - 1), F.substr(
        line, separator_pos + len(separator)
    )


def build_headers(**values: object) -> Column:
    """Build a header array from keyword arguments, encoding each literal or column value as UTF-8."""
    headers = (
        F.struct(F.lit(name), F.lit(value).cast("string"))
        for name, value in values.items()
    )
    return F.array(*headers).cast(HEADERS_TYPE)


def get_header_text(headers: str, name: str) -> Column:
    """Return the last value of the named header as a string; null if it is missing, null or invalid UTF-8."""
    last = F.try_element_at(
        F.filter(headers, lambda header: header["header_key"] == name), F.lit(-1)
    )
    return F.try_validate_utf8(last["header_value"].cast("string"))


def extract_frame(payload: str) -> Column:
    """Return the frame (magic byte and schema id); null if the payload is not framed."""
    is_framed = (F.length(payload) >= FRAME_BYTES) & (
        F.substring(payload, 1, 1) == F.lit(b"\0")
    )
    return F.when(is_framed, F.substring(payload, 1, FRAME_BYTES))


def extract_body(payload: str) -> Column:
    """Return the payload bytes after the frame."""
    return F.substr(payload, F.lit(FRAME_BYTES + 1))


def extract_schema_id(payload: str) -> Column:
    """Return the schema id from a payload's frame; null if the payload is not framed."""
    return F.conv(F.hex(extract_frame(payload)), 16, 10).cast("bigint")


def build_frame(schema_id: Column) -> Column:
    """Build the frame for a schema id; null if the id is out of range."""
    frame_hex = F.lpad(F.hex(schema_id), 2 * FRAME_BYTES, "0")
    return F.when(schema_id.between(0, MAX_SCHEMA_ID), F.unhex(frame_hex))
