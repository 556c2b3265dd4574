"""Test column functions and the Avro codec against pure-Python reference implementations.

The corrupt payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.avro_binary import ReaderField, decode_bodies, encode_records
from millrace.functions.avro_schema import describe_schema
from millrace.functions.messages import split_keyed_line
from millrace.functions.numbers import to_cents
from millrace.operators.transforms import apply_transforms, resolve_routed_topic
from tests import plain
from tests.awkward import schema_text
from tests.support import create_df, collect_rows

ALL_TYPES_SCHEMA = schema_text(
    ("flag", "boolean"),
    ("small", "int"),
    ("large", ["long", "null"]),
    ("single", "float"),
    ("wide", ["null", "double"]),
    ("raw", "bytes"),
    ("text", ["string"]),
)
FIELDS = plain.parse_flat_fields(ALL_TYPES_SCHEMA)
LAYOUT = json.loads(describe_schema(ALL_TYPES_SCHEMA)["layout"])
READER_FIELDS = [
    ReaderField(
        field["name"],
        min(set(plain.branches(field)) - {"null"}),
        "null" in plain.branches(field),
    )
    for field in FIELDS
]


@pytest.fixture(scope="module")
def records():
    """Generate records with integers around every varint length boundary, extreme floats and long strings."""
    rng = random.Random(2)

    def random_int(bits):
        limit = 2 ** rng.randrange(bits)
        return rng.choice((-limit, limit - 1, limit // 2, rng.randrange(-limit, limit)))

    def random_float(dtype):
        extremes = (
            0,
            -0.0,
            np.inf,
            -np.inf,
            np.finfo(dtype).max,
            np.finfo(dtype).smallest_subnormal,
        )
        return float(
            dtype(rng.choice((*extremes, rng.uniform(-1e6, 1e6), rng.random())))
        )

    def random_length():
        return rng.choice((0, 1, 5, 63, 64, 300))

    return [
        {
            "flag": rng.random() < 0.5,
            "small": random_int(32),
            "large": rng.choice((None, random_int(64), random_int(64))),
            "single": random_float(np.float32),
            "wide": rng.choice((None, random_float(np.float64))),
            "raw": rng.randbytes(random_length()),
            "text": "".join(rng.choices("a\0ñ～🌱", k=random_length())).encode(),
        }
        for _ in range(5000)
    ]


def _decode(bodies, reader_fields=READER_FIELDS, layout=LAYOUT):
    decoded = decode_bodies(layout, pa.array(bodies, pa.binary()), reader_fields)
    return [tuple(row.values()) for row in decoded.to_pylist()]


@pytest.mark.parametrize("batch_size", [1, 7, 5000])
def test_avro_round_trip_preserves_records(records, batch_size):
    for start in range(0, 500, batch_size):
        batch = records[start : start + batch_size]
        bodies = encode_records(LAYOUT, pa.array(batch)).to_pylist()
        assert bodies == [plain.write_record(FIELDS, record) for record in batch]
        assert _decode(bodies) == [("ok", *record.values()) for record in batch]


def test_corrupt_avro_record_is_flagged_without_affecting_others(records):
    def get_expected_status(body):
        try:
            plain.read_record(FIELDS, body)
        except plain.Damaged:
            return "corrupt"
        return "ok"

    def corrupt_body(body):
        position = rng.randrange(40)
        return (
            body[:position]
            + rng.randbytes(rng.randrange(13))
            + rng.choice((b"", body[position:]))
        )

    rng = random.Random(3)
    bodies = [corrupt_body(plain.write_record(FIELDS, record)) for record in records]
    for batch in (bodies, [b""], *zip(bodies[:200])):
        assert [row[0] for row in _decode(batch)] == list(
            map(get_expected_status, batch)
        )


@pytest.mark.parametrize(
    "field, expected",
    [
        (ReaderField("n", "double"), ("ok", 3.0)),
        (ReaderField("absent", "string", default_json='"x"'), ("ok", b"x")),
        (ReaderField("n", "int", nullable=True, lenient=True), ("ok", None)),
        (ReaderField("n", "int"), ("incompatible", None)),
        (ReaderField("absent", "long"), ("incompatible", None)),
    ],
)
def test_avro_reader_widens_types_and_applies_defaults_but_never_narrows(
    field, expected
):
    assert _decode([plain.write_long(3)], [field], [("n", "long", None)]) == [expected]


def test_to_cents_rounds_exact_float_value(spark):
    prices = np.float32(
        [*(np.arange(-400, 400) / 200), 0.125, -0.375, 2.675, 99_999_992]
    ).tolist()
    df = create_df(
        spark, "price float", zip([*prices, 1e8, float("nan"), float("inf"), None])
    )
    expected = [
        Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) for price in prices
    ]
    assert collect_rows(df.select(to_cents("price"))) == list(
        zip(expected + [None] * 4)
    )


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(spark_at_scale):
    instant = times.instant_from_millis("millis")
    df = create_df(
        spark_at_scale, "millis bigint", zip([-1, times.MAX_EPOCH_MILLIS + 1])
    )
    converted_df = df.withColumn(
        "local", times.local_time_from_millis("millis")
    ).select(
        times.floor_time(instant, times.HOUR),
        times.period_index(instant, times.DAY),
        times.utc_date(instant),
        times.utc_week_start(instant),
        "local",
        times.local_millis("local"),
    )
    hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    local = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    assert collect_rows(converted_df) == [
        (hour, -1, date(1969, 12, 31), date(1969, 12, 29), local, -1),
        (None,) * 6,
    ]


def test_split_keyed_line_matches_multi_character_separator_literally(spark):
    df = create_df(spark, "line string", zip(["a.*b.*c", ".*", "abc"]))
    key, value = split_keyed_line("line", ".*")
    assert collect_rows(df.select(key.alias("key"), value.alias("value"))) == [
        ("a", "b.*c"),
        ("", ""),
        (None, None),
    ]


def test_transforms_apply_in_order_and_routing_requires_full_match(spark):
    transforms = [
        {"type": "fields_to_key", "fields": ["category", "sold"]},
        {"type": "extract_key", "field": "category"},
        {"type": "route_topic", "pattern": "db-(.*)|old", "replacement": "new-$1"},
        {"type": "millis_to_timestamp", "field": "sold"},
        {"type": "decimals_to_double"},
    ]
    rows = [
        (topic, "seeds", 1000, Decimal("0.10"))
        for topic in ("db-sales", "my-db-sales", "older")
    ]
    df = create_df(
        spark, "topic string, category string, sold bigint, price decimal(10,2)", rows
    )
    expected_values = ("seeds", datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC), 0.1, "seeds")
    assert collect_rows(apply_transforms(df, transforms)) == [
        (topic, *expected_values) for topic in ("new-sales", "my-db-sales", "older")
    ]
    assert resolve_routed_topic(spark, "db-users", transforms) == "new-users"
    with pytest.raises(ValueError, match="unknown transform"):
        apply_transforms(df.select(F.lit(1)), [{"type": "rename"}])
