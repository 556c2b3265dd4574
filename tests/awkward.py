"""Small edge-case datasets: ties, boundary values, nulls, corrupt data and a hot key on a third of the rows.

All data is synthetic, including the deliberately corrupted messages and lines.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.plain import parse_flat_fields, frame_payload, write_record

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 6, 1, 22, tzinfo=UTC)

_TIME_STEPS = (0, 0, 0, 0.001, 0.999, 10, 10, 50, 60, 60, 300, 300, 900, 1800, 3600)
_DELAYS = (0.001, 10, 60, 70, 600, 3600, 6 * 3600, 86_340, 86_400, 86_460, 108_000)
_KEYS = (*map(str, range(1, 10)), None, "", " 7", "ñ", "🌱", "～")
# Topic and consumer group names that are unsafe to use directly as directory names.
_EDGE_CASE_NAMES = ("", "a=b/007", " 50% {x}, *", "ñ🌱", "é🌱", "_hidden")
_CATEGORIES = ("soil", "Seeds", "seeds ", "", "tools/ñ", "c" * 100)


def schema_text(*fields: tuple, **attributes: object) -> str:
    """Build an Avro record schema as JSON from (name, type) and (name, type, default) tuples."""
    field_defs = [dict(zip(("name", "type", "default"), field)) for field in fields]
    return json.dumps(
        {"type": "record", "name": "Sample", "fields": field_defs, **attributes}
    )


_TIMESTAMP_MILLIS = {"type": "long", "logicalType": "timestamp-millis"}
_READING_FIELDS = (("id", "long"), ("temperature", "int"))
_HUMIDITY_FIELD = ("humidity", ["null", "int"], None)
_READ_AT_FIELD = (
    "read_at",
    ["null", {"type": "long", "logicalType": "local-timestamp-millis"}],
    None,
)
_MEASUREMENT_FIELDS = (
    ("temperature", "float"),
    ("humidity", "float"),
    ("soil_fertility", "float"),
)
_ALERT_FIELDS = (
    ("sensor_id", "string"),
    ("alert_type", "string"),
    ("timestamp", "long"),
    ("details", "string"),
)
_SALE_FIELDS = (
    ("transaction_id", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("quantity", "int"),
)
SCHEMAS = [
    (
        3,
        "temperature-telemetry-value",
        1,
        schema_text(("id", "int"), ("temperature", "int")),
    ),
    (
        140,
        "temperature-telemetry-value",
        2,
        schema_text(*_READING_FIELDS, _HUMIDITY_FIELD),
    ),
    (
        2**31 + 5,
        "temperature-telemetry-value",
        3,
        schema_text(*_READING_FIELDS, _HUMIDITY_FIELD, _READ_AT_FIELD),
    ),
    (
        9,
        "temperature-telemetry-value",
        4,
        schema_text(("id", {"type": "array", "items": "long"})),
    ),
    (
        10,
        "probe-value",
        1,
        schema_text(
            ("note", "string"),
            ("temperature", "int"),
            ("on", "boolean"),
            ("id", "long"),
        ),
    ),
    (11, "probe-value", 2, schema_text(*_READING_FIELDS, ("humidity", "double"))),
    (12, "probe-value", 3, schema_text(*_READING_FIELDS, ("humidity", "double"))),
    (
        7,
        "sensor-telemetry-value",
        1,
        schema_text(
            ("sensor_id", "string"),
            ("timestamp", _TIMESTAMP_MILLIS),
            *_MEASUREMENT_FIELDS,
        ),
    ),
    (8, "sensor-alerts-value", 1, schema_text(*_ALERT_FIELDS)),
    (
        18,
        "sensor-alerts-value",
        2,
        schema_text(*reversed(_ALERT_FIELDS), ("source", "string", "field")),
    ),
    (20, "users-value", 1, schema_text(("userid", "string"), ("visits", "int"))),
    (
        21,
        "users-value",
        2,
        schema_text(("visits", "double"), ("userid", "bytes"), ("on", "boolean", True)),
    ),
    (
        25,
        "mysql-sales_transactions-value",
        1,
        schema_text(*_SALE_FIELDS, ("price", "double"), ("timestamp", "long")),
    ),
    (30, "broken-value", 1, '{"type": "record", "name": "Cut'),
]

JSON_VALUES = (
    '{"id": 1, "temperature": 15}',
    ' {\t"temperature" : -0 ,\r\n"id":9223372036854775807, "humidity": 40 } ',
    '{"id": 1, "id": 2, "temperature": "hot", "temperature": 3, "humidity": 4.0}',
    '{"\\u0069d": 4, "temperature": 5, "meta": {"id": 0, "id": [1, {}]}, "": [], "ñ\\"": "\\\\"}',
    '{"id": 1, "temperature": 2, "note": "' + 'a, \\"b\\" 🌱 ' * 3000 + '"}',
    '{"id": 9223372036854775808, "temperature": 1}',
    '{"id":1,"temperature":-0, "id":-7,"x_1": 123456789012345678901234567890}',
    '{"id": 1, "temperature": 1 2}',
    '{"i d": 1, "temperature": 2, "a,b:c": 3}',
    '{"id": 1, "temperature": 2147483648, "big": ' + "9" * 1500 + ', "huge": -1e999}',
    '{"id": 1, "temperature": 1.0}',
    '{"id": 1e2, "temperature": 1E0}',
    '{"id": "1", "temperature": 1, "end": 0, "error": "x", "items": []}',
    '{"id": 1, "temperature": true, "off": false, "text": "true", "word": "null"}',
    '{"id": 1, "temperature": null}',
    '{"ID": 1, "Temperature": 1}',
    '{"id": {}, "temperature": [1]}',
    "{}",
    '{"id": 1, "temperature": 1} x',
    '{"id": 1, "temperature": 1}}',
    '{"id": 1, "temperature": 1},{"end":0}]} ',
    '{"id": 1, "temperature": 1}],"more":[1',
    '{"id": 1, "temperature": 1} {"id": 2}',
    '{"id": 1, "temperature": 1,}',
    '{"id": 01, "temperature": 1}',
    '{"id": +1, "temperature": 1}',
    '{"id": 1, "temperature": 1.}',
    '{"id": 1, "temperature": NaN}',
    '{"id": 1, "temperature": 1, "x": [-Infinity]}',
    '{"id": 1, "temperature": 1, "x": "\\q"}',
    '{"id": 1, "temperature": 1, "x": "a\tb"}',
    '{"id": 1, /* note */ "temperature": 1}',
    "{'id': 1, 'temperature': 1}",
    "{id: 1, temperature: 1}",
    '﻿{"id": 1, "temperature": 1}',
    '\f{"id": 1, "temperature": 1}',
    '{"id": 1, "tempera',
    '{"id": 1, "temperature": 2, "note": "' + '\\"cut' * 3000,
    '{"id": 1, "x": [{"a": 1}',
    '[{"id": 1, "temperature": 1}]',
    '"text"',
    '""',
    "null",
    "17",
    "",
)


class _RecordGenerator(random.Random):
    def __init__(self, seed: int, max_delay: float):
        super().__init__(seed)
        self.longest_delay = max_delay
        self.delays = [delay for delay in _DELAYS if delay <= max_delay]

    def mostly(
        self, default: object, *alternatives: object, odds: float = 0.85
    ) -> object:
        return default if self.random() < odds else self.choice(alternatives)

    def key(self) -> str | None:
        return self.mostly("7", *_KEYS, odds=1 / 3)

    def log(
        self,
        size: int,
        make_record: Callable[[datetime], tuple],
        steps: Sequence[float] = _TIME_STEPS,
    ) -> list[tuple]:
        """Generate rows in arrival order, with retries and duplicates. Offsets overlap across partitions."""
        rows, clock, position = [], START, 0
        for _ in range(size):
            position += self.randint(1, 4)
            clock += timedelta(
                seconds=self.mostly(self.choice(steps), 6 * 3600, odds=0.995)
            )
            sent_at = clock - timedelta(seconds=self.mostly(0, *self.delays))
            retried = (
                self.choice(rows[-200:])[2:] if rows and self.random() < 0.08 else None
            )
            can_retry = (
                retried and (clock - retried[0]).total_seconds() <= self.longest_delay
            )
            rows.append(
                (
                    *divmod(position, 3),
                    *(retried if can_retry else (sent_at, *make_record(sent_at))),
                )
            )
            if self.random() < 0.08:
                rows.append(self.choice(rows))
        return rows

    def reading(self, sent_at: datetime) -> tuple:
        if self.random() < 0.05:
            return (self.key(), None, None, None, None, None)
        millis = round(sent_at.timestamp() * 1000)
        return (
            self.key(),
            self.mostly(self.randint(1, 3), None, 0, 4),
            self.mostly(self.randint(1, 9), None, -1, 2**40),
            self.mostly(
                self.choice((-3, 19, 20, 29, 30, 31, 35, 36, 39, 40, 45)),
                None,
                -(2**31),
                2**31 - 1,
            ),
            self.mostly(self.randint(0, 100), None, 120),
            self.choice(
                (
                    None,
                    millis,
                    millis // 1000,
                    millis + 86_400_000,
                    millis - 86_400_001,
                    2**63 - 1,
                    -(2**63),
                )
            ),
        )

    def device(self, sent_at: datetime) -> tuple:
        key = self.mostly(self.key(), *map(str, range(10, 80)), odds=0.4)
        if self.random() < 0.1:
            return (key, *[None] * 7)
        latitude, longitude = self.choice(((40.4, -3.7), (-16.5, 180.0), (89.99, 20.0)))
        coordinates = (
            latitude + self.uniform(-0.01, 0.01),
            (longitude + self.uniform(-0.015, 0.015) + 180) % 360 - 180,
        )
        return (
            key,
            self.mostly(1, *range(2, 60), odds=0.5),
            self.mostly(
                "SN0", None, "", *(f"SN{number}" for number in range(90)), odds=0.3
            ),
            self.mostly("v1", None, "v2"),
            self.mostly("A", None, "a", "A "),
            self.mostly(35, None, -10, 40),
            *self.mostly(
                coordinates,
                (0.0, 0.0),
                (NAN, 1.0),
                (None, 1.0),
                (999.0, 0.0),
                (90.0, -180.0),
                (40.4, -3.7),
            ),
        )

    def measures(self, *null_values: None) -> tuple:
        return (
            self.mostly(
                self.choice((20.0, 21.5, 35.0, 35.5, 40.0)),
                NAN,
                INF,
                -INF,
                900.0,
                *null_values,
            ),
            self.mostly(
                self.choice((10.0, 19.9, 20.0, 55.5, 60.0)),
                NAN,
                INF,
                -INF,
                *null_values,
            ),
            self.mostly(self.uniform(30, 90), NAN, 50.0, *null_values),
        )

    def field_reading(self, sent_at: datetime) -> tuple:
        aligned_time = sent_at.replace(minute=15, second=0, microsecond=0)
        pre_epoch = datetime(1969, 12, 31, 23, 50, tzinfo=UTC)
        measured_at = self.mostly(
            sent_at,
            aligned_time,
            aligned_time,
            pre_epoch,
            pre_epoch + timedelta(hours=1),
            None,
            odds=0.7,
        )
        return (self.key(), measured_at, *self.measures(None))

    def sale(self, *edge_cases: str | None) -> tuple:
        return (
            self.mostly(f"tx{self.randint(1, 3)}", "TX1", "🌱" * 50, *edge_cases),
            self.mostly(f"p{self.randint(1, 8)}", "🌱", "～", *edge_cases),
            self.mostly("seeds", *_CATEGORIES, *edge_cases, odds=0.5),
        )

    def till_sale(self, sent_at: datetime) -> tuple:
        price = self.choice(
            (
                10.0,
                10.0,
                19.99,
                0.125,
                -0.125,
                1.005,
                2.675,
                99_999_992.0,
                1e8,
                NAN,
                INF,
                None,
            )
        )
        return (
            *self.sale(None, "x" * 51, "x" * 101),
            self.mostly(1, 0, -2, None),
            price,
        )

    def topic_sale(self, sent_at: datetime) -> tuple:
        sale = self.sale(None)
        sold_ms = self.mostly(
            round(sent_at.timestamp() * 1000) - self.randrange(4_000_000),
            None,
            -1,
            2**62,
        )
        price = self.mostly(
            self.randint(-500, 20_000) / 100, None, None, None, NAN, odds=0.9
        )
        return (
            self.mostly(sale[2], None, "tx1"),
            *sale,
            self.mostly(3, None, -1, 2**31 - 1),
            price,
            sold_ms,
        )

    def user(self, sent_at: datetime) -> tuple:
        return (
            self.randint(1, 2),
            self.mostly(
                1_700_000_000_108,
                None,
                0,
                -1,
                2**62,
                253_402_300_799_999,
                -30_610_224_000_001,
                odds=0.7,
            ),
            self.mostly(f"user{self.randint(1, 25)}", None, "USER1", ""),
            self.mostly(f"region{self.randint(1, 6)}", None, "", "r" * 5000),
            self.mostly("OTHER", None, "FEMALE", "MALE", odds=0.5),
        )

    def payload(self, schema_id: int) -> bytes | None:
        fields = parse_flat_fields(
            next(
                text for registry_id, _, _, text in SCHEMAS if registry_id == schema_id
            )
        )
        record = {
            "id": self.choice((0, 70, -1, 2**31 - 1)),
            "temperature": self.choice((-2, 36, -(2**31))),
            "humidity": self.choice((55, None)) if schema_id not in (11, 12) else 0.5,
            "read_at": self.choice((None, 1_750_000_000_123, -1, 2**63 - 1)),
            "sensor_id": self.mostly("s1", "", "ñ🌱", b"\xff"),
            "timestamp": self.mostly(1_750_000_000_123, -1, 300_000_000_000_000),
            "note": "n" * self.choice((0, 300)),
            "on": self.random() < 0.5,
            "userid": "user1",
            "visits": 2,
        }
        if schema_id == 7:
            record.update(
                zip(("temperature", "humidity", "soil_fertility"), self.measures())
            )
        framed = frame_payload(schema_id, write_record(fields, record))
        corrupted = (
            None,
            b"",
            framed[:4],
            framed[:5],
            framed[:-1],
            framed + b"\0\0",
            b"\1" + framed[1:],
        )
        return self.mostly(
            framed,
            *corrupted,
            frame_payload(9, framed[5:]),
            frame_payload(2**32 - 1, b""),
            framed[:5] + b"\xff" * 12,
            odds=0.7,
        )

    def message(self, sent_at: datetime) -> tuple:
        topic = self.mostly(
            "temperature-telemetry",
            *["sensor-telemetry"] * 4,
            *(
                "users",
                "mysql-sales_transactions",
                "mysql-sales_transactions_old",
                "broken",
                *_EDGE_CASE_NAMES,
            ),
            odds=0.5,
        )
        schema_ids = {
            "temperature-telemetry": (3, 140, 2**31 + 5),
            "sensor-telemetry": (7,),
        }.get(topic, (20, 21))
        payload = self.payload(self.mostly(self.choice(schema_ids), 3, 7, 10, 11, 20))
        if topic == "temperature-telemetry" and self.random() < 0.3:
            payload = self.mostly(
                self.choice(JSON_VALUES[:5] * 4 + JSON_VALUES).encode(),
                b'{"id":1,"temperature":1,"x":"\xff"}',
            )
        base_headers = [("client", b"java")]
        headers = self.mostly(
            base_headers,
            None,
            [],
            [*base_headers, ("client", "ñ".encode()), ("Client", b"x")],
            odds=0.6,
        )
        return (
            topic,
            self.key(),
            payload,
            self.mostly(
                headers, [*base_headers, ("client", None)], [("client", b"\xff")]
            ),
        )


def generate_edge_case_datasets(
    seed: int = 1, max_delay: float = INF
) -> dict[str, list[tuple]]:
    """Return rows by dataset name. No record is more than `max_delay` seconds late on first delivery."""
    generator = _RecordGenerator(seed, max_delay)
    feed = generator.log(
        300, generator.till_sale, steps=(0, 0, 0, 0.001, 0.999, 1, 3595)
    )

    sales = {}
    for _, _, sent_at, transaction_id, product_id, category, *_ in generator.sample(
        feed, 60
    ):
        sales[transaction_id or "tx0", sent_at.replace(microsecond=0)] = (
            product_id or "p0",
            category or "",
            1,
            Decimal("10.00"),
        )
    for _ in range(250):
        transaction_id, *sale = generator.sale()
        inserted_at = START - timedelta(
            hours=generator.randrange(600), seconds=generator.choice((0, 4, 5, 6, 1800))
        )
        sales[transaction_id, inserted_at] = (
            *sale,
            generator.mostly(2, -1, 2**31 - 1),
            Decimal(generator.choice(("0.10", "-7.35", "99999999.99"))),
        )

    proposed_schemas = [text for _, _, _, text in SCHEMAS]
    proposed_schemas += [
        json.dumps(json.loads(text), indent=2, sort_keys=True)
        for text in proposed_schemas[:7]
    ]
    proposed_schemas += [
        *(
            None,
            "",
            "[]",
            '{"type": "record", "name": "Bare"}',
            proposed_schemas[0] + "x",
            schema_text(),
        ),
        schema_text(*_READING_FIELDS, _HUMIDITY_FIELD, doc="documented"),
        schema_text(
            *_READING_FIELDS,
            ("zone", "int"),
            ("Zone", ["null", "int"]),
            ("site", "string", ""),
        ),
        schema_text(
            ("id", "double"),
            ("temperature", ["float", "null"]),
            ("humidity", "int"),
            ("note", "bytes"),
        ),
        schema_text(("id", "long"), ("id", "long")),
        schema_text(("id", ["long", _TIMESTAMP_MILLIS])),
        schema_text(("no name", "long")),
    ]
    subjects = (
        "temperature-telemetry-value",
        "probe-value",
        "broken-value",
        "Probe-value",
    )
    proposals = [
        (subject, text, auto_register)
        for subject in subjects
        for text in proposed_schemas
        for auto_register in (True, generator.choice((False, None)))
    ]
    lines = [f"{generator.key() or ''},{value}" for value in JSON_VALUES * 2] + [
        "",
        "no comma",
        "1，2",
        ",",
        ",,",
        "a\n,\nb",
    ]
    assignments = [
        (
            generator.choice(("audit", "Audit", *_EDGE_CASE_NAMES)),
            generator.choice(("temperature-telemetry", "users", "gone")),
            generator.randrange(4),
        )
        for _ in range(30)
    ]
    return {
        "temperature_telemetry": generator.log(500, generator.reading),
        "device_updates": generator.log(300, generator.device),
        "sensor_telemetry": generator.log(600, generator.field_reading),
        "transaction_feed": feed,
        "sales_transactions": [
            (transaction_id, *sale, inserted_at)
            for (transaction_id, inserted_at), sale in sales.items()
        ],
        "sales_topic": generator.log(500, generator.topic_sale),
        "user_records": generator.log(150, generator.user),
        "console_lines": [(7 * index - 100, line) for index, line in enumerate(lines)],
        "wire_messages": generator.log(600, generator.message, steps=_TIME_STEPS[:-2]),
        "schema_versions": SCHEMAS,
        "schema_proposals": [
            (index, *proposal) for index, proposal in enumerate(proposals)
        ],
        "group_commits": [
            (index, *assignment, generator.randrange(600), START)
            for index, assignment in enumerate(assignments)
        ],
    }
