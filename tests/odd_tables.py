"""Small edge-case tables with nulls, duplicates, ties, dangling references and pre-epoch timestamps.

All data is synthetic, including the malformed payloads. Values are sampled from short lists to
make collisions frequent, skewed so that the first value appears in about a third of all rows.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
INSTANT = pa.timestamp("us", "UTC")
MESSAGE_FIELDS = {
    "message_id": TEXT,
    "payload": pa.binary(),
    "publish_time": INSTANT,
    "ordering_key": TEXT,
}
ATTRIBUTE_FIELDS = {
    "attributes": pa.list_(pa.struct({"attr_key": TEXT, "attr_value": TEXT}))
}
SCHEMAS = {
    "topics": {
        "topic_name": TEXT,
        "project_id": TEXT,
        "team": TEXT,
        "retention_s": INT,
    },
    "subscriptions": {
        "subscription_name": TEXT,
        "project_id": TEXT,
        "topic_name": TEXT,
        "created_at": INSTANT,
        "ack_deadline_s": INT,
        "max_attempts": INT,
        "dead_letter_topic": TEXT,
    },
    "inbox": MESSAGE_FIELDS | ATTRIBUTE_FIELDS,
    "messages": {"topic_name": TEXT} | MESSAGE_FIELDS | ATTRIBUTE_FIELDS,
    "outbox": {
        "outbox_id": LONG,
        "topic_name": TEXT,
        "body": TEXT,
        "producer": TEXT,
        "created_at": INSTANT,
    },
    "deliveries": {
        "ack_id": TEXT,
        "pull_id": LONG,
        "pull_index": INT,
        "subscription_name": TEXT,
        **MESSAGE_FIELDS,
        "received_at": INSTANT,
    },
    "pulls": {
        "pull_id": LONG,
        "run_id": LONG,
        "batch_no": LONG,
        "subscription_name": TEXT,
        "max_messages": INT,
        "requested_at": INSTANT,
        "status": TEXT,
    },
    "ack_requests": {
        "request_id": LONG,
        "run_id": LONG,
        "subscription_name": TEXT,
        "ack_ids": pa.list_(TEXT),
        "sent_at": INSTANT,
        "status": TEXT,
    },
    "consumer_runs": {
        "run_id": LONG,
        "source_name": TEXT,
        "source_options": pa.list_(pa.struct({"opt_key": TEXT, "opt_value": TEXT})),
        "user_schema": TEXT,
        "query_name": TEXT,
        "checkpoint_dir": TEXT,
        "trigger_ms": INT,
        "started_at": INSTANT,
        "ended_at": INSTANT,
    },
    "offset_log": {
        "run_id": LONG,
        "batch_no": LONG,
        "checkpoint_dir": TEXT,
        "offset_json": TEXT,
        "planned_at": INSTANT,
        "committed_at": INSTANT,
    },
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "user_id": LONG,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}

START = datetime(1969, 12, 30, tzinfo=UTC)
TOPICS = [
    f"projects/p/topics/{name}" for name in ("a", "A", "a ", "b=%2F*", "größe", "quiet")
]
SUBSCRIPTIONS = [f"projects/p/subscriptions/{name}" for name in "sStuvwxyzé"]
STATUSES = ["OK", "OK", "OK", "ok", "UNAVAILABLE", None]
TEXTS = [
    "same",
    "",
    " ",
    "a:b:c",
    "null",
    "a\nb\r",
    "\x00",
    "\ufeff\ufffd",
    "🛰 ß",
    '"\\',
    None,
]
COUNTS = [
    "7",
    "+2",
    "003",
    "1",
    "0",
    "-1",
    "7.0",
    " 7",
    "7\n",
    "",
    "٣",
    "2147483648",
    None,
]
OFFSETS = [
    *"312",
    "+4",
    "-5",
    "007",
    " 6",
    "6\n",
    '"7"',
    "",
    str(2**63 - 1),
    str(2**63),
    None,
]

# Candidate JSON literals for each event field. None omits the field.
JSON_FIELD_VALUES = {
    "id": [*(f'"e{i}"' for i in range(25)), '"\\u00650"', '""', "7", "null", None],
    "key": ['"hot"', '"Hot"', '"hot "', '"h\\u006ft"', '""', '"ü"', "1", "null", None],
    "kind": [
        '"put"',
        '"delete"',
        *['"request"', '"reply"'] * 3,
        '"PUT"',
        '["put"]',
        None,
    ],
    "ts": [
        *map(
            str, (0, 1, 60_000, 60_001, 1_860_001, 3_660_002, 7_200_000, 90_000_000, -1)
        ),
        *map(str, (4 * 10**12, 4 * 10**12 + 1, 2**63 - 1, 2**63)),
        *("1.0", "1e3", '"5"', None),
    ],
    "k": ["1", "-0", "99", "1.0", '"1"', '{"k": 2}', "true", "null", None],
    "value": [
        "2.5",
        "-3",
        "1e2",
        "0.1",
        "1" + "0" * 25,
        '"2.5"',
        "false",
        "null",
        None,
    ],
    "parent": [*(f'"e{i}"' for i in range(30)), "7", "null", *[None] * 20],
}
OTHER_PAYLOADS = [
    *(b"5", b"005", b"6", b"9", b"0", b"9" * 18, b"9" * 19, b"7\n", b"+8", b"", b" "),
    *(
        b'{"id": "cut',
        b'{"k": 1} {"k": 2}',
        b'[{"k": 1}]',
        b"{'k': 1}",
        b'\xef\xbb\xbf{"k": 1}',
    ),
    *(
        b"a\xffb",
        b"\xe2\x82",
        b"\xf0\x9f\x98x",
        b"\xed\xa0\x80",
        b"\xef\xbf\xbd\xc0",
        b"\x00",
    ),
    *(
        b"{}",
        b'{"id": "\xff", "key": "\xc3"}',
        b' {\n"k" : 4\n}\r\n',
        b"long " * 30_000,
    ),
]


class RandomValueGenerator(Random):
    """Generate random column values for the test tables."""

    def pick(self, values):
        return values[0] if self.random() < 0.3 else self.choice(values)

    def instant(self):
        hour = self.pick([50, 0, 1, 23, 24, 47, 48, 49, 51, 100, 170, 171])
        second = self.pick([0, 1, 10, 11, 60, 900, 1800, 1801, 3599])
        microsecond = self.pick([0, 0, 999_999])
        return START + timedelta(hours=hour, seconds=second, microseconds=microsecond)

    def payload(self):
        if self.random() < 0.25:
            return self.choice(OTHER_PAYLOADS)
        sampled_fields = [
            (name, self.pick(values)) for name, values in JSON_FIELD_VALUES.items()
        ]
        json_fields = [
            f'"{name}": {value}' for name, value in sampled_fields if value is not None
        ]
        return (
            "{" + ", ".join(self.sample(json_fields, len(json_fields))) + "}"
        ).encode()

    def message(self, message_id):
        return str(message_id), self.payload(), self.instant(), self.pick(TEXTS)

    def attributes(self):
        return self.pick([None, [], [("a", "1"), ("a", "")]])

    def options(self):
        base_options = [
            (key, "x") for key in ("projectId", "subscriptionId", "jsonKey")
        ]
        edge_cases = [
            ("PROJECTID", ""),
            ("jsonkey", None),
            ("json\N{KELVIN SIGN}ey", "k"),
            (None, "x"),
        ]
        count_options = [
            (key, self.pick(COUNTS)) for key in ("maxMessages", "numPartitions")
        ]
        candidates = [
            *base_options,
            *count_options,
            self.choice(edge_cases),
            ("NUMPARTITIONS", self.choice("123")),
        ]
        return (
            [option for option in candidates if self.random() < 0.85]
            if self.randrange(20)
            else None
        )

    def with_copies(self, rows):
        rows = [*rows, *(self.pick(rows) for _ in range(len(rows) // 2))]
        return self.sample(rows, len(rows))


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = RandomValueGenerator(seed)
    return (
        _generate_queue_tables(rng)
        | _generate_consumer_logs(rng)
        | _generate_application_tables(rng)
    )


def write(folder: Path, tables: dict[str, list[tuple]], n_files: int) -> str:
    """Write each table as a directory of ``n_files`` Parquet files with small row groups."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        (folder / f"{name}.parquet").mkdir()
        for file_index in range(n_files):
            part = pa.Table.from_pylist(rows[file_index::n_files], pa.schema(columns))
            pq.write_table(
                part, folder / f"{name}.parquet/part-{file_index}.parquet", 37
            )
    return str(folder)


def _generate_queue_tables(rng: RandomValueGenerator) -> dict[str, list[tuple]]:
    pick = rng.pick
    return {
        "topics": [
            (
                name,
                "p",
                pick(["Ops", "ops", "unknown", None]),
                pick([None, 0, 3600, 2**31 - 1]),
            )
            for name in TOPICS
        ],
        "subscriptions": [
            (
                name,
                pick("pPq"),
                pick([*TOPICS, None]),
                pick([START, rng.instant()]),
                pick([10, 0, 60, 2**31 - 1]),
                pick([2, 1, 5, None]),
                pick([*TOPICS[:2], None]),
            )
            for name in SUBSCRIPTIONS[:-1]
        ],
        "inbox": [
            (*rng.message(message_id), rng.attributes()) for message_id in range(601)
        ],
        "messages": [
            (topic, *rng.message(message_id), rng.attributes())
            for topic in [*TOPICS[:-1], "unlisted"]
            for message_id in range(120 if topic == TOPICS[0] else 35)
        ],
    }


def _generate_consumer_logs(rng: RandomValueGenerator) -> dict[str, list[tuple]]:
    pick, random_timestamp = rng.pick, rng.instant
    ack_ids = [f"{prefix}{i}" for prefix in "aA" for i in range(300)]
    deliveries = [
        (
            ack_id,
            pick(range(70)),
            pick(range(5)),
            pick(SUBSCRIPTIONS),
            *rng.message(pick(range(40))),
            random_timestamp(),
        )
        for ack_id in ack_ids
    ]
    ack_requests = [
        (
            request_id,
            None,
            pick(SUBSCRIPTIONS),
            [pick([*ack_ids, "unknown", None]) for _ in range(rng.randrange(10))],
            random_timestamp(),
            pick(STATUSES),
        )
        for request_id in range(200)
    ]
    return {
        "deliveries": rng.with_copies(deliveries),
        "ack_requests": rng.with_copies(ack_requests),
        "pulls": [
            (
                pull_id,
                pick([*range(20), None]),
                pick([0, 1, 2, None]),
                pick(SUBSCRIPTIONS),
                pick([7, 1, 0, -1, 2**31 - 1]),
                random_timestamp(),
                pick(STATUSES),
            )
            for pull_id in (*range(60), *range(100, 110))
        ],
        "consumer_runs": [
            (
                run_id,
                pick(
                    [
                        "sliced",
                        "SLICED",
                        "Sliced",
                        "plain",
                        "Plain",
                        " plain",
                        "ſliced",
                        None,
                    ]
                ),
                rng.options(),
                pick([None, None, "", "x int"]),
                None,
                None,
                pick([7000, 0, None]),
                random_timestamp(),
                None,
            )
            for run_id in range(150)
        ],
        "offset_log": [
            (
                run_id,
                batch_no,
                pick("cCde"),
                pick(OFFSETS),
                random_timestamp(),
                pick([random_timestamp(), None]),
            )
            for run_id in range(18)
            for batch_no in range(rng.randrange(2, 7))
        ],
    }


def _generate_application_tables(rng: RandomValueGenerator) -> dict[str, list[tuple]]:
    pick = rng.pick
    float_values = [
        0.1,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    outbox = [
        (
            outbox_id,
            pick([*TOPICS, "unlisted", "", None]),
            pick(TEXTS),
            None,
            rng.instant(),
        )
        for outbox_id in range(-5, 100)
    ]
    events = [
        (
            event_id,
            pick([rng.instant().replace(tzinfo=None), None]),
            pick([2**63 - 1, None]),
            pick(TEXTS),
            pick(float_values),
            pick(['{"k": 1}', *TEXTS]),
        )
        for event_id in range(60)
    ]
    return {
        "outbox": rng.with_copies(outbox),
        "events": rng.with_copies(events),
        "conversations": [(0, turn, None, pick(TEXTS)) for turn in range(30)],
    }
