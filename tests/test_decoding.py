"""Test UTF-8 and JSON payload decoding against Python's built-in decoders.

The malformed bytes and strings are synthetic test data.
"""

from __future__ import annotations

import json
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ackline import jobs
from ackline.functions.envelope import PAYLOAD_TEXT_SQL, payload_text
from ackline.functions.events import (
    EVENT_COLUMN,
    integer_member,
    member_type,
    number_member,
    string_member,
    with_event,
)
from ackline.jobs.payloads import TYPED_EVENTS_SQL
from ackline.jobs.shared_sql import INBOX_EVENTS
from ackline.operators.payloads import (
    compute_decoding_stats,
    get_lossy_messages,
    typed_events,
)
from ackline.operators.rejects import group_rejected_payloads
from ackline.session import ALLOW_DUPLICATE_KEYS_SETTING, prepare_for_events
from ackline.sinks.tables import AppendTable
from ackline.sources.segments import decode_payloads, read_envelopes
from tests.comparing import collect_sorted_rows, fetch_sql_rows, collect_sorted_values

# One byte from each side of every UTF-8 range boundary, in all sequences of up to four bytes.
EDGE_BYTES = bytes.fromhex("00 61 80 8f 90 9f a0 bf c1 c2 e0 e1 ed f0 f1 f4 f5")
PAYLOADS = [
    bytes(seq) for length in range(5) for seq in product(EDGE_BYTES, repeat=length)
]
DECODED = [payload.decode("utf-8", "replace") for payload in PAYLOADS]

JSON_VALUES = [
    *(
        '"text"',
        '""',
        '"7"',
        '"\\u00e9\\n\\"\\ud83d\\ude80"',
        "null",
        "true",
        "[1]",
        '{"m": 1}',
    ),
    *(
        "7",
        "-0",
        "7.0",
        "7e0",
        "0.1",
        "1e400",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "9" * 50,
    ),
    *(
        "07",
        "+7",
        "7.",
        ".7",
        "NaN",
        "Infinity",
        "True",
        "'text'",
        '"a\tb"',
        '"\\x"',
        "",
    ),
]
JSON_TEMPLATES = [
    *(
        "{%s}",
        " \t\r\n{ %s }\n",
        '{"m": 0, %s}',
        '{"M": 1, "other": {%s}}',
        "[{%s}]",
        "{%s",
    ),
    *(
        "{%s,}",
        "{%s}}",
        "{%s} {}",
        "{%s}, 1",
        "{%s}]",
        "{%s}\x00",
        "\ufeff{%s}",
        "\f{%s}",
    ),
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def stored(spark, payloads):
    df = spark.createDataFrame(pa.table({"payload": pa.array(payloads, pa.binary())}))
    literal_columns = {
        "topic_name": F.lit("topic"),
        "publish_time": F.timestamp_seconds(F.lit(0)),
    }
    return df.withColumns({"message_id": F.hex("payload"), **literal_columns})


def test_streaming_source_decoding_matches_python():
    assert decode_payloads(pa.array(PAYLOADS)).to_pylist() == DECODED


def test_column_expression_decoding_matches_python(spark):
    decoded_df = stored(spark, PAYLOADS).select("payload", payload_text())
    assert collect_sorted_rows(decoded_df) == sorted(
        zip(PAYLOADS, DECODED, strict=True)
    )


def test_sql_decoding_matches_python():
    with duckdb.connect() as conn:
        conn.register("payloads", pa.table({"payload": PAYLOADS}))
        decoded = conn.sql(
            f"SELECT payload, {PAYLOAD_TEXT_SQL} FROM payloads"
        ).fetchall()
    assert sorted(decoded) == sorted(zip(PAYLOADS, DECODED, strict=True))


@pytest.mark.parametrize("as_int96", [False, True])
def test_range_reads_preserve_order_and_floor_timestamps_to_seconds(tmp_path, as_int96):
    texts = list("abcdefghij")
    micros = range(-2_500_001, 2_000_000, 500_000)
    columns = {
        "message_id": texts,
        "payload": pa.array(texts, pa.binary()),
        "publish_time": pa.array(micros, pa.timestamp("us", "UTC")),
    }
    path = str(tmp_path / "part.parquet")
    pq.write_table(pa.table(columns), path, 3, use_deprecated_int96_timestamps=as_int96)
    expected = [
        (text, text, ts_us // 10**6) for text, ts_us in zip(texts, micros, strict=True)
    ]
    for start, end in product(range(11), repeat=2):
        if start < end:
            rows = [
                row
                for batch in read_envelopes(path, start, end)
                for row in batch.to_pylist()
            ]
            assert [tuple(row.values()) for row in rows] == expected[start:end]


def parse_event_strictly(text):
    """Return (is_event, type, string, integer, number), with the last four for member "m"."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        event = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        event = None
    if not isinstance(event, dict) or "m" not in event:
        return isinstance(event, dict), None, None, None, None
    value = event["m"]
    type_name = TYPE_NAMES.get(type(value), "number")
    return (
        True,
        type_name,
        value if type_name == "string" else None,
        value if type(value) is int and -(2**63) <= value < 2**63 else None,
        float(value) if type_name == "number" else None,
    )


def test_events_are_parsed_strictly_without_type_coercion(spark):
    texts = [
        template % f'"m": {value}'
        for template, value in product(JSON_TEMPLATES, JSON_VALUES)
    ]
    member_columns = [
        extract("m")
        for extract in (member_type, string_member, integer_member, number_member)
    ]
    events_df = with_event(spark.createDataFrame(pa.table({"data": texts})))
    actual_df = events_df.select(
        "data", F.col(EVENT_COLUMN).isNotNull(), *member_columns
    )
    assert collect_sorted_rows(actual_df) == [
        (text, *parse_event_strictly(text)) for text in sorted(texts)
    ]


@pytest.mark.parametrize(
    "member",
    [
        lambda: '"x": "' + "a" * 21_000_000 + '"',
        lambda: '"x": ' + "1" * 1001,
        lambda: '"' + "n" * 60_000 + '": 1',
        lambda: '"x": ' + "[" * 1001 + "]" * 1001,
    ],
    ids=["string", "number", "name", "depth"],
)
def test_event_exceeding_parser_limits_raises(spark, member):
    events_df = with_event(
        spark.createDataFrame(pa.table({"data": ['{"m": 1, %s}' % member()]}))
    )
    with pytest.raises(Exception, match="exceeds the JSON parser's limits"):
        events_df.select(integer_member("m")).collect()


def test_oversize_payloads_are_flagged_without_failing_batch(spark):
    template = '{"id": "i", "key": "k", "kind": "put", "ts": 1, "x": %s}'
    texts = [
        template % value for value in ("1", "1" * 1001, "[" * 1001 + "]" * 1001, "?")
    ]
    messages_df = spark.createDataFrame(
        list(zip("abcd", texts)), "messageId string, data string"
    )
    verdicts = dict(collect_sorted_rows(typed_events(messages_df), "data", "verdict"))
    assert [verdicts[text] for text in texts] == [
        "ok",
        "oversize",
        "oversize",
        "not_object",
    ]


def test_large_payloads_within_limits_are_parsed_or_rejected_normally(spark):
    members = ['"x": "' + "1[" * 60_000 + '"', '"x": [' + "[{}], " * 2000 + "1]"]
    members += ['"x": ' + "1" * 999]
    texts = [
        template % member
        for member in members
        for template in ('{"m": 1, %s}', '{"m": 1, %s,}')
    ]
    events_df = with_event(spark.createDataFrame(pa.table({"data": texts})))
    assert [value for (value,) in events_df.select(integer_member("m")).collect()] == [
        1,
        None,
    ] * 3


def test_event_parsing_requires_duplicate_keys_setting(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "false")
    texts_df = session.createDataFrame(['{"m": 1, "m": 2}'], "string").toDF("data")
    with pytest.raises(RuntimeError, match="prepare_for_events"):
        with_event(texts_df)
    prepare_for_events(session)
    assert collect_sorted_rows(with_event(texts_df).select(integer_member("m"))) == [
        (2,)
    ]


def test_quarantine_contains_text_of_every_rejected_message(spark, odd_dir, tmp_path):
    jobs.parse_events_with_quarantine(spark, odd_dir, str(tmp_path))
    query = f"""SELECT messageId, verdict, data FROM ({TYPED_EVENTS_SQL})
                  JOIN {INBOX_EVENTS} USING (messageId) WHERE verdict <> 'ok'"""
    quarantined = collect_sorted_rows(AppendTable(f"{tmp_path}/quarantine").read(spark))
    assert quarantined and quarantined == fetch_sql_rows(odd_dir, query)


def test_only_lossy_payloads_are_quarantined_with_original_bytes(spark):
    replacement_char = "\N{REPLACEMENT CHARACTER}".encode()
    payloads = [
        b"",
        b"plain",
        replacement_char,
        replacement_char + b"\xff\xfe",
        b"\xe2\x82",
    ]
    lossy_df = get_lossy_messages(compute_decoding_stats(stored(spark, payloads)))
    assert collect_sorted_rows(lossy_df, "payload", "n_replaced") == [
        (payloads[4], 1),
        (payloads[3], 2),
    ]


def test_rejected_payloads_are_clustered_with_shortest_example(spark):
    clusters = {
        ("array", "", ""): [b"[]", b'[{"id": "a"}]'],
        ("binary", "", ""): [b"\x08\xff", b"\x08\n<\xc3\x00"],
        ("empty", "", ""): [b""],
        ("malformed object", "", ""): [b"{'id': 1}", b'{"id": 1,}'],
        ("number", "", ""): [b"7", b"4153"],
        ("object after a byte order mark", "", ""): [b"\xef\xbb\xbf{}"],
        ("object cut off between strings", "", ""): [b'{"k": 1', b'{"id": "a",'],
        ("object cut off in a string", "", ""): [
            b'{"i',
            b'{"id": "a\\"}' + b"\\n" * 50_000,
        ],
        ("text", "", ""): [b"hello", "grüß dich".encode()],
        ("text", "", ","): [b"1,a", b"2,b,c"],
        ("text", "", "<>/"): [b"<a/>", b"<id>7</id>"],
        ("text", "", "=&"): [b"a=1&b=2", b"x" * 50_000 + b"=&"],
        ("text", "damaged characters", ""): [b"\xff", b"abc\xe2\x82"],
        ("text", "line breaks", ""): [b"two\nlines"],
    }
    payloads = [
        b'{"id": "sound"}',
        *(payload for group in clusters.values() for payload in group),
    ]
    actual_df = group_rejected_payloads(stored(spark, payloads))
    assert collect_sorted_rows(
        actual_df, "form", "traits", "separators", "n_messages", "example_data"
    ) == [
        (*cluster_key, len(group), group[0].decode("utf-8", "replace"))
        for cluster_key, group in clusters.items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_rejected_payload_belongs_to_one_cluster(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rejected = fetch_sql_rows(
        data_dir, f"SELECT messageId, data FROM {INBOX_EVENTS} WHERE event IS NULL"
    )
    clusters = jobs.cluster_rejected_payloads(spark, data_dir).toArrow()
    assert sum(collect_sorted_values(clusters, "n_messages")) == len(rejected)
    assert set(
        collect_sorted_rows(clusters, "example_message_id", "example_data")
    ) <= set(rejected)
