"""Payload parsing, routing, decoding loss and schema drift.

Functions that take ``messages`` expect envelopes and also work on streams. Those that take
``stored_messages`` expect stored messages with their raw payload bytes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ackline.functions.envelope import (
    envelope_columns,
    payload_size_bytes,
    payload_text,
)
from ackline.functions.events import (
    EVENT_COLUMN,
    event_fields_map,
    integer_member,
    is_oversize,
    is_null_or_missing,
    json_type,
    number_member,
    string_member,
    with_event,
)
from ackline.plans.expressions import with_columns_no_pushdown
from ackline.sinks.publish import text_messages

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
STATUS_VALID = "ok"

# Spark's default formats would truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def typed_events(messages: DataFrame) -> DataFrame:
    """Validate each message and, if its ``verdict`` is ``ok``, extract its six fields as columns.

    Bad payloads never fail the query: those too large for the JSON parser are marked ``oversize``.
    """
    required = {
        "event_id": string_member("id"),
        "event_key": string_member("key"),
        "kind": string_member("kind"),
        "ts_ms": integer_member("ts"),
    }
    optional = {
        "event_value": number_member("value"),
        "parent_id": string_member("parent"),
    }
    is_valid = F.col("event_value").isNotNull() | is_null_or_missing("value")
    is_valid &= F.col("parent_id").isNotNull() | is_null_or_missing("parent")
    for name in required:
        is_valid &= F.col(name).isNotNull()
    parse_error = F.when(is_oversize(), "oversize").when(
        F.col(EVENT_COLUMN).isNull(), "not_object"
    )
    status = parse_error.when(is_valid, STATUS_VALID)
    fields = {**required, **optional}
    events = with_columns_no_pushdown(
        with_event(messages, tolerate_oversize=True), **fields
    )
    return (
        with_columns_no_pushdown(events, verdict=status.otherwise("bad_field"))
        .withColumns(
            {
                name: F.when(F.col("verdict") == STATUS_VALID, F.col(name))
                for name in fields
            }
        )
        .select("messageId", "data", "verdict", *fields)
    )


def route_by_kind(
    messages: DataFrame, routes: Mapping[str, str], default: str
) -> DataFrame:
    """Route each payload, unchanged, to its event kind's topic in ``routes``, or to ``default``."""
    topic_by_kind = F.create_map(
        *[F.lit(name) for route in routes.items() for name in route]
    )
    topic = F.coalesce(
        F.try_element_at(topic_by_kind, string_member("kind")), F.lit(default)
    )
    return text_messages(with_event(messages), F.col("data"), topic)


def rows_to_json(df: DataFrame, topic: str) -> DataFrame:
    """Serialize each row to a JSON message that ``rows_from_json`` can restore losslessly."""
    return text_messages(df, F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS), topic)


def rows_from_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize JSON payloads into rows, failing on any that do not match ``schema``."""
    parsed = F.from_json("data", schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})
    return messages.select(F.inline(F.array(parsed)))


def compute_decoding_stats(stored_messages: DataFrame) -> DataFrame:
    """Compute UTF-8 decoding statistics in a single pass over the payloads.

    Messages with valid UTF-8 are aggregated into one row per topic. Each lossy message gets its
    own row, with the stored message in ``original``.
    """
    is_lossy = ~F.is_valid_utf8(F.col("payload").cast("string"))
    n_replaced = _count_replacement_chars(payload_text()) - _count_replacement_chars(
        F.col("payload").cast("string")
    )
    original = F.when(is_lossy, F.struct("message_id", "payload", "publish_time"))
    return stored_messages.groupBy("topic_name", original.alias("original")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(payload_size_bytes() == 0).alias("n_empty"),
        F.count_if(is_lossy).alias("n_lossy"),
        F.sum(payload_size_bytes()).alias("n_bytes"),
        F.sum(F.char_length(payload_text())).alias("n_chars"),
        F.sum(F.when(is_lossy, n_replaced).otherwise(0)).alias("n_replaced"),
    )


def _count_replacement_chars(text: Column) -> Column:
    """Count U+FFFD characters using byte lengths, which also works on malformed UTF-8."""
    shortened = F.replace(text, F.lit(REPLACEMENT_CHARACTER), F.lit("??"))
    return F.octet_length(text) - F.octet_length(shortened)


def get_lossy_messages(stats: DataFrame) -> DataFrame:
    """Return the lossy messages in ``compute_decoding_stats`` output, with their original bytes."""
    return stats.filter(F.col("n_lossy") > 0).select(
        "topic_name", "original.*", "n_replaced"
    )


def summarize_decoding_loss(stats: DataFrame) -> DataFrame:
    """Aggregate ``compute_decoding_stats`` output into totals per topic."""
    count_columns = stats.drop("topic_name", "original").columns
    return stats.groupBy("topic_name").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def compute_json_field_history(stored_messages: DataFrame) -> DataFrame:
    """Count each topic's top-level JSON fields by type, with first and last publish times."""
    fields = F.explode(event_fields_map()).alias("member_name", "value")
    return (
        with_event(stored_messages.select("topic_name", *envelope_columns()))
        .select("topic_name", "publishTime", fields)
        .groupBy(
            "topic_name", "member_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(*count_and_time_range_aggs())
    )


def count_and_time_range_aggs() -> list[Column]:
    """Return aggregate expressions for the envelope count and first and last publish times."""
    return [
        F.count("*").alias("n_messages"),
        F.min("publishTime").alias("first_publish_time"),
        F.max("publishTime").alias("last_publish_time"),
    ]
