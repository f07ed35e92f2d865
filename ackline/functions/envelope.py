"""The three-column message envelope exposed to consumers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ENVELOPE_SCHEMA = StructType(
    [
        StructField("messageId", StringType()),
        StructField("data", StringType()),
        StructField("publishTime", LongType()),
    ]
)


def payload_text() -> Column:
    """Decode ``payload`` as UTF-8. Never fails: each maximal ill-formed subpart becomes U+FFFD."""
    return F.make_valid_utf8(F.col("payload").cast("string"))


def payload_size_bytes() -> Column:
    """Return the length of ``payload`` in bytes."""
    return F.octet_length("payload").cast("bigint")


def envelope_columns() -> list[Column]:
    """Return a stored message's ID, decoded payload and publish time in whole epoch seconds."""
    return [
        F.col("message_id").alias("messageId"),
        payload_text().alias("data"),
        F.unix_seconds("publish_time").alias("publishTime"),
    ]


# Equivalent decoding for DuckDB, whose decoder can only reject invalid bytes. These hex patterns
# match the Unicode standard's well-formed UTF-8 sequences and their truncated prefixes.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION})"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION})"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}?|{_UTF8_3_BYTE_PREFIX}|.."
)

PAYLOAD_TEXT_SQL = f"""coalesce(try(decode(payload)), decode(unhex(array_to_string([
    CASE WHEN regexp_full_match(part, '{_UTF8_VALID_SEQUENCE}') THEN part ELSE 'EFBFBD' END
    FOR part IN regexp_extract_all(hex(payload), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')], ''))))"""

PUBLISH_SECONDS_SQL = "(epoch_us(date_trunc('second', publish_time)) // 1000000)"

ENVELOPE_SQL = f"message_id AS messageId, {PAYLOAD_TEXT_SQL} AS data, {PUBLISH_SECONDS_SQL} AS publishTime"
