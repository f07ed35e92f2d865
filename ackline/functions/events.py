"""Strict parsing of JSON payloads.

An event is a payload consisting of exactly one JSON object. Only top-level fields are read and
types are never coerced: ``"7"`` is not a number and ``7.0`` is not an integer. Each payload is
parsed once, in the JVM, into a variant that preserves the original type of every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.functions.envelope import ENVELOPE_SQL
from ackline.plans.expressions import with_columns_no_pushdown
from ackline.session import ALLOW_DUPLICATE_KEYS_SETTING

EVENT_COLUMN = "event"

# Event times above this value in epoch milliseconds (the year 2096) are treated as invalid.
MAX_EVENT_TIME_MS = 4_000_000_000_000

# Limits of Spark's JSON parser. Valid JSON that exceeds them is reported as malformed.
MAX_NUMBER_CHARS = MAX_DEPTH = 1000
MAX_NAME_CHARS = 50_000
MAX_TEXT_BYTES = 20_000_000
# Brackets that close within this many levels add little to a payload's nesting depth.
SHALLOW_NESTING_DEPTH = 8

# Maps variant type name prefixes to JSON types. All other variant types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_event(messages: DataFrame, tolerate_oversize: bool = False) -> DataFrame:
    """Parse ``data`` into the ``event`` column used by the field accessors; null if invalid.

    Call ``prepare_for_events`` on the session first. A brace-enclosed payload that fails to parse
    and exceeds a parser limit fails the query, since it may be a valid event. With
    ``tolerate_oversize`` it yields null instead, and callers can detect it with ``is_oversize``.
    """
    if messages.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING).lower() != "true":
        raise RuntimeError(
            "call ackline.prepare_for_events(spark) before reading events"
        )
    # Spark's parser ignores trailing content after the first value. Parse [data, checksum] and
    # check that the second element is the checksum to verify that data is exactly one value.
    checksum = F.xxhash64("data")
    wrapped_json = F.concat(
        F.lit("["), "data", F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed = F.when(_is_in_braces(F.col("data")), F.try_parse_json(wrapped_json))
    validated = F.when(
        F.try_variant_get(EVENT_COLUMN, "$[1]", "bigint") == checksum,
        F.col(EVENT_COLUMN),
    )
    if not tolerate_oversize:
        error_prefix = F.lit("a payload exceeds the JSON parser's limits: ")
        oversize_error = F.raise_error(
            F.concat(error_prefix, F.substring("data", 1, 200))
        )
        validated = validated.when(is_oversize(), oversize_error)
    return with_columns_no_pushdown(
        with_columns_no_pushdown(messages, event=parsed), event=validated
    )


def is_oversize() -> Column:
    """Return whether ``event`` may be null only because ``data`` exceeds a parser limit."""
    return F.col(EVENT_COLUMN).isNull() & _exceeds_parser_limits(F.col("data"))


def with_event_fields(messages: DataFrame, **fields: Column) -> DataFrame:
    """Parse ``data`` and add a column for each field accessor expression in ``fields``."""
    return with_columns_no_pushdown(with_event(messages), **fields).drop(EVENT_COLUMN)


def _is_in_braces(text: Column) -> Column:
    """Check for enclosing braces. Most events have no outer whitespace and skip the slow regex."""
    return (text.startswith("{") & text.endswith("}")) | text.rlike(
        r"(?s)\A\s*+\{.*\}\s*+\z"
    )


def _exceeds_parser_limits(text: Column) -> Column:
    """Check brace-enclosed text against the size, depth, number length and name length limits."""
    escapes_masked = F.regexp_replace(text, r"(?s)\\.", "_")
    field_names = F.regexp_replace(
        escapes_masked, r'("[^"]*+")\s*+:|"[^"]*+"?|[^"]++', "$1"
    )
    without_strings = F.regexp_replace(escapes_masked, r'"[^"]*+"?', " ")
    brackets = F.translate(
        F.regexp_replace(without_strings, r"[^\[\]{}]++", ""), "{}", "[]"
    )
    for _ in range(SHALLOW_NESTING_DEPTH):
        brackets = F.replace(brackets, F.lit("[]"))
    # The parser measures field names in UTF-16 code units, and a character can take two.
    exceeds_limit = (
        (F.octet_length(text) > MAX_TEXT_BYTES)
        | without_strings.rlike(f"(?<![-+.eE0-9])[-+.eE0-9]{{{MAX_NUMBER_CHARS}}}")
        | field_names.rlike(f'"[^"]{{{MAX_NAME_CHARS // 2}}}')
        | (F.length(brackets) >= 2 * (MAX_DEPTH - SHALLOW_NESTING_DEPTH))
    )
    return (
        (F.octet_length(text) > MAX_NUMBER_CHARS) & _is_in_braces(text) & exceeds_limit
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or null for SQL NULL (e.g. a missing field)."""
    type_map = F.create_map(
        *[F.lit(name) for pair in JSON_TYPES.items() for name in pair]
    )
    base_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(type_map, base_type), F.lit("number")),
    )


def event_fields_map() -> Column:
    """Return the fields of ``event`` as a map from unescaped name to variant."""
    return F.try_variant_get(EVENT_COLUMN, "$[0]", "map<string, variant>")


def member_type(name: str) -> Column:
    """Return the JSON type of an ``event`` field, or null if the field is missing."""
    return json_type(_get_event_field(name))


def is_null_or_missing(name: str) -> Column:
    """Return whether an ``event`` field is null or missing."""
    return _get_event_field(name, "string").isNull()


def string_member(name: str) -> Column:
    """Return an unescaped ``event`` field if it is a string. Only JSON strings cast to binary."""
    return _get_event_field(name, "binary").cast("string")


def integer_member(name: str) -> Column:
    """Return an ``event`` field if it is a 64-bit integer with no fraction or exponent."""
    return F.when(
        F.schema_of_variant(_get_event_field(name)) == "BIGINT",
        _get_event_field(name, "bigint"),
    )


def number_member(name: str) -> Column:
    """Return an ``event`` field as a double if it is a JSON number."""
    return F.when(member_type(name) == "number", _get_event_field(name, "double"))


def is_valid_event_time(epoch_ms_col: str) -> Column:
    """Return whether an event time is between 0 and ``MAX_EVENT_TIME_MS``, inclusive."""
    return F.col(epoch_ms_col).between(0, MAX_EVENT_TIME_MS)


def _get_event_field(name: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(EVENT_COLUMN, f'$[0]["{name}"]', as_type)


def events_sql(table: str) -> str:
    """Build a DuckDB subquery that adds envelope columns and typed event fields to ``table``."""
    string_columns = ", ".join(
        f"CASE WHEN json_type(event, '$.{name}') = 'VARCHAR' THEN event ->> '$.{name}' END "
        f'AS "{name}"'
        for name in ("id", "key", "kind", "parent")
    )
    integer_columns = ", ".join(
        f"CASE WHEN json_type(event, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(event ->> '$.{name}' AS BIGINT) END AS {name}"
        for name in ("ts", "k")
    )
    return f"""(
        SELECT *, {string_columns}, {integer_columns},
               CASE WHEN json_type(event, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(event ->> '$.value' AS DOUBLE) END AS "value"
        FROM (SELECT *, CASE WHEN json_valid(data) AND regexp_matches(data, '^\\s*[{{]')
                             THEN data END AS event
              FROM (SELECT *, {ENVELOPE_SQL} FROM {table})))"""
