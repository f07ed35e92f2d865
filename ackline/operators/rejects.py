"""Classify payloads that are not JSON objects to help identify the publishers that sent them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.functions.envelope import envelope_columns, payload_size_bytes
from ackline.functions.events import EVENT_COLUMN, with_event
from ackline.operators.payloads import count_and_time_range_aggs

FREE_TEXT = "text"

_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
_OUTSIDE_STRINGS_PATTERN = r'(?:[^"]++|"(?:[^"\\]++|\\.)*+")*+'

# Regex for each form of rejected payload. Order matters: the first match wins.
FORM_PATTERNS = {
    "empty": r"\A\z",
    "blank": r"\A\s++\z",
    "number": r"\A\s*+[+-]?[0-9]++(\.[0-9]++)?\s*+\z",
    "binary": rf"(?s)\A(?=.*\x{{FFFD}}).*{_CONTROL_CHAR_PATTERN}",
    "array": r"\A\s*+\[",
    "object after a byte order mark": r"\A\x{FEFF}\s*+\{",
    "object cut off in a string": rf'(?s)\A\s*+\{{{_OUTSIDE_STRINGS_PATTERN}"',
    "malformed object": r"(?s)\A\s*+\{.*\}\s*+\z",
    "object cut off between strings": r"\A\s*+\{",
}
# Regex for each trait that helps distinguish free text from different publishers.
TRAIT_PATTERNS = {
    "damaged characters": r"\x{FFFD}",
    "byte order mark": r"\A\x{FEFF}",
    "control characters": _CONTROL_CHAR_PATTERN,
    "line breaks": r"[\r\n]",
}
# Delimiters used by structured text formats.
SEPARATORS = '<>{}[]"=&;,:|/\\\t'


def group_rejected_payloads(messages: DataFrame) -> DataFrame:
    """Group payloads that are not JSON objects, using each group's shortest as its example.

    Payloads are grouped by ``form``. Free text is also grouped by its ``traits`` and the set of
    ``separators`` it contains, so XML, CSV and unknown formats each get their own group. The
    signature is computed per row from the full text, so no pairwise comparison is needed.
    """
    data = F.col("data")
    form = F.coalesce(*_label_pattern_matches(data, FORM_PATTERNS), F.lit(FREE_TEXT))
    features = {
        "traits": F.concat_ws(", ", *_label_pattern_matches(data, TRAIT_PATTERNS)),
        "separators": F.concat_ws(
            "", *[F.when(data.contains(sep), sep) for sep in SEPARATORS]
        ),
    }
    is_free_text = F.col("form") == FREE_TEXT
    example = F.min(F.struct(payload_size_bytes().alias("size"), "messageId", "data"))
    return (
        with_event(messages.select("payload", *envelope_columns()))
        .filter(F.col(EVENT_COLUMN).isNull())
        .withColumn("form", form)
        .withColumns(
            {
                name: F.when(is_free_text, c).otherwise("")
                for name, c in features.items()
            }
        )
        .groupBy("form", *features)
        .agg(
            *count_and_time_range_aggs(),
            example["size"].alias("min_bytes"),
            F.max(payload_size_bytes()).alias("max_bytes"),
            example["messageId"].alias("example_message_id"),
            example["data"].alias("example_data"),
        )
    )


def _label_pattern_matches(text: Column, patterns: dict[str, str]) -> list[Column]:
    return [F.when(text.rlike(pattern), label) for label, pattern in patterns.items()]
