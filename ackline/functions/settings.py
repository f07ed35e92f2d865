"""Strict parsing of raw source options and logged offsets. Whitespace is not trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.plans.expressions import with_columns_no_pushdown
from ackline.sources.options import COUNT_PATTERN, MAX_COUNT


def ascii_lower(text: Column) -> Column:
    """Lowercase a string only if it is ASCII; ``lower`` would convert the Kelvin sign to "k"."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        text
    )


def with_options(runs: DataFrame, *keys: str) -> DataFrame:
    """Add a column for each key with its last value in ``source_options``, or null if unset.

    Matching is ASCII case-insensitive. Each run's keys are lowercased once for all lookups.
    """
    normalized_keys = F.reverse(F.transform("source_options.opt_key", ascii_lower))
    values = F.reverse("source_options.opt_value")
    key_indexes = {
        key: F.array_position("_keys", key.lower()).cast("int") - 1 for key in keys
    }
    return (
        with_columns_no_pushdown(runs, _keys=normalized_keys)
        .withColumns({key: F.get(values, index) for key, index in key_indexes.items()})
        .drop("_keys")
    )


def parse_count_option(text: Column | str, default: int) -> Column:
    """Parse a count option as the sources do, returning ``default`` if unset or null if invalid."""
    count = _parse_integer(F.coalesce(text, F.lit(str(default))), COUNT_PATTERN)
    return F.when(count.between(1, MAX_COUNT), count).cast("int")


def parse_offset(offset_json: Column) -> Column:
    """Parse a logged offset (optional sign, then digits); null if malformed or beyond 64 bits."""
    return _parse_integer(offset_json, r"[+-]?[0-9]+")


def _parse_integer(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("bigint"))
