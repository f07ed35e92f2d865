"""Compute the current value of each key from out-of-order put and delete events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.events import (
    integer_member,
    number_member,
    string_member,
    with_event_fields,
)

CHANGE_KINDS = ("put", "delete")


def key_changes(messages: DataFrame) -> DataFrame:
    """Extract put and delete events from the messages."""
    return filter_keyed_events(messages, CHANGE_KINDS)


def filter_keyed_events(messages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return events of the given kinds that have a non-null key and timestamp."""
    fields = {
        "event_key": string_member("key"),
        "ts_ms": integer_member("ts"),
        "kind": string_member("kind"),
        "event_value": number_member("value"),
    }
    return (
        with_event_fields(messages, **fields)
        .select("messageId", *fields)
        .filter(F.col("kind").isin(*kinds))
        .dropna(subset=["event_key", "ts_ms"])
    )


def keep_winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, breaking ties by the highest message id.

    Deletes are retained as tombstones so that an older put arriving late cannot restore the key.
    """
    latest_change = F.max(F.struct("ts_ms", "messageId", "kind", "event_value"))
    return (
        changes.groupBy("event_key")
        .agg(latest_change.alias("winner"))
        .select("event_key", "winner.*")
    )


def get_current_values(latest_changes: DataFrame) -> DataFrame:
    """Return the current value of each key, excluding deleted keys."""
    puts = latest_changes.filter(F.col("kind") == "put")
    return puts.select("event_key", "ts_ms", "event_value", "messageId")
