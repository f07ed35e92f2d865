"""Deduplicate deliveries and events, regardless of how late the duplicates arrive.

Pass a ``keep_*`` function as the ``combine`` function of a ``MergeTable``. The table holds the
deduplication state, so no watermark limits how late a duplicate may arrive, and payloads stay out
of the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.envelope import envelope_columns
from ackline.functions.events import string_member, with_event_fields


def deliveries_to_envelopes(deliveries: DataFrame) -> DataFrame:
    """Select each delivery's envelope, subscription and the columns used to order deliveries."""
    return deliveries.select(
        "subscription_name", "received_at", "ack_id", *envelope_columns()
    )


def keep_first_deliveries(copies: DataFrame) -> DataFrame:
    """Keep the earliest delivery per subscription and message, breaking ties by lowest ack id."""
    first_delivery = F.min(F.struct("received_at", "ack_id", "data", "publishTime"))
    keys = ("subscription_name", "messageId")
    return (
        copies.groupBy(*keys)
        .agg(first_delivery.alias("first"))
        .select(*keys, "first.*")
    )


def event_copies(messages: DataFrame) -> DataFrame:
    """Return one row for each message that has a publisher-assigned event id."""
    return (
        with_event_fields(messages, event_id=string_member("id"))
        .dropna(subset="event_id")
        .select(
            "event_id",
            "messageId",
            "publishTime",
            F.lit(1).cast("bigint").alias("n_copies"),
        )
    )


def keep_first_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the earliest published message and the occurrence count."""
    return (
        copies.groupBy("event_id")
        .agg(
            F.min(F.struct("publishTime", "messageId")).alias("first"),
            F.sum("n_copies").alias("n_copies"),
        )
        .select("event_id", "first.messageId", "first.publishTime", "n_copies")
    )
