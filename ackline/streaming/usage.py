"""Attribute delivery usage to consuming projects and publishing teams.

Duplicate rows must be counted once, however late they arrive. Streaming ``dropDuplicates`` would
keep every ack id in the state store and shuffle all duplicates of an id to a single task. Instead,
the stream merges ``to_usage_records`` output into a ``MergeTable`` with ``distinct``, which
deduplicates before the shuffle, and the totals are computed from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import utc_date
from ackline.functions.envelope import payload_size_bytes

UNKNOWN = "unknown"


def to_usage_records(deliveries: DataFrame) -> DataFrame:
    """Select each delivery's ack id, subscription, UTC date and size, dropping the payload."""
    return deliveries.select(
        "ack_id",
        "subscription_name",
        utc_date(F.unix_seconds("received_at")).alias("usage_date"),
        payload_size_bytes().alias("size"),
    )


def compute_daily_usage(
    usage: DataFrame, subscriptions: DataFrame, topics: DataFrame
) -> DataFrame:
    """Aggregate deduplicated usage records into deliveries and bytes per day, project and team."""
    owners = subscriptions.join(
        topics.select("topic_name", "team"), "topic_name", "left"
    )
    return (
        usage.join(owners, "subscription_name", "left")
        .fillna(UNKNOWN, ["project_id", "team"])
        .groupBy("usage_date", "project_id", "team")
        .agg(F.count("*").alias("n_deliveries"), F.sum("size").alias("n_bytes"))
    )
