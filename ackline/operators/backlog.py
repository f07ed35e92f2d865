"""Subscription backlog metrics, reconciliation and message retention.

``expected`` comes from ``outcomes.get_expected_messages`` and ``outcomes`` from
``outcomes.get_message_outcomes``. The join key includes both subscription and message, so a
high-volume subscription is distributed across all tasks instead of causing skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ackline.functions.clock import hour_start, micros_between, seconds_to_micros
from ackline.functions.envelope import payload_size_bytes
from ackline.operators.outcomes import MESSAGE_KEY
from ackline.plans.joins import join_aggregate


def unacknowledged(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return expected messages that have no acknowledged delivery, with their delivery counts."""
    return (
        expected.join(outcomes, MESSAGE_KEY, "left")
        .filter(F.col("acked_at").isNull())
        .drop("acked_at")
        .fillna(0, "n_deliveries")
    )


def reconcile_messages(
    subscriptions: DataFrame, expected: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each subscription's expected messages by outcome, and unexpected ones it received."""
    is_expected = F.col("publish_time").isNotNull()
    is_delivered = F.col("n_deliveries").isNotNull()
    is_acked = F.col("acked_at").isNotNull()
    counts = (
        expected.join(outcomes, MESSAGE_KEY, "full")
        .groupBy("subscription_name")
        .agg(
            F.count_if(is_expected).alias("n_owed"),
            F.count_if(is_expected & is_acked).alias("n_acked"),
            F.count_if(is_expected & is_delivered & ~is_acked).alias("n_unacked"),
            F.count_if(~is_delivered).alias("n_undelivered"),
            F.count_if(~is_expected).alias("n_stray"),
            F.sum(F.col("n_deliveries") - 1).alias("n_redeliveries"),
        )
    )
    subscription_names = subscriptions.select("subscription_name")
    return subscription_names.join(counts, "subscription_name", "left").fillna(0)


def compute_hourly_backlog(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count messages added and cleared per subscription and hour, with the end-of-hour backlog."""
    cleared_at = F.when(
        F.col("acked_at").isNotNull(), F.greatest("acked_at", "publish_time")
    )
    events = F.array(
        F.struct(
            hour_start("publish_time").alias("window_start"), F.lit(True).alias("added")
        ),
        F.struct(
            hour_start(cleared_at).alias("window_start"), F.lit(False).alias("added")
        ),
    )
    # Each window partition has at most one row per hour, regardless of message volume.
    cumulative_window = Window.partitionBy("subscription_name").orderBy("window_start")
    return (
        expected.join(outcomes, MESSAGE_KEY, "left")
        .select("subscription_name", F.inline(events))
        .dropna(subset="window_start")
        .groupBy("subscription_name", "window_start")
        .agg(
            F.count_if("added").alias("n_added"),
            F.count_if(~F.col("added")).alias("n_cleared"),
        )
        .withColumn(
            "backlog",
            F.sum(F.col("n_added") - F.col("n_cleared")).over(cumulative_window),
        )
    )


def get_resume_positions(
    subscriptions: DataFrame,
    messages: DataFrame,
    expected: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Return each subscription's resume offset and the oldest unacknowledged message blocking it.

    Avoids sorting and ranking by using two aggregations: one finds the oldest unacknowledged
    message, and the other counts the messages before it.
    """
    sort_key = F.struct("publish_time", "message_id")
    oldest_unacked = (
        expected.join(outcomes, MESSAGE_KEY, "left")
        .groupBy("subscription_name")
        .agg(
            F.min(F.when(F.col("acked_at").isNull(), sort_key)).alias("blocker"),
            F.count("acked_at").alias("n_acked"),
        )
    )
    is_before_blocker = F.col("blocker").isNull() | (sort_key < F.col("blocker"))
    positions = (
        join_aggregate(expected, oldest_unacked, ["subscription_name"], "inner")
        .groupBy("subscription_name", "blocker", "n_acked")
        .agg(F.count_if(is_before_blocker).alias("resume_position"))
    )
    latest_publish_time = messages.agg(F.max("publish_time")).scalar()
    return (
        subscriptions.join(positions, "subscription_name", "left")
        .fillna(0, ["resume_position", "n_acked"])
        .select(
            "subscription_name",
            "resume_position",
            F.col("blocker.message_id").alias("blocking_message_id"),
            micros_between("blocker.publish_time", latest_publish_time).alias(
                "blocking_age_us"
            ),
            (F.col("n_acked") - F.col("resume_position")).alias("n_acked_beyond"),
        )
    )


def filter_retained_messages(
    messages: DataFrame, topics: DataFrame, unacked: DataFrame
) -> DataFrame:
    """Return messages that are within their topic's retention period or still unacknowledged.

    ``unacked`` comes from ``unacknowledged``. Retention is measured from the latest publish time.
    Only expired messages need the semi join, so unexpired payloads are never shuffled.
    """
    latest_publish_time = messages.agg(F.max("publish_time")).scalar()
    retention_us = seconds_to_micros(F.coalesce("retention_s", F.lit(0)))
    is_expired = micros_between("publish_time", latest_publish_time) > retention_us
    with_retention = messages.join(
        topics.select("topic_name", "retention_s"), "topic_name", "left"
    )
    expired_unacked = with_retention.filter(is_expired).join(
        unacked, ["topic_name", "message_id"], "left_semi"
    )
    return (
        with_retention.filter(~is_expired)
        .unionByName(expired_unacked)
        .select(*messages.columns)
    )


def build_purge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize a purge per topic: messages removed, and messages and bytes retained."""
    retained_stats = after.groupBy("topic_name").agg(
        F.count("*").alias("n_kept"), F.sum(payload_size_bytes()).alias("kept_bytes")
    )
    n_removed = (F.col("count") - F.col("n_kept")).alias("n_removed")
    counts = (
        before.groupBy("topic_name")
        .count()
        .join(retained_stats, "topic_name", "left")
        .fillna(0)
    )
    return counts.select("topic_name", n_removed, "n_kept", "kept_bytes")
