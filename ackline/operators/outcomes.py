"""Delivery and message outcomes shared by the audits.

The logs contain duplicate deliveries and acknowledgements. Both are deduplicated by ack id before
joining, which prevents fan-out and lets the join reuse the partitioning of both aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import micros_between, seconds_to_micros
from ackline.plans.joins import join_aggregate
from ackline.session import materialize

OK = "OK"
MESSAGE_KEY = ["subscription_name", "message_id"]
BATCH_KEY = ["run_id", "batch_no"]


def deduplicate_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``ack_id`` and ``columns``, deduplicated by ``ack_id``."""
    return deliveries.select("ack_id", *columns).dropDuplicates(["ack_id"])


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each message's earliest delivery per subscription, breaking ties by ack id."""
    first = F.min(F.struct("received_at", "ack_id", "publish_time"))
    return (
        deliveries.groupBy(MESSAGE_KEY)
        .agg(first.alias("first"))
        .select(*MESSAGE_KEY, "first.*")
    )


def compute_pull_sizes(deliveries: DataFrame) -> DataFrame:
    """Count the distinct deliveries in each non-empty pull as ``pull_size``."""
    return deliveries.groupBy("pull_id").agg(
        F.count_distinct("ack_id").alias("pull_size")
    )


def join_pulls_to_batches(pulls: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Return each pull of a logged streaming batch with its batch key and commit time."""
    return pulls.join(offset_log, BATCH_KEY).select(
        "pull_id", *BATCH_KEY, "committed_at"
    )


def with_ever_committed(
    findings: DataFrame, deliveries: DataFrame, batches: DataFrame
) -> DataFrame:
    """Add ``ever_committed``: whether any committed batch contained the row's message.

    ``batches`` is the output of ``join_pulls_to_batches``. The findings are materialized first so
    that Spark knows their size and, if they are small, can avoid shuffling the delivery log.
    """
    findings = materialize(findings)
    committed = (
        join_aggregate(
            deliveries,
            findings.select(MESSAGE_KEY).distinct(),
            MESSAGE_KEY,
            "left_semi",
        )
        .join(batches.filter(F.col("committed_at").isNotNull()), "pull_id", "left_semi")
        .select(MESSAGE_KEY)
        .distinct()
        .withColumn("ever_committed", F.lit(True))
    )
    return join_aggregate(findings, committed, MESSAGE_KEY, "left").fillna(
        False, "ever_committed"
    )


def get_accepted_acks(ack_requests: DataFrame) -> DataFrame:
    """Explode successful ack requests into rows of ``ack_id`` and ``acked_at``."""
    accepted = ack_requests.filter(F.col("status") == OK)
    return accepted.select(
        F.explode("ack_ids").alias("ack_id"), F.col("sent_at").alias("acked_at")
    )


def get_delivery_outcomes(
    deliveries: DataFrame, ack_requests: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each delivery with ``acked_at``: the time of its earliest accepted ack, or null."""
    acks = get_accepted_acks(ack_requests)
    earliest_acks = acks.groupBy("ack_id").agg(F.min("acked_at").alias("acked_at"))
    return deduplicate_deliveries(deliveries, *columns).join(
        earliest_acks, "ack_id", "left"
    )


def get_message_outcomes(deliveries: DataFrame, ack_requests: DataFrame) -> DataFrame:
    """Return ``n_deliveries`` and earliest ``acked_at`` per subscription and delivered message."""
    return (
        get_delivery_outcomes(deliveries, ack_requests, *MESSAGE_KEY)
        .groupBy(MESSAGE_KEY)
        .agg(F.count("*").alias("n_deliveries"), F.min("acked_at").alias("acked_at"))
    )


def get_expected_messages(subscriptions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the messages published to each subscription's topic since it subscribed."""
    return (
        messages.join(subscriptions, "topic_name")
        .filter(F.col("publish_time") >= F.col("created_at"))
        .select(*MESSAGE_KEY, "topic_name", "publish_time")
    )


def with_deadlines(deliveries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``ack_deadline_s`` and a ``deadline`` timestamp; drop rows of unknown subscriptions."""
    deadline_us = F.unix_micros("received_at") + seconds_to_micros(
        F.col("ack_deadline_s")
    )
    return deliveries.join(
        subscriptions.select("subscription_name", "ack_deadline_s"), "subscription_name"
    ).withColumn("deadline", F.timestamp_micros(deadline_us))


def overrun_us() -> Column:
    """Return microseconds from ``deadline`` to ``acked_at``: <= 0 if on time, null if unacked."""
    return micros_between("deadline", "acked_at")
