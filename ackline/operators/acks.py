"""Audits of acknowledgement timing, redeliveries and in-flight messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import micros_between, seconds_to_micros
from ackline.functions.envelope import payload_size_bytes
from ackline.operators.outcomes import (
    BATCH_KEY,
    MESSAGE_KEY,
    OK,
    get_delivery_outcomes,
    deduplicate_deliveries,
    with_deadlines,
    with_ever_committed,
)
from ackline.plans.running import (
    last_non_null,
    running_count,
    is_evenly_distributed,
    total,
    with_running_aggregates,
)


def build_pending_ack_requests(
    deliveries: DataFrame, ack_requests: DataFrame, batches: DataFrame
) -> DataFrame:
    """Build one ack request per committed batch and subscription for its unacknowledged deliveries.

    ``batches`` comes from ``outcomes.join_pulls_to_batches``. Each ``ack_ids`` list covers a single
    batch, so its size is bounded by the consumer's ``maxMessages``.
    """
    sorted_acks = F.sort_array(
        F.collect_list(F.struct("pull_id", "pull_index", "ack_id"))
    )
    return (
        get_delivery_outcomes(
            deliveries, ack_requests, "subscription_name", "pull_id", "pull_index"
        )
        .filter(F.col("acked_at").isNull())
        .join(batches.dropna(subset="committed_at"), "pull_id")
        .groupBy(*BATCH_KEY, "subscription_name")
        .agg(sorted_acks["ack_id"].alias("ack_ids"), F.count("*").alias("n_acks"))
    )


def find_early_acks(
    deliveries: DataFrame, ack_requests: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return deliveries that were acknowledged before their batch committed.

    ``maybe_lost`` flags deliveries whose message does not appear in any committed batch.
    """
    committed_at = F.col("committed_at")
    early_acks = (
        get_delivery_outcomes(deliveries, ack_requests, *MESSAGE_KEY, "pull_id")
        .filter(F.col("acked_at").isNotNull())
        .join(batches, "pull_id")
        .filter(committed_at.isNull() | (committed_at > F.col("acked_at")))
        .select("ack_id", *MESSAGE_KEY, "acked_at", "committed_at")
    )
    maybe_lost = (~F.col("ever_committed")).alias("maybe_lost")
    return with_ever_committed(early_acks, deliveries, batches).select(
        *early_acks.columns, maybe_lost
    )


def explain_redeliveries(
    deliveries: DataFrame, ack_requests: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each redelivery with its cause, the ack outcome of the previous delivery attempt."""
    ack_stats = (
        ack_requests.select(F.explode("ack_ids").alias("ack_id"), "sent_at", "status")
        .groupBy("ack_id")
        .agg(
            F.min(F.when(F.col("status") == OK, F.col("sent_at"))).alias("acked_at"),
            F.count("*").alias("n_requests"),
        )
    )
    deadline_us = seconds_to_micros(F.col("ack_deadline_s"))
    ack_outcome = (
        F.when(micros_between("received_at", "acked_at") <= deadline_us, "duplicate")
        .when(F.col("acked_at").isNotNull(), "late_ack")
        .when(F.col("n_requests").isNotNull(), "failed_ack")
        .otherwise("no_ack")
    )
    attempts = deduplicate_deliveries(deliveries, *MESSAGE_KEY, "received_at")
    attempts = with_deadlines(attempts.join(ack_stats, "ack_id", "left"), subscriptions)
    ranked_attempts = with_running_aggregates(
        attempts.select(
            "ack_id", *MESSAGE_KEY, "received_at", ack_outcome.alias("fate")
        ),
        MESSAGE_KEY,
        ["received_at", "ack_id"],
        is_evenly_distributed(deliveries, MESSAGE_KEY),
        n_earlier=running_count(),
        previous_at=last_non_null(F.col("received_at")),
        cause=last_non_null(F.col("fate")),
    )
    return ranked_attempts.filter(F.col("n_earlier") > 0).select(
        "ack_id",
        *MESSAGE_KEY,
        (F.col("n_earlier") + 1).cast("int").alias("attempt_no"),
        micros_between("previous_at", "received_at").alias("gap_us"),
        "cause",
    )


def compute_in_flight_peaks(
    deliveries: DataFrame, ack_requests: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute the peak number of in-flight messages and bytes per subscription.

    A delivery is in flight until it is acknowledged or its ack deadline expires. Start and end
    events are summed into a net delta per timestamp, whose running total is the in-flight amount.
    """
    columns = ("subscription_name", "received_at", payload_size_bytes().alias("size"))
    leases = with_deadlines(
        get_delivery_outcomes(deliveries, ack_requests, *columns), subscriptions
    )
    ended_at = F.least("deadline", "acked_at")
    events = F.array(
        F.struct(F.unix_micros("received_at").alias("instant"), F.lit(1).alias("sign")),
        F.struct(F.unix_micros(ended_at).alias("instant"), F.lit(-1).alias("sign")),
    )
    deltas = (
        leases.filter(ended_at > F.col("received_at"))
        .select("subscription_name", "size", F.inline(events))
        .groupBy("subscription_name", "instant")
        .agg(
            F.sum("sign").alias("messages"),
            F.sum(F.col("sign") * F.col("size")).alias("bytes"),
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        ["subscription_name"],
        ["instant"],
        messages_before=total(F.col("messages")),
        bytes_before=total(F.col("bytes")),
    )
    n_in_flight = F.col("messages_before") + F.col("messages")
    return running_totals.groupBy("subscription_name").agg(
        F.max(n_in_flight).alias("peak_messages"),
        F.timestamp_micros(
            F.min_by("instant", F.struct(-n_in_flight, "instant"))
        ).alias("peak_at"),
        F.max(F.col("bytes_before") + F.col("bytes")).alias("peak_bytes"),
    )
