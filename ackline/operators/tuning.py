"""Log-based consumer diagnostics: ack deadlines, trigger overruns, re-pulls and poison messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ackline.functions.clock import SECOND_US, floor_div, micros_between
from ackline.operators.outcomes import (
    BATCH_KEY,
    MESSAGE_KEY,
    get_delivery_outcomes,
    compute_pull_sizes,
    with_ever_committed,
)


def compute_required_deadlines(
    deliveries: DataFrame,
    ack_requests: DataFrame,
    subscriptions: DataFrame,
    percentile: int = 99,
) -> DataFrame:
    """Compute the shortest deadline that covers ``percentile`` percent of each subscription's acks.

    Deadlines are whole seconds, so a histogram of ack delays in one-second buckets gives an exact
    result. The windows process one row per bucket, regardless of the subscription's volume.
    """
    delay_s, n_acks = F.col("delay_s"), F.col("count")
    ceil_delay_s = -floor_div(micros_between("acked_at", "received_at"), SECOND_US)
    window = Window.partitionBy("subscription_name")
    cumulative_acks = F.sum(n_acks).over(window.orderBy(delay_s))
    return (
        get_delivery_outcomes(
            deliveries, ack_requests, "subscription_name", "received_at"
        )
        .filter(F.col("acked_at").isNotNull())
        .groupBy(
            "subscription_name", F.greatest(ceil_delay_s, F.lit(0)).alias("delay_s")
        )
        .count()
        .withColumn(
            "is_enough",
            100 * cumulative_acks >= percentile * F.sum(n_acks).over(window),
        )
        .join(subscriptions, "subscription_name")
        .groupBy("subscription_name", "ack_deadline_s")
        .agg(
            F.sum(n_acks).alias("n_acked"),
            F.sum(F.when(delay_s > F.col("ack_deadline_s"), n_acks).otherwise(0)).alias(
                "n_late"
            ),
            F.min(F.when(F.col("is_enough"), delay_s)).alias("needed_deadline_s"),
        )
    )


def compute_trigger_overruns(
    offset_log: DataFrame, consumer_runs: DataFrame
) -> DataFrame:
    """Compute the count and duration of batch overruns per checkpoint and trigger interval."""
    interval_us = F.col("trigger_ms").cast("bigint") * 1000
    excess_us = F.greatest(
        micros_between("planned_at", "committed_at") - interval_us, F.lit(0)
    )
    interval_runs = consumer_runs.filter(F.col("trigger_ms") > 0).select(
        "run_id", "trigger_ms"
    )
    return (
        offset_log.filter(F.col("committed_at").isNotNull())
        .join(interval_runs, "run_id")
        .groupBy("checkpoint_dir", "trigger_ms")
        .agg(
            F.count("*").alias("n_batches"),
            F.count_if(excess_us > 0).alias("n_overruns"),
            F.sum(excess_us).alias("total_excess_us"),
            F.max(excess_us).alias("max_excess_us"),
        )
    )


def find_repulled_batches(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find batches that pulled a subscription repeatedly, with any excess over ``max_messages``."""
    n_beyond_bound = F.greatest(F.col("n_messages") - F.col("max_messages"), F.lit(0))
    return (
        pulls.dropna(subset=BATCH_KEY)
        .join(compute_pull_sizes(deliveries), "pull_id", "left")
        .groupBy(*BATCH_KEY, "subscription_name")
        .agg(
            F.count("*").alias("n_pulls"),
            F.max("max_messages").alias("max_messages"),
            F.coalesce(F.sum("pull_size"), F.lit(0)).alias("n_messages"),
        )
        .filter(F.col("n_pulls") > 1)
        .withColumn("n_beyond_bound", n_beyond_bound)
    )


def find_poison_message_candidates(
    deliveries: DataFrame, batches: DataFrame, min_crashes: int = 3
) -> DataFrame:
    """Find messages delivered in at least ``min_crashes`` batches that never committed.

    ``batches`` comes from ``outcomes.join_pulls_to_batches``. A candidate with ``ever_committed``
    set is likely a false positive that only shared its batches with the actual poison message.
    """
    candidates = (
        deliveries.join(batches.filter(F.col("committed_at").isNull()), "pull_id")
        .groupBy(MESSAGE_KEY)
        .agg(
            F.count_distinct(*BATCH_KEY).alias("n_crashes"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_crashes") >= min_crashes)
    )
    return with_ever_committed(candidates, deliveries, batches)
