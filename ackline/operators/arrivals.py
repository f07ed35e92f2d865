"""Delivery metrics: pull fill rates, latency and out-of-order arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import SECOND_US, micros_between
from ackline.operators.outcomes import (
    MESSAGE_KEY,
    OK,
    deduplicate_deliveries,
    get_first_deliveries,
    compute_pull_sizes,
)
from ackline.plans.running import running_max, with_running_aggregates

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_fill_rates(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the pull fill rate per subscription and ``max_messages``.

    Also counts failed, empty and full pulls.
    """
    pull_size = F.when(F.col("status") == OK, F.coalesce("pull_size", F.lit(0)))
    capacity = F.count(pull_size) * F.col("max_messages")
    return (
        pulls.join(compute_pull_sizes(deliveries), "pull_id", "left")
        .groupBy("subscription_name", "max_messages")
        .agg(
            F.count("*").alias("n_pulls"),
            F.count_if(pull_size.isNull()).alias("n_failed"),
            F.count_if(pull_size == 0).alias("n_empty"),
            F.count_if(pull_size >= F.col("max_messages")).alias("n_full"),
            F.coalesce(F.sum(pull_size), F.lit(0)).alias("n_messages"),
            F.when(capacity > 0, F.sum(pull_size) / capacity).alias("fill_rate"),
        )
    )


def compute_latency_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute p50, p95, p99 and max latency from publish to first delivery, per subscription."""
    latency_us = micros_between("publish_time", "received_at")
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        latency_us, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_first_deliveries(deliveries)
        .groupBy("subscription_name")
        .agg(
            F.count("*").alias("n_messages"),
            *[
                quantiles[index].alias(f"p{p}_us")
                for index, p in enumerate(percentiles)
            ],
            F.max(latency_us).alias("max_us"),
        )
    )


def compute_out_of_order_stats(deliveries: DataFrame) -> DataFrame:
    """Compute out-of-order message counts and the maximum lag per subscription.

    A message is out of order if it first arrives after a message with a later publish time.
    """
    # Break received_at ties by publish time so simultaneous deliveries never count as out of order.
    arrivals = with_running_aggregates(
        get_first_deliveries(deliveries).drop("ack_id"),
        ["subscription_name"],
        ["received_at", "publish_time", "message_id"],
        youngest_before=running_max(F.col("publish_time")),
    )
    lag_us = F.greatest(micros_between("publish_time", "youngest_before"), F.lit(0))
    return arrivals.groupBy("subscription_name").agg(
        F.count("*").alias("n_messages"),
        F.count_if(lag_us > 0).alias("n_overtaken"),
        F.count_if(lag_us > 60 * SECOND_US).alias("n_over_minute"),
        F.max(lag_us).alias("max_lag_us"),
    )


def sample_traces(
    deliveries: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return all deliveries for a ``fraction`` of messages, sampled by hashing key and ``seed``.

    The filter depends only on the current row, so it runs during the scan and only sampled rows
    are shuffled.
    """
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *MESSAGE_KEY), 11
    ) / float(2**53)
    return deduplicate_deliveries(
        deliveries.filter(normalized_hash < fraction), *MESSAGE_KEY, "received_at"
    )
