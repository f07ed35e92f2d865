"""Approximate aggregations using sketches whose size is bounded regardless of cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import utc_date
from ackline.functions.envelope import envelope_columns
from ackline.functions.events import string_member, with_event_fields

# 2**14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KB.
PRECISION_BITS = 14

# Shard keys across this many frequent-items sketches so that no single task merges them all.
KEY_SHARDS = 16


def _build_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing values first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(col_name), PRECISION_BITS)


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct deliveries and messages per subscription and UTC day."""
    received_date = utc_date(F.unix_seconds("received_at")).alias("received_date")
    return deliveries.groupBy("subscription_name", received_date).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(_build_sketch("ack_id")).alias("est_deliveries"),
        F.hll_sketch_estimate(_build_sketch("message_id")).alias("est_messages"),
    )


def frequent_keys(messages: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the exact event count and approximate top-k keys for each key shard.

    A sketch with m counters has an error of at most 3.5 / m of all events, in any arrival order.
    With m = ``16 * one_in``, that is under a quarter of the heavy hitter threshold, ``1 / one_in``.
    """
    top_keys = F.call_function(
        "approx_top_k", F.col("key"), F.lit(2 * one_in), F.lit(16 * one_in)
    )
    return (
        with_event_fields(messages, key=string_member("key"))
        .dropna(subset="key")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(KEY_SHARDS)).alias("shard"))
        .agg(F.count("*").alias("n_events"), top_keys.alias("top"))
    )


def find_heavy_hitters(shards: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters in ``frequent_keys`` output.

    Includes every key with at least ``1 / one_in`` of all events, and none below half that share.
    """
    n_total = shards.agg(F.sum("n_events")).scalar()
    return (
        shards.select(F.inline("top").alias("event_key", "est_events"))
        .withColumn("n_total", n_total)
        .filter(F.col("est_events") >= 0.75 * F.col("n_total") / one_in)
    )


def build_daily_key_sketches(messages: DataFrame) -> DataFrame:
    """Count keyed events and build a mergeable HLL sketch of their keys per topic and UTC day."""
    return (
        with_event_fields(
            messages.select("topic_name", *envelope_columns()), key=string_member("key")
        )
        .dropna(subset="key")
        .groupBy("topic_name", utc_date(F.col("publishTime")).alias("publish_date"))
        .agg(F.count("*").alias("n_events"), _build_sketch("key").alias("keys"))
    )


def estimate_rolling_distinct_keys(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct keys from ``build_daily_key_sketches`` output."""
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("topic_name", F.date_add("publish_date", "age").alias("publish_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_events"))).alias("n_events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("keys"))).alias(
                "est_day_keys"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("est_week_keys"),
        )
        .dropna(subset="n_events")
    )
