"""Batch operators that reproduce how the sources split backlogs into pulls and slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import floor_div
from ackline.functions.envelope import payload_size_bytes
from ackline.functions.settings import ascii_lower, parse_count_option, with_options
from ackline.operators.outcomes import compute_pull_sizes
from ackline.plans.running import running_count, with_running_aggregates
from ackline.session import materialize
from ackline.sources.options import (
    DEFAULT_MAX_MESSAGES,
    DEFAULT_NUM_PARTITIONS,
    PLAIN_SOURCE,
    SLICED,
    SUBSCRIPTION_NAME_FORMAT,
)


def with_positions(messages: DataFrame, backlog_keys: Sequence[str] = ()) -> DataFrame:
    """Add each message's zero-based ``position`` in its backlog, ordered by publish time and id."""
    order_by = ["publish_time", "message_id"]
    return with_running_aggregates(
        messages, backlog_keys, order_by, position=running_count()
    )


def compute_batch_ranges(
    messages: DataFrame, max_messages: int = DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Split one backlog into pulls and return their offset ranges, sizes and first and last ids."""
    # Range partitioning samples its input, so materialize the sizes to avoid rereading payloads.
    sizes = messages.select(
        "message_id", "publish_time", payload_size_bytes().alias("size")
    )
    return (
        with_positions(materialize(sizes))
        .groupBy(floor_div(F.col("position"), max_messages).alias("batch_no"))
        .agg(
            F.min("position").alias("start_offset"),
            (F.max("position") + 1).alias("end_offset"),
            F.count("*").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.min_by("message_id", "position").alias("first_message_id"),
            F.max_by("message_id", "position").alias("last_message_id"),
        )
    )


def slice_assignments(
    messages: DataFrame, max_messages: int, num_partitions: int
) -> DataFrame:
    """Return each message's batch, slice and in-slice index as the sliced source reads its topic."""
    if not 1 <= num_partitions <= max_messages:
        raise ValueError(
            f"num_partitions must be from 1 to {max_messages}, not {num_partitions}"
        )
    slice_size = max_messages // num_partitions
    index_in_batch = F.pmod("position", F.lit(max_messages))
    slice_no = F.least(floor_div(index_in_batch, slice_size), F.lit(num_partitions - 1))
    message_keys = messages.select("topic_name", "message_id", "publish_time")
    return with_positions(message_keys, ["topic_name"]).select(
        "topic_name",
        "message_id",
        floor_div(F.col("position"), max_messages).alias("batch_no"),
        slice_no.cast("int").alias("slice_no"),
        (index_in_batch - slice_no * slice_size).cast("int").alias("slice_index"),
    )


def get_logged_slices(
    pulls: DataFrame, consumer_runs: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the non-empty slices of each logged sliced-source pull, using its run's options."""
    num_partitions = F.col("parts")
    pull_size = F.col("pull_size")
    slice_no = F.col("slice_no")
    sliced_runs = (
        with_options(consumer_runs, "numPartitions")
        .filter(ascii_lower(F.col("source_name")) == SLICED)
        .select(
            "run_id",
            parse_count_option("numPartitions", DEFAULT_NUM_PARTITIONS).alias("parts"),
        )
    )
    slice_size = F.col("width")
    first_index = slice_no * F.col("width")
    last_slice = F.least(floor_div(pull_size - 1, slice_size), num_partitions - 1)
    n_messages = F.when(slice_no == last_slice, pull_size - first_index).otherwise(
        slice_size
    )
    return (
        pulls.join(sliced_runs, "run_id")
        .filter(num_partitions <= F.col("max_messages"))
        .withColumn("width", floor_div(F.col("max_messages"), num_partitions))
        .join(compute_pull_sizes(deliveries), "pull_id")
        .withColumn("slice_no", F.explode(F.sequence(F.lit(0), last_slice.cast("int"))))
        .select(
            "pull_id",
            slice_no,
            first_index.alias("first_index"),
            n_messages.alias("n_messages"),
        )
    )


def validate_run_options(consumer_runs: DataFrame) -> DataFrame:
    """Validate each run's source, schema and options, and resolve the settings of valid runs."""
    option_keys = (
        "projectId",
        "subscriptionId",
        "jsonKey",
        "maxMessages",
        "numPartitions",
    )
    settings = {
        "source": ascii_lower(F.col("source_name")),
        "max_messages": parse_count_option("maxMessages", DEFAULT_MAX_MESSAGES),
        "num_partitions": parse_count_option("numPartitions", DEFAULT_NUM_PARTITIONS),
    }
    runs = with_options(consumer_runs, *option_keys).withColumns(settings)
    source, max_messages, num_partitions = map(F.col, settings)
    project = F.col("projectId")
    subscription = F.col("subscriptionId")
    has_valid_partitions = F.coalesce(num_partitions <= max_messages, F.lit(False))
    validation_status = (
        F.when(source.isNull() | ~source.isin(SLICED, PLAIN_SOURCE), "unknown_source")
        .when(
            (source == PLAIN_SOURCE) & F.col("user_schema").isNotNull(), "custom_schema"
        )
        .when(project.isNull(), "no_project")
        .when(subscription.isNull(), "no_subscription")
        .when(F.col("jsonKey").isNull(), "no_key")
        .when(max_messages.isNull(), "bad_max_messages")
        .when((source == SLICED) & ~has_valid_partitions, "bad_partitions")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    subscription_name = F.format_string(SUBSCRIPTION_NAME_FORMAT, project, subscription)
    return runs.withColumn("verdict", validation_status).select(
        "run_id",
        "verdict",
        F.when(is_valid, subscription_name).alias("subscription_name"),
        F.when(is_valid, max_messages).alias("max_messages"),
        F.when(is_valid & (source == SLICED), num_partitions).alias("num_partitions"),
    )
