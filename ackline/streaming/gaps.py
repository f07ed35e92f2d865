"""Sessionization and detection of inactivity gaps, traffic spikes and sequence anomalies.

Late data can change any part of these results, so the stream maintains a compact aggregate that
is independent of arrival order, and the results are computed from it at read time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ackline.functions.clock import DAY_S, HOUR_S, floor_to_multiple
from ackline.functions.events import (
    integer_member,
    is_valid_event_time,
    string_member,
    with_event_fields,
)
from ackline.plans.running import last_non_null, with_running_aggregates

SESSION_GAP_MS = 1_800_000
SILENCE_THRESHOLD_S = 1800


def _bucket_by_time(
    df: DataFrame, key: str, time_col: Column, bucket_width: int
) -> DataFrame:
    """Assign each row to a time bucket (``cell``) and convert it to a partial aggregate."""
    return df.select(
        key,
        floor_to_multiple(time_col, bucket_width).alias("cell"),
        time_col.alias("first"),
        time_col.alias("last"),
        F.lit(1).cast("bigint").alias("n_rows"),
    )


def merge_cells(activity: DataFrame, key: str) -> DataFrame:
    """Aggregate the first timestamp, last timestamp and row count per key and time bucket.

    The bucket width equals the gap threshold, so every longer gap crosses a bucket boundary. Even
    a hot key has at most one row per bucket, which bounds the size of downstream window partitions.
    """
    return activity.groupBy(key, "cell").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_rows").alias("n_rows"),
    )


def key_activity(messages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Bucket each key's events by event time, for a ``MergeTable`` that applies ``merge_cells``.

    Key cardinality is too high to keep in the state store without a watermark.
    """
    events = with_event_fields(
        messages, event_key=string_member("key"), ts_ms=integer_member("ts")
    )
    valid_events = events.filter(
        F.col("event_key").isNotNull() & is_valid_event_time("ts_ms")
    )
    return _bucket_by_time(valid_events, "event_key", F.col("ts_ms"), gap_ms)


def sessionize(activity: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Group merged ``key_activity`` output into sessions, splitting on gaps over ``gap_ms``."""
    key_window = Window.partitionBy("event_key").orderBy("cell")
    is_new_session = F.col("first") - F.lag("last").over(key_window) > gap_ms
    return (
        activity.withColumn("after_gap", is_new_session)
        .withColumn("session_no", F.count_if("after_gap").over(key_window))
        .groupBy("event_key", "session_no")
        .agg(
            F.min("first").alias("start_ms"),
            F.max("last").alias("end_ms"),
            F.sum("n_rows").alias("n_events"),
        )
        .drop("session_no")
    )


def compute_topic_activity(
    messages: DataFrame, threshold_s: int = SILENCE_THRESHOLD_S
) -> DataFrame:
    """Aggregate stored messages by ``topic_name`` and publish time bucket (``cell``)."""
    activity = _bucket_by_time(
        messages, "topic_name", F.unix_seconds("publish_time"), threshold_s
    )
    return merge_cells(activity, "topic_name")


def find_silences(
    activity: DataFrame, threshold_s: int = SILENCE_THRESHOLD_S
) -> DataFrame:
    """Find inactivity gaps longer than ``threshold_s`` in ``compute_topic_activity`` output.

    An ongoing gap is reported as ending at the latest publish time across all topics.
    """
    max_publish_time = activity.agg(F.max("last")).scalar()
    next_publish_time = F.lead("first").over(
        Window.partitionBy("topic_name").orderBy("cell")
    )
    return (
        activity.withColumn("resumed", next_publish_time)
        .select(
            "topic_name",
            F.col("last").alias("silent_from"),
            F.coalesce("resumed", max_publish_time).alias("silent_until"),
            F.col("resumed").isNull().alias("ongoing"),
        )
        .filter(F.col("silent_until") - F.col("silent_from") > threshold_s)
    )


def detect_spikes(
    hourly_counts: DataFrame, factor: int = 4, min_messages: int = 10
) -> DataFrame:
    """Return hours whose message count exceeds ``factor`` times the topic's trailing 24-hour mean.

    The first 24 hours of data are excluded because their lookback window is incomplete.
    """
    first_hour = hourly_counts.agg(F.min("window_start")).scalar()
    lookback = (
        Window.partitionBy("topic_name")
        .orderBy("window_start")
        .rangeBetween(-DAY_S, -1)
    )
    trailing_count = F.coalesce(F.sum("n_messages").over(lookback), F.lit(0))
    return hourly_counts.withColumn("n_before", trailing_count).filter(
        (F.col("window_start") >= first_hour + DAY_S)
        & (F.col("n_messages") >= min_messages)
        & (F.col("n_messages") * (DAY_S // HOUR_S) > factor * F.col("n_before"))
    )


def probe_numbers(messages: DataFrame) -> DataFrame:
    """Parse a probe sequence number from each message whose payload is only 1 to 18 digits."""
    return messages.filter(F.col("data").rlike(r"\A[0-9]{1,18}\z")).select(
        F.col("data").try_cast("bigint").alias("number"),
        F.lit(1).cast("bigint").alias("n_messages"),
    )


def add_up_probes(probes: DataFrame) -> DataFrame:
    """Sum message counts per probe sequence number."""
    return probes.groupBy("number").agg(F.sum("n_messages").alias("n_messages"))


def find_sequence_anomalies(probe_counts: DataFrame) -> DataFrame:
    """Find missing ranges and duplicate sequence numbers in ``add_up_probes`` output."""
    number = F.col("number")
    lagged = with_running_aggregates(
        probe_counts, [], ["number"], previous=last_non_null(number)
    )
    missing_ranges = lagged.filter(number > F.col("previous") + 1).select(
        F.lit("missing"), F.col("previous") + 1, number - 1, F.lit(0)
    )
    duplicates = probe_counts.filter(F.col("n_messages") > 1).select(
        F.lit("repeated"), number, number, "n_messages"
    )
    return missing_ranges.union(duplicates).toDF(
        "finding", "first_number", "last_number", "n_messages"
    )
