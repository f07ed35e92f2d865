"""Streaming aggregations. Write them to an ``UpsertTable`` in update output mode.

Spark partially aggregates within each task, so a high-volume hour or topic reaches the state store
as one row per task. Only ``watermarked_counts`` has a watermark; the others accept arbitrarily
late data and keep one state row per output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.clock import HOUR_S, floor_div, floor_to_multiple, hour_start
from ackline.functions.envelope import payload_size_bytes
from ackline.functions.events import (
    integer_member,
    is_valid_event_time,
    number_member,
    with_event_fields,
)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count messages per UTC hour of ``publishTime``."""
    window_start = floor_to_multiple(F.col("publishTime"), HOUR_S).alias("window_start")
    return messages.groupBy(window_start).agg(F.count("*").alias("n_messages"))


def member_counts(messages: DataFrame, member: str) -> DataFrame:
    """Count messages by an integer payload field, grouping those without it under null."""
    events = with_event_fields(messages, value=integer_member(member))
    return events.groupBy(F.col("value").alias(member)).agg(
        F.count("*").alias("n_messages")
    )


def aggregate_by_topic_hour(messages: DataFrame) -> DataFrame:
    """Count stored messages per topic and UTC hour."""
    window_start = hour_start("publish_time").alias("window_start")
    return messages.groupBy("topic_name", window_start).agg(
        F.count("*").alias("n_messages")
    )


def compute_sliding_throughput(
    messages: DataFrame, window_s: int = HOUR_S, slide_s: int = 900
) -> DataFrame:
    """Count messages and bytes per topic in ``window_s`` windows that slide by ``slide_s``."""
    window = F.window("publish_time", f"{window_s} seconds", f"{slide_s} seconds")
    return (
        messages.select(
            "topic_name", "publish_time", payload_size_bytes().alias("size")
        )
        .groupBy("topic_name", window)
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.max("size").alias("max_bytes"),
        )
        .withColumn("window", F.unix_seconds("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def event_hour_totals(messages: DataFrame, late_after_s: int = HOUR_S) -> DataFrame:
    """Aggregate event counts, values and publish delays per UTC hour of event time."""
    event_time_s = floor_div(F.col("ts_ms"), 1000)
    delay_s = F.col("publishTime") - event_time_s
    return (
        with_event_fields(
            messages, ts_ms=integer_member("ts"), value=number_member("value")
        )
        .filter(F.col("ts_ms") >= 0)
        .groupBy(floor_to_multiple(event_time_s, HOUR_S).alias("window_start"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(delay_s > late_after_s).alias("n_late"),
            F.max(delay_s).alias("max_delay_s"),
            F.sum("value").alias("value_sum"),
        )
    )


def watermarked_counts(messages: DataFrame, patience_s: int = HOUR_S) -> DataFrame:
    """Count events per UTC hour of event time, using a watermark to bound state.

    ``patience_s`` is the watermark delay. Once the watermark passes the end of a window, its state
    is evicted and late events for that window are dropped.
    """
    return (
        with_event_fields(messages, ts_ms=integer_member("ts"))
        .filter(is_valid_event_time("ts_ms"))
        .select(F.timestamp_millis("ts_ms").alias("event_time"))
        .withWatermark("event_time", f"{patience_s} seconds")
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("n_events"))
        .select(F.unix_seconds("window.start").alias("window_start"), "n_events")
    )
