"""Correlate requests with their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.functions.events import (
    integer_member,
    is_valid_event_time,
    string_member,
    with_event_fields,
)
from ackline.plans.running import (
    last_non_null,
    is_evenly_distributed,
    total,
    with_running_aggregates,
)

# Tie-break order for markers in the same millisecond when sorting by descending time.
WAIT_ENDS, REPLY, WAIT_BEGINS = range(3)


def call_events(messages: DataFrame) -> DataFrame:
    """Extract requests and replies. The join key is ``id`` for requests, ``parent`` for replies."""
    fields = {name: string_member(name) for name in ("kind", "id", "parent")}
    is_reply = F.col("kind") == "reply"
    call_id = F.when(F.col("kind") == "request", F.col("id")).when(
        is_reply, F.col("parent")
    )
    return (
        with_event_fields(messages, **fields, ts_ms=integer_member("ts"))
        .filter(is_valid_event_time("ts_ms") & call_id.isNotNull())
        .select(
            call_id.alias("call_id"), is_reply.alias("is_reply"), "ts_ms", "messageId"
        )
    )


def join_requests_to_replies(calls: DataFrame, max_wait_ms: int = 60_000) -> DataFrame:
    """Return each request's reply count and earliest reply within ``max_wait_ms``.

    Joining on the id would pair every retry of a request with every reply. Instead, each request
    emits start and end markers for its wait interval, and a running reply count is computed in
    descending time order. The difference between the counts at the two markers is the number of
    matches, and the last reply scanned is the earliest. The cost is linear however often an id
    repeats.
    """
    marker, ts_ms = F.col("mark"), F.col("ts_ms")
    markers = F.when(F.col("is_reply"), F.lit([REPLY])).otherwise(
        F.lit([WAIT_ENDS, WAIT_BEGINS])
    )
    marker_ts_ms = F.when(marker == WAIT_ENDS, ts_ms + max_wait_ms).otherwise(ts_ms)
    # Aggregate replies in the same millisecond into one row with the minimum message id.
    timeline = (
        calls.withColumn("mark", F.explode(markers))
        .groupBy(
            "call_id",
            "ts_ms",
            "mark",
            F.when(marker != REPLY, F.col("messageId")).alias("own"),
        )
        .agg(
            F.count_if("is_reply").alias("n_replies"),
            F.min("messageId").alias("messageId"),
        )
    )
    running_totals = with_running_aggregates(
        timeline.drop("own"),
        ["call_id"],
        [-marker_ts_ms, "mark", "messageId"],
        is_evenly_distributed(calls, ["call_id"]),
        n_passed=total(F.col("n_replies")),
        next_reply=last_non_null(
            F.when(marker == REPLY, F.struct("ts_ms", "messageId"))
        ),
    )
    is_wait_start = marker == WAIT_BEGINS
    wait_ms = F.col("next_reply.ts_ms") - ts_ms
    is_match = is_wait_start & (wait_ms <= max_wait_ms)
    running_count = F.col("n_passed")
    return (
        running_totals.filter(marker != REPLY)
        .groupBy("messageId")
        .agg(
            F.sum(F.when(is_wait_start, running_count).otherwise(-running_count)).alias(
                "n_replies"
            ),
            F.max(F.when(is_match, F.col("next_reply.messageId"))).alias(
                "reply_message_id"
            ),
            F.max(F.when(is_match, wait_ms)).alias("wait_ms"),
        )
    )
