"""Jobs that maintain exact and approximate aggregates over message streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ackline.functions.envelope import PUBLISH_SECONDS_SQL
from ackline.jobs.shared_sql import INBOX_EVENTS, hour_start_sql, utc_date_sql
from ackline.jobs.sites import (
    Folder,
    JobWorkspace,
    create_inbox_backlog,
    create_ordered_backlog,
)
from ackline.sources.tables import load_table, load_tables, stream_table
from ackline.streaming import sketches, totals, usage


def hourly_message_counts(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Maintain a streaming count of inbox messages per hour of publish time.

    ``window_start`` is the UTC hour in epoch seconds. Late messages are never dropped.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    return backlog.kept_current(
        totals.hourly_counts, ["window_start"], columns=["publishTime"]
    )


HOURLY_COUNTS_SQL = f"""
    SELECT {hour_start_sql("publish_time")} AS window_start, count(*) AS n_messages
    FROM inbox GROUP BY ALL"""


def payload_field_counts(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Count streamed inbox messages by the integer field ``k`` of their JSON payloads.

    Messages without such a field are grouped under null, so the counts sum to the inbox total.
    """
    count_by_code = partial(totals.member_counts, member="k")
    return create_inbox_backlog(spark, data_dir, folder).kept_current(
        count_by_code, ["k"], columns=["data"]
    )


CODE_COUNTS_SQL = f"SELECT k, count(*) AS n_messages FROM {INBOX_EVENTS} GROUP BY k"


def sliding_topic_throughput(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Track message and byte counts per topic in one-hour windows that slide by 15 minutes.

    Each message falls in four windows, which captures bursts that span an hour boundary.
    """
    messages = stream_table(
        spark, data_dir, "messages", "topic_name", "publish_time", "payload"
    )
    throughput = totals.compute_sliding_throughput(messages)
    return JobWorkspace.open(spark, folder).aggregated(
        throughput, ["topic_name", "window_start"]
    )


SLIDING_THROUGHPUT_SQL = f"""
    SELECT topic_name, (floor({PUBLISH_SECONDS_SQL} / 900)::BIGINT - age) * 900 AS window_start,
           count(*) AS n_messages, sum(octet_length(payload))::BIGINT AS n_bytes,
           max(octet_length(payload)) AS max_bytes
    FROM (SELECT *, unnest(range(4)) AS age FROM messages) GROUP BY ALL"""


def usage_by_project(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Aggregate streamed deliveries into daily usage by consuming project and publishing team.

    Redeliveries count as additional usage, while duplicate log rows count once. Usage with no
    known owner is attributed to ``unknown``.
    """
    columns = ("ack_id", "subscription_name", "received_at", "payload")
    deliveries = stream_table(spark, data_dir, "deliveries", *columns)
    usage_records = JobWorkspace.open(spark, folder).merged(
        usage.to_usage_records(deliveries), DataFrame.distinct
    )
    return usage.compute_daily_usage(
        usage_records, *load_tables(spark, data_dir, "subscriptions", "topics")
    )


DAILY_USAGE_SQL = f"""
    SELECT {utc_date_sql("received_at")} AS usage_date,
           coalesce(s.project_id, 'unknown') AS project_id, coalesce(t.team, 'unknown') AS team,
           count(*) AS n_deliveries, sum(octet_length(payload))::BIGINT AS n_bytes
    FROM (SELECT DISTINCT * FROM deliveries)
    LEFT JOIN subscriptions s USING (subscription_name) LEFT JOIN topics t USING (topic_name)
    GROUP BY ALL"""


def event_time_totals(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Maintain hourly totals by payload event time, updating past windows for late events.

    ``n_late`` counts the events published more than an hour after their event time.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    columns = ["data", "publishTime"]
    return backlog.kept_current(
        totals.event_hour_totals, ["window_start"], columns=columns
    )


EVENT_HOUR_TOTALS_SQL = f"""
    SELECT ts // 3600000 * 3600 AS window_start, count(*) AS n_events,
           count(*) FILTER (publishTime - ts // 1000 > 3600) AS n_late,
           max(publishTime - ts // 1000) AS max_delay_s, sum(value) AS value_sum
    FROM {INBOX_EVENTS} WHERE ts >= 0 GROUP BY ALL"""


def watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per event-time hour; events behind the watermark may be dropped.

    A window is finalized once an event from an hour past its end has been seen. This bounds the
    state, so the query can run indefinitely.
    """
    backlog = create_ordered_backlog(spark, data_dir)
    return backlog.kept_current(
        totals.watermarked_counts, ["window_start"], columns=["data"]
    )


def approx_distinct_messages(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Estimate distinct deliveries and messages per subscription and day without storing IDs.

    Their ratio indicates the redelivery rate. The estimates are accurate to within a few percent.
    """
    columns = ("subscription_name", "received_at", "ack_id", "message_id")
    estimates = sketches.estimate_distinct_counts(
        stream_table(spark, data_dir, "deliveries", *columns)
    )
    return JobWorkspace.open(spark, folder).aggregated(
        estimates, ["subscription_name", "received_date"]
    )


def heavy_keys(spark: SparkSession, data_dir: str, folder: Folder = None) -> DataFrame:
    """Find heavy-hitter senders in the inbox without keeping a counter for every sender.

    Senders with at least 1 in 200 events are always reported; those below 1 in 400 never are.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    shard_sketches = backlog.kept_current(
        sketches.frequent_keys, ["shard"], columns=["data"]
    )
    return sketches.find_heavy_hitters(shard_sketches)


def rolling_distinct_keys(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Estimate rolling seven-day distinct senders per topic from stored daily sketches.

    The sketches are merged, so a sender active on several days counts once per window.
    """
    workspace = JobWorkspace.open(spark, folder)
    daily_sketches = sketches.build_daily_key_sketches(
        load_table(spark, data_dir, "messages")
    )
    return sketches.estimate_rolling_distinct_keys(
        workspace.stored("summaries", daily_sketches)
    )
