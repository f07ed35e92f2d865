"""Streaming jobs that sessionize events and detect inactivity, traffic spikes and sequence gaps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ackline.functions.envelope import PUBLISH_SECONDS_SQL
from ackline.jobs.shared_sql import TIMED_INBOX_EVENTS, hour_start_sql
from ackline.jobs.sites import Folder, JobWorkspace, create_inbox_backlog
from ackline.sinks.tables import MergeTable
from ackline.sources.tables import stream_table
from ackline.streaming import gaps, totals


def key_sessions(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Sessionize streamed events by key with a 30-minute inactivity gap.

    Sessions use the payload's event time, in epoch milliseconds. Late events can still extend or
    merge sessions, and open sessions are included.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    time_buckets = MergeTable(
        backlog.path("cells"), partial(gaps.merge_cells, key="event_key")
    )
    backlog.drain(time_buckets.write, gaps.key_activity, columns=["data"])
    return gaps.sessionize(time_buckets.read(spark))


SESSIONS_SQL = f"""
    WITH marked AS (SELECT key, ts, ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) AS pause
                    FROM {TIMED_INBOX_EVENTS} WHERE key IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (pause > 1800000)
                               OVER (PARTITION BY key ORDER BY ts) AS session_no FROM marked)
    SELECT key AS event_key, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS n_events
    FROM numbered GROUP BY key, session_no"""


def topic_silences(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Detect gaps of more than 30 minutes in which a topic received no messages.

    A gap may indicate a publisher outage. ``ongoing`` marks gaps that are still open at the latest
    publish time across all topics.
    """
    messages = stream_table(spark, data_dir, "messages", "topic_name", "publish_time")
    time_buckets = JobWorkspace.open(spark, folder).aggregated(
        gaps.compute_topic_activity(messages), ["topic_name", "cell"]
    )
    return gaps.find_silences(time_buckets)


PUBLISH_GAPS_SQL = f"""
    SELECT topic_name, sent AS silent_from,
           coalesce(lead(sent) OVER in_time, max(sent) OVER ()) AS silent_until,
           lead(sent) OVER in_time IS NULL AS ongoing
    FROM (SELECT DISTINCT topic_name, {PUBLISH_SECONDS_SQL} AS sent FROM messages)
    WINDOW in_time AS (PARTITION BY topic_name ORDER BY sent)
    QUALIFY silent_until - silent_from > 1800"""


def traffic_spikes(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Detect hourly traffic spikes per topic against a trailing 24-hour baseline.

    An hour is a spike if it has at least 10 messages and more than four times the hourly mean of
    the preceding 24 hours. ``n_before`` is the total message count for those 24 hours.
    """
    messages = stream_table(spark, data_dir, "messages", "topic_name", "publish_time")
    hourly_totals = totals.aggregate_by_topic_hour(messages)
    return gaps.detect_spikes(
        JobWorkspace.open(spark, folder).aggregated(
            hourly_totals, ["topic_name", "window_start"]
        )
    )


SPIKES_SQL = f"""
    SELECT *, coalesce(sum(n_messages) OVER day_before, 0)::BIGINT AS n_before
    FROM (SELECT topic_name, {hour_start_sql("publish_time")} AS window_start,
                 count(*) AS n_messages FROM messages GROUP BY ALL)
    WINDOW day_before AS (PARTITION BY topic_name ORDER BY window_start
                          RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING)
    QUALIFY window_start >= min(window_start) OVER () + 86400
            AND n_messages >= 10 AND 6 * n_messages > n_before"""


def number_sequence_gaps(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Find missing and duplicate sequence numbers in the inbox's probe messages.

    Probes test a queue end to end. Returns one ``missing`` row per contiguous range of missing
    numbers and one ``repeated`` row per duplicated number.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    probe_counts = MergeTable(backlog.path("probes"), gaps.add_up_probes)
    backlog.drain(probe_counts.write, gaps.probe_numbers, columns=["data"])
    return gaps.find_sequence_anomalies(probe_counts.read(spark))


SEQUENCE_ANOMALIES_SQL = """
    WITH probes AS (
        SELECT try_cast(payload::VARCHAR AS BIGINT) AS number, count(*) AS n_messages FROM inbox
        WHERE regexp_full_match(payload::VARCHAR, '[0-9]{1,18}') GROUP BY ALL)
    SELECT 'missing' AS finding, number + 1 AS first_number,
           lead(number) OVER (ORDER BY number) - 1 AS last_number, 0 AS n_messages
    FROM probes QUALIFY first_number <= last_number
    UNION ALL SELECT 'repeated', number, number, n_messages FROM probes WHERE n_messages > 1"""
