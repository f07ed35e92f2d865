"""Jobs that archive, compact and purge stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.envelope import PUBLISH_SECONDS_SQL, payload_size_bytes
from ackline.jobs.backlog import load_expected_messages_and_outcomes
from ackline.jobs.shared_sql import EXPECTED_MESSAGES, utc_date_sql
from ackline.jobs.sites import Folder, JobWorkspace
from ackline.operators.backlog import (
    build_purge_report,
    filter_retained_messages,
    unacknowledged,
)
from ackline.session import materialize
from ackline.sinks.archive import DEFAULT_FILE_BYTES, Archive
from ackline.sinks.tables import DEFAULT_GRACE_S
from ackline.sources.tables import load_tables, stream_table
from ackline.streaming.faults import with_restart


def archive_by_day(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Stream all messages to an archive partitioned by topic and date, and return its stats.

    All columns are preserved, and late messages go to the partition for their publish date. In
    rehearsal mode, the job injects one mid-stream failure and restarts from the checkpoint.
    """
    workspace = JobWorkspace.open(spark, folder)
    archive = Archive(workspace.path("archive"))
    messages = stream_table(
        spark, data_dir, "messages", min_batches=workspace.min_batches
    )
    write_batch = workspace.crash().in_batch(1, after=archive.write)
    with_restart(lambda: workspace.consume(messages, write_batch))
    return (
        archive.read(spark)
        .groupBy("topic_name", "publish_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(payload_size_bytes()).alias("n_bytes"),
            F.unix_seconds(F.min("publish_time")).alias("first_publish_time"),
            F.unix_seconds(F.max("publish_time")).alias("last_publish_time"),
        )
    )


DAILY_TOPIC_STATS_SQL = f"""
    SELECT topic_name, {utc_date_sql("publish_time")} AS publish_date, count(*) AS n_messages,
           sum(octet_length(payload))::BIGINT AS n_bytes,
           min({PUBLISH_SECONDS_SQL}) AS first_publish_time,
           max({PUBLISH_SECONDS_SQL}) AS last_publish_time
    FROM messages GROUP BY ALL"""


def compact_and_report(
    spark: SparkSession,
    archive: Archive,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
    grace_s: float = DEFAULT_GRACE_S,
) -> DataFrame:
    """Compact an archive and expire old files; report daily totals and before/after file counts."""

    def count_daily_files(alias: str) -> DataFrame:
        return (
            archive.folder_sizes(spark)
            .groupBy("publish_date")
            .agg(F.sum("n_files").alias(alias))
        )

    file_counts_before = materialize(count_daily_files("n_files_before"))
    archive.compact(spark, target_file_bytes)
    archive.expire(grace_s)
    return (
        archive.read(spark)
        .groupBy("publish_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(payload_size_bytes()).alias("n_bytes"),
        )
        .join(file_counts_before, "publish_date")
        .join(count_daily_files("n_files_after"), "publish_date")
    )


def purge_topic_logs(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Write a new message store, dropping messages that are past retention and in no backlog.

    Subscription backlogs and the original store are unchanged. Returns the removed and retained
    totals for each topic.
    """
    messages, topics = load_tables(spark, data_dir, "messages", "topics")
    unacked = unacknowledged(*load_expected_messages_and_outcomes(spark, data_dir))
    retained = filter_retained_messages(messages, topics, unacked)
    return build_purge_report(
        messages, JobWorkspace.open(spark, folder).stored("messages", retained)
    )


PURGE_COUNTS_SQL = f"""
    SELECT topic_name, count(*) FILTER (NOT kept) AS n_removed, count(*) FILTER (kept) AS n_kept,
           coalesce(sum(octet_length(payload)) FILTER (kept), 0)::BIGINT AS kept_bytes
    FROM (SELECT topic_name, payload,
                 waits IS NOT NULL OR publish_time + to_seconds(coalesce(retention_s, 0))
                                      >= max(publish_time) OVER () AS kept
          FROM messages LEFT JOIN topics USING (topic_name)
          LEFT JOIN (SELECT DISTINCT topic_name, message_id, true AS waits FROM {EXPECTED_MESSAGES}
                     WHERE acked_at IS NULL) USING (topic_name, message_id))
    GROUP BY topic_name"""
