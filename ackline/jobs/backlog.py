"""Jobs that compute and reconcile each subscription's backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.envelope import PUBLISH_SECONDS_SQL
from ackline.jobs.shared_sql import (
    DELIVERED_MESSAGES,
    EXPECTED_MESSAGES,
    hour_start_sql,
)
from ackline.operators.backlog import (
    compute_hourly_backlog,
    reconcile_messages,
    get_resume_positions,
    unacknowledged,
)
from ackline.operators.outcomes import (
    MESSAGE_KEY,
    get_message_outcomes,
    get_expected_messages,
)
from ackline.sources.tables import load_table, load_tables


def load_expected_messages_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load each subscription's expected messages and the logged outcomes of delivered messages."""
    return (
        get_expected_messages(
            *load_tables(spark, data_dir, "subscriptions", "messages")
        ),
        get_message_outcomes(
            *load_tables(spark, data_dir, "deliveries", "ack_requests")
        ),
    )


def unacked_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subscription's unacknowledged messages with their delivery counts.

    These are the messages a newly started consumer would receive. A message counts as acknowledged
    once any of its deliveries to that subscription is acknowledged, even after the deadline.
    """
    unacked = unacknowledged(*load_expected_messages_and_outcomes(spark, data_dir))
    publish_seconds = F.unix_seconds("publish_time").alias("publishTime")
    return unacked.select(*MESSAGE_KEY, publish_seconds, "n_deliveries")


UNACKED_MESSAGES_SQL = f"""
    SELECT subscription_name, message_id, {PUBLISH_SECONDS_SQL} AS publishTime,
           coalesce(n_deliveries, 0) AS n_deliveries
    FROM {EXPECTED_MESSAGES} WHERE acked_at IS NULL"""


def reconcile_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published, delivered and acknowledged messages to verify at-least-once delivery.

    Each subscription's expected messages are counted as acknowledged, delivered but unacknowledged,
    or undelivered. Unexpected messages (``n_stray``) indicate gaps in the message store.
    """
    subscriptions = load_table(spark, data_dir, "subscriptions")
    return reconcile_messages(
        subscriptions, *load_expected_messages_and_outcomes(spark, data_dir)
    )


RECONCILIATION_SQL = f"""
    WITH owed AS {EXPECTED_MESSAGES}, delivered AS {DELIVERED_MESSAGES},
    tallies AS (
        SELECT subscription_name, 1 AS owed, acked_at IS NOT NULL AS acked, n_deliveries FROM owed
        UNION ALL BY NAME SELECT subscription_name, 1 AS stray
                          FROM delivered ANTI JOIN owed USING (subscription_name, message_id)
        UNION ALL BY NAME SELECT subscription_name, n_deliveries - 1 AS again FROM delivered)
    SELECT subscription_name, count(owed) AS n_owed, count(*) FILTER (acked) AS n_acked,
           count(n_deliveries) FILTER (NOT acked) AS n_unacked,
           count(owed) - count(n_deliveries) AS n_undelivered, count(stray) AS n_stray,
           coalesce(sum(again), 0)::BIGINT AS n_redeliveries
    FROM subscriptions LEFT JOIN tallies USING (subscription_name) GROUP BY subscription_name"""


def backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each subscription's hourly backlog.

    Shows when a consumer fell behind and whether it caught up. Hours in which no message entered
    or left the backlog are omitted.
    """
    return compute_hourly_backlog(*load_expected_messages_and_outcomes(spark, data_dir))


HOURLY_BACKLOG_SQL = f"""
    WITH owed AS {EXPECTED_MESSAGES},
    moves AS (SELECT subscription_name, publish_time AS moved_at, 1 AS step FROM owed
              UNION ALL SELECT subscription_name, greatest(acked_at, publish_time), -1 FROM owed
                        WHERE acked_at IS NOT NULL),
    hours AS (SELECT subscription_name, {hour_start_sql("moved_at")} AS window_start,
                     count(*) FILTER (step > 0) AS n_added, count(*) FILTER (step < 0) AS n_cleared
              FROM moves GROUP BY ALL)
    SELECT *, sum(n_added - n_cleared) OVER (PARTITION BY subscription_name
                                             ORDER BY window_start)::BIGINT AS backlog
    FROM hours"""


def ack_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a safe resume position for each subscription from per-message acknowledgements.

    A consumer migrating to offset-based tracking can start there without data loss.
    ``n_acked_beyond`` counts the already acknowledged messages it would reprocess.
    """
    subscriptions, messages = load_tables(spark, data_dir, "subscriptions", "messages")
    return get_resume_positions(
        subscriptions, messages, *load_expected_messages_and_outcomes(spark, data_dir)
    )


RESUME_POSITIONS_SQL = f"""
    WITH ordered AS (
        SELECT *, count(*) FILTER (acked_at IS NULL) OVER (
                      PARTITION BY subscription_name ORDER BY publish_time, message_id) AS n_open,
               n_open = 1 AND acked_at IS NULL AS blocks
        FROM {EXPECTED_MESSAGES})
    SELECT subscription_name, count(*) FILTER (n_open = 0) AS resume_position,
           min(message_id) FILTER (blocks) AS blocking_message_id,
           (SELECT epoch_us(max(publish_time)) FROM messages)
               - epoch_us(min(publish_time) FILTER (blocks)) AS blocking_age_us,
           count(acked_at) FILTER (n_open > 0) AS n_acked_beyond
    FROM subscriptions LEFT JOIN ordered USING (subscription_name) GROUP BY subscription_name"""
