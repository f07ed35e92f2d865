"""Jobs that identify consumers whose configuration or code needs tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ackline.jobs.shared_sql import BATCHED_DELIVERIES, DELIVERIES, PULLS_WITH_SIZES
from ackline.operators.outcomes import join_pulls_to_batches
from ackline.operators.tuning import (
    find_repulled_batches,
    find_poison_message_candidates,
    compute_required_deadlines,
    compute_trigger_overruns,
)
from ackline.sources.tables import load_table, load_tables


def recommend_ack_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an ack deadline for each subscription from its p99 acknowledgement latency.

    Where ``needed_deadline_s`` exceeds ``ack_deadline_s``, raising the deadline reduces
    redeliveries.
    """
    tables = load_tables(spark, data_dir, "deliveries", "ack_requests", "subscriptions")
    return compute_required_deadlines(*tables)


REQUIRED_DEADLINES_SQL = f"""
    SELECT subscription_name, ack_deadline_s, count(*) AS n_acked,
           count(*) FILTER (delay_s > ack_deadline_s) AS n_late,
           list(delay_s ORDER BY delay_s)[(99 * n_acked + 99) // 100] AS needed_deadline_s
    FROM (SELECT *, greatest(ceil(epoch(acked_at - received_at)), 0)::BIGINT AS delay_s
          FROM {DELIVERIES} WHERE acked_at IS NOT NULL)
    JOIN subscriptions USING (subscription_name) GROUP BY subscription_name, ack_deadline_s"""


def trigger_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which consumers lag because their batch duration exceeds the trigger interval.

    Includes only committed batches from runs with an interval. Excess time is in microseconds.
    """
    return compute_trigger_overruns(
        *load_tables(spark, data_dir, "offset_log", "consumer_runs")
    )


OVERRUN_TRIGGERS_SQL = """
    SELECT checkpoint_dir, trigger_ms, count(*) AS n_batches,
           count(*) FILTER (excess_us > 0) AS n_overruns,
           coalesce(sum(excess_us) FILTER (excess_us > 0), 0)::BIGINT AS total_excess_us,
           greatest(max(excess_us), 0) AS max_excess_us
    FROM (SELECT offset_log.checkpoint_dir, trigger_ms,
                 epoch_us(committed_at) - epoch_us(planned_at + to_milliseconds(trigger_ms))
                     AS excess_us
          FROM offset_log JOIN consumer_runs USING (run_id)
          WHERE committed_at IS NOT NULL AND trigger_ms > 0)
    GROUP BY ALL"""


def repeated_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that pulled more than once and could therefore exceed ``maxMessages``.

    A source without replayable batches pulls again whenever a query uses its stream twice.
    """
    return find_repulled_batches(*load_tables(spark, data_dir, "pulls", "deliveries"))


REPLAYED_BATCHES_SQL = f"""
    SELECT *, greatest(n_messages - max_messages, 0) AS n_beyond_bound
    FROM (SELECT run_id, batch_no, subscription_name, count(*) AS n_pulls,
                 max(max_messages) AS max_messages, sum(size)::BIGINT AS n_messages
          FROM {PULLS_WITH_SIZES} WHERE run_id IS NOT NULL AND batch_no IS NOT NULL GROUP BY ALL)
    WHERE n_pulls > 1"""


def poison_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poison message candidates: messages that repeatedly appear in failed batches.

    Lists messages in three or more uncommitted batches. If ``ever_committed`` is true, the message
    most likely just shared its batches with the actual poison message.
    """
    batches = join_pulls_to_batches(
        *load_tables(spark, data_dir, "pulls", "offset_log")
    )
    return find_poison_message_candidates(
        load_table(spark, data_dir, "deliveries"), batches
    )


CRASH_SUSPECTS_SQL = f"""
    SELECT subscription_name, message_id,
           count(DISTINCT (run_id, batch_no)) FILTER (committed_at IS NULL) AS n_crashes,
           max(received_at) FILTER (committed_at IS NULL) AS last_received_at,
           count(committed_at) > 0 AS ever_committed
    FROM {BATCHED_DELIVERIES} GROUP BY subscription_name, message_id HAVING n_crashes >= 3"""
