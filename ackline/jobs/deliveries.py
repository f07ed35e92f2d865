"""Jobs that audit the pull, delivery and acknowledgement logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ackline.jobs.shared_sql import (
    BATCHED_DELIVERIES,
    DELIVERIES_WITH_DEADLINES,
    FIRST_DELIVERIES,
    PULLS_WITH_SIZES,
)
from ackline.operators.acks import (
    find_early_acks,
    explain_redeliveries,
    compute_in_flight_peaks,
    build_pending_ack_requests,
)
from ackline.operators.arrivals import (
    compute_out_of_order_stats,
    compute_fill_rates,
    compute_latency_quantiles,
    sample_traces,
)
from ackline.operators.outcomes import join_pulls_to_batches
from ackline.sources.tables import load_table, load_tables

LOG_TABLES = ("deliveries", "ack_requests")


def acks_due_on_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pending acknowledgement requests for committed batches.

    Sending them prevents redelivery of messages that have already been written. Returns one request
    per batch and subscription, with ack ids in pull order.
    """
    batches = join_pulls_to_batches(
        *load_tables(spark, data_dir, "pulls", "offset_log")
    )
    return build_pending_ack_requests(
        *load_tables(spark, data_dir, *LOG_TABLES), batches
    )


EXPECTED_ACK_REQUESTS_SQL = f"""
    SELECT run_id, batch_no, subscription_name,
           list(ack_id ORDER BY pull_id, pull_index, ack_id) AS ack_ids, count(*) AS n_acks
    FROM {BATCHED_DELIVERIES} WHERE committed_at IS NOT NULL AND acked_at IS NULL GROUP BY ALL"""


def early_ack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries acknowledged before their batch committed and flag possible data loss.

    Acknowledged messages are not redelivered, so any that appear in no committed batch are flagged
    as ``maybe_lost``.
    """
    batches = join_pulls_to_batches(
        *load_tables(spark, data_dir, "pulls", "offset_log")
    )
    return find_early_acks(*load_tables(spark, data_dir, *LOG_TABLES), batches)


EARLY_ACKS_SQL = f"""
    SELECT ack_id, subscription_name, message_id, acked_at, committed_at,
           count(committed_at) OVER (PARTITION BY subscription_name, message_id) = 0 AS maybe_lost
    FROM {BATCHED_DELIVERIES}
    QUALIFY acked_at IS NOT NULL AND (committed_at IS NULL OR committed_at > acked_at)"""


def redelivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each redelivery by the acknowledgement outcome of the previous delivery.

    ``cause`` is ``duplicate`` if the ack met the deadline, ``late_ack`` if it missed the deadline,
    ``failed_ack`` if every ack request failed and ``no_ack`` if none was sent.
    """
    return explain_redeliveries(
        *load_tables(spark, data_dir, *LOG_TABLES, "subscriptions")
    )


REDELIVERY_CAUSES_SQL = f"""
    SELECT ack_id, subscription_name, message_id, (row_number() OVER attempts)::INT AS attempt_no,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER attempts) AS gap_us,
           lag(CASE WHEN acked_at <= deadline THEN 'duplicate'
                    WHEN acked_at IS NOT NULL THEN 'late_ack'
                    WHEN n_requests > 0 THEN 'failed_ack' ELSE 'no_ack' END) OVER attempts AS cause
    FROM {DELIVERIES_WITH_DEADLINES}
    WINDOW attempts AS (PARTITION BY subscription_name, message_id ORDER BY received_at, ack_id)
    QUALIFY attempt_no > 1"""


def peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of in-flight messages and bytes for each subscription.

    Use the peaks to size consumer memory. ``peak_at`` is when the message count first hit its peak.
    """
    return compute_in_flight_peaks(
        *load_tables(spark, data_dir, *LOG_TABLES, "subscriptions")
    )


IN_FLIGHT_PEAKS_SQL = f"""
    WITH held AS (SELECT *, least(deadline, acked_at) AS ended_at, octet_length(payload) AS size
                  FROM {DELIVERIES_WITH_DEADLINES} WHERE ended_at > received_at),
    moves AS (SELECT subscription_name, received_at AS instant, 1 AS step, size FROM held
              UNION ALL SELECT subscription_name, ended_at, -1, -size FROM held),
    levels AS (SELECT *, sum(step) OVER so_far AS n_held, sum(size) OVER so_far AS bytes_held
               FROM moves WINDOW so_far AS (PARTITION BY subscription_name ORDER BY instant))
    SELECT subscription_name, max(n_held)::BIGINT AS peak_messages,
           first(instant ORDER BY n_held DESC, instant) AS peak_at,
           max(bytes_held)::BIGINT AS peak_bytes
    FROM levels GROUP BY subscription_name"""


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of publish order messages arrive, to help choose a watermark.

    Only first deliveries count. A message is out of order if one published later arrived before it.
    Its lag is the latest publish time received before it minus its own publish time.
    """
    return compute_out_of_order_stats(load_table(spark, data_dir, "deliveries"))


OUT_OF_ORDER_STATS_SQL = f"""
    SELECT subscription_name, count(*) AS n_messages, count(*) FILTER (lag_us > 0) AS n_overtaken,
           count(*) FILTER (lag_us > 60000000) AS n_over_minute,
           greatest(max(lag_us), 0) AS max_lag_us
    FROM (SELECT subscription_name,
                 max(epoch_us(publish_time)) OVER earlier - epoch_us(publish_time) AS lag_us
          FROM {FIRST_DELIVERIES}
          WINDOW earlier AS (PARTITION BY subscription_name ORDER BY epoch_us(received_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY subscription_name"""


def pull_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill rates and counts of failed, empty and full pulls, to help tune ``maxMessages``.

    If most pulls are full, raise the limit. If most are empty, increase the trigger interval.
    """
    return compute_fill_rates(*load_tables(spark, data_dir, "pulls", "deliveries"))


FILL_RATES_SQL = f"""
    SELECT subscription_name, max_messages, count(*) AS n_pulls,
           count(*) FILTER (NOT ok) AS n_failed, count(*) FILTER (ok AND size = 0) AS n_empty,
           count(*) FILTER (ok AND size >= max_messages) AS n_full,
           coalesce(sum(size) FILTER (ok), 0)::BIGINT AS n_messages,
           CASE WHEN (n_pulls - n_failed) * max_messages > 0
                THEN n_messages / ((n_pulls - n_failed) * max_messages) END AS fill_rate
    FROM (SELECT *, status IS NOT DISTINCT FROM 'OK' AS ok FROM {PULLS_WITH_SIZES})
    GROUP BY subscription_name, max_messages"""


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscription's median and tail latency from publish to first delivery.

    Latencies are in microseconds. The count and maximum are exact; each quantile is an observed
    value whose rank is close to the requested one.
    """
    return compute_latency_quantiles(load_table(spark, data_dir, "deliveries"))


def sample_message_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5 percent sample of messages, each with all its deliveries.

    Sampling depends only on the subscription and message id, so every sampled trace is complete.
    """
    return sample_traces(load_table(spark, data_dir, "deliveries"))
