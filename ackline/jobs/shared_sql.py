"""DuckDB subqueries shared by several jobs' SQL statements."""

from ackline.functions.envelope import ENVELOPE_SQL
from ackline.functions.events import MAX_EVENT_TIME_MS, events_sql

INBOX_EVENTS = events_sql("inbox")
TIMED_INBOX_EVENTS = (
    f"(SELECT * FROM {INBOX_EVENTS} WHERE ts BETWEEN 0 AND {MAX_EVENT_TIME_MS})"
)

NUMBERED_INBOX = f"""(
    SELECT *, {ENVELOPE_SQL}, count(*) OVER () AS total,
           row_number() OVER (ORDER BY publish_time, message_id) - 1 AS place
    FROM inbox)"""

DELIVERIES = """(
    SELECT * FROM (SELECT DISTINCT * FROM deliveries)
    LEFT JOIN (SELECT ack_id, min(sent_at) FILTER (status = 'OK') AS acked_at,
                      count(*) AS n_requests
               FROM (SELECT unnest(ack_ids) AS ack_id, sent_at, status FROM ack_requests)
               GROUP BY ack_id) USING (ack_id))"""

DELIVERIES_WITH_DEADLINES = f"""(
    SELECT d.*, received_at + to_seconds(ack_deadline_s) AS deadline
    FROM {DELIVERIES} d JOIN subscriptions USING (subscription_name))"""

BATCHED_DELIVERIES = f"""(
    SELECT d.*, run_id, batch_no, committed_at
    FROM {DELIVERIES} d JOIN pulls USING (pull_id) JOIN offset_log USING (run_id, batch_no))"""

DELIVERED_MESSAGES = f"""(
    SELECT subscription_name, message_id, count(*) AS n_deliveries, min(acked_at) AS acked_at
    FROM {DELIVERIES} GROUP BY ALL)"""

FIRST_DELIVERIES = """(
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY subscription_name, message_id
                               ORDER BY received_at, ack_id) = 1)"""

EXPECTED_MESSAGES = f"""(
    SELECT * FROM (SELECT subscription_name, topic_name, message_id, publish_time
                   FROM subscriptions JOIN messages USING (topic_name)
                   WHERE publish_time >= created_at)
    LEFT JOIN {DELIVERED_MESSAGES} USING (subscription_name, message_id))"""

PULLS_WITH_SIZES = """(
    SELECT pulls.*, coalesce(size, 0) AS size FROM pulls
    LEFT JOIN (SELECT pull_id, count(DISTINCT ack_id) AS size FROM deliveries GROUP BY ALL)
    USING (pull_id))"""


def utc_date_sql(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def hour_start_sql(timestamp_expr: str) -> str:
    """Return a SQL expression that truncates a timestamp to the UTC hour, in epoch seconds."""
    return (
        f"(epoch_us(date_trunc('hour', timezone('UTC', {timestamp_expr}))) // 1000000)"
    )
