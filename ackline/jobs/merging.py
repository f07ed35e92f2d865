"""Jobs that merge a stream into a stored table or join streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ackline.functions.envelope import ENVELOPE_SQL
from ackline.jobs.shared_sql import (
    DELIVERIES,
    DELIVERIES_WITH_DEADLINES,
    FIRST_DELIVERIES,
    INBOX_EVENTS,
    TIMED_INBOX_EVENTS,
)
from ackline.jobs.sites import Folder, JobWorkspace, create_inbox_backlog
from ackline.sinks.tables import MergeTable
from ackline.sources.tables import load_table, stream_table
from ackline.streaming import calls, changes, duplicates, enrichment, ledger


def _stream_ack_facts(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> DataFrame:
    read_stream = partial(stream_table, spark, data_dir, min_batches=min_batches)
    return ledger.build_ack_facts(
        read_stream("deliveries", "ack_id", *ledger.DELIVERY_FACT_COLUMNS),
        read_stream("ack_requests", "ack_ids", "sent_at", "status"),
    )


def collapse_redeliveries(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Deduplicate the at-least-once delivery stream to one row per subscription and message.

    Keeps the earliest delivery, regardless of arrival order or the delay between duplicates.
    """
    columns = (*ledger.DELIVERY_FACT_COLUMNS, "ack_id", "payload", "publish_time")
    workspace = JobWorkspace.open(spark, folder)
    deliveries = stream_table(
        spark, data_dir, "deliveries", *columns, min_batches=workspace.min_batches
    )
    envelopes = duplicates.deliveries_to_envelopes(deliveries)
    return workspace.merged(envelopes, duplicates.keep_first_deliveries).drop(
        "received_at", "ack_id"
    )


FIRST_ENVELOPES_SQL = (
    f"SELECT subscription_name, {ENVELOPE_SQL} FROM {FIRST_DELIVERIES}"
)


def drop_publisher_retries(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Deduplicate events that a publisher resent under a new message id.

    The deduplication key is the payload's ``id``. Returns the earliest published message for each
    event, with the total number of copies.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    events_table = MergeTable(backlog.path("events"), duplicates.keep_first_copies)
    backlog.drain(events_table.write, duplicates.event_copies)
    return events_table.read(spark)


DEDUPLICATED_EVENTS_SQL = f"""
    SELECT id AS event_id, messageId, publishTime, count(*) OVER (PARTITION BY id) AS n_copies
    FROM {INBOX_EVENTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY publishTime, messageId) = 1"""


def upsert_latest_state(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Upsert the inbox's puts and deletes and return the current value for each key.

    Keeps the change with the latest event time, so a late-arriving put never restores a deleted
    key. A test run stops midway and resumes from the checkpoint.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    state_table = MergeTable(backlog.path("winners"), changes.keep_winning_changes)
    if backlog.is_rehearsal:
        backlog.drain(state_table.write, changes.key_changes, max_pulls=2)
    backlog.drain(state_table.write, changes.key_changes)
    return changes.get_current_values(state_table.read(spark))


CURRENT_VALUES_SQL = f"""
    SELECT key AS event_key, ts AS ts_ms, value AS event_value, messageId
    FROM {INBOX_EVENTS} WHERE key IS NOT NULL AND ts IS NOT NULL AND kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, messageId DESC) = 1
            AND kind = 'put'"""


def enrich_requests_as_of(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Enrich each streamed request with its key's value as of the request's event time.

    The stored result is up to date after every batch: a late-arriving put or delete corrects the
    requests that follow it in event time.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    enriched_requests = enrichment.EnrichedRequests(backlog.path("enriched"))
    backlog.drain(enriched_requests.write, enrichment.changes_and_requests)
    return enriched_requests.read(spark)


REQUESTS_WITH_VALUES_SQL = f"""
    WITH keyed AS MATERIALIZED (FROM {INBOX_EVENTS} WHERE key IS NOT NULL AND ts IS NOT NULL),
    changes AS (FROM keyed WHERE kind IN ('put', 'delete')
                QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY messageId DESC) = 1)
    SELECT q.messageId, q.key AS event_key, q.ts AS ts_ms, c.messageId AS change_message_id,
           c.kind AS change_kind, if(c.kind = 'put', c.value, NULL) AS event_value
    FROM (FROM keyed WHERE kind = 'request') q
    ASOF LEFT JOIN changes c ON q.key = c.key AND q.ts >= c.ts"""


def merge_delivery_ledger(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Incrementally merge the delivery and acknowledgement logs into a ledger.

    For each subscription and message, the ledger holds the delivery count, the first and last
    delivery times and the first ack time. A test run merges the first batch twice.
    """
    workspace = JobWorkspace.open(spark, folder)
    delivery_ledger = ledger.DeliveryLedger(workspace.path("ledger"))

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        delivery_ledger.merge(batch_df)
        if workspace.is_rehearsal and batch_no == 0:
            delivery_ledger.merge(batch_df)

    workspace.consume(
        _stream_ack_facts(spark, data_dir, workspace.min_batches), merge_batch
    )
    return delivery_ledger.read(spark)


DELIVERY_LEDGER_SQL = f"""
    SELECT subscription_name, message_id, count(*) AS n_deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           min(acked_at) AS acked_at
    FROM {DELIVERIES} GROUP BY ALL"""


def ack_deadline_overruns(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Join the delivery and acknowledgement streams to find missed ack deadlines.

    The queue may redeliver these messages. ``outcome`` is ``late`` (acknowledged ``overrun_us``
    after the deadline) or ``never``.
    """
    ack_facts = _stream_ack_facts(spark, data_dir)
    joined_df = JobWorkspace.open(spark, folder).merged(ack_facts, ledger.join_facts)
    return ledger.find_deadline_overruns(
        joined_df, load_table(spark, data_dir, "subscriptions")
    )


DEADLINE_OVERRUNS_SQL = f"""
    SELECT ack_id, subscription_name, message_id, if(acked_at IS NULL, 'never', 'late') AS outcome,
           epoch_us(acked_at) - epoch_us(deadline) AS overrun_us
    FROM {DELIVERIES_WITH_DEADLINES} WHERE acked_at IS NULL OR acked_at > deadline"""


def match_requests_to_replies(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Join streamed inbox requests to their replies, keeping unanswered requests.

    A reply matches if its ``parent`` is the request's id and it follows within one minute of event
    time. Returns each request's reply count, first reply and time to first reply.
    """
    return calls.join_requests_to_replies(
        create_inbox_backlog(spark, data_dir, folder).received(calls.call_events)
    )


REQUESTS_WITH_REPLIES_SQL = f"""
    WITH timed AS MATERIALIZED {TIMED_INBOX_EVENTS}
    SELECT q.messageId, count(r.messageId) AS n_replies,
           first(r.messageId ORDER BY r.ts, r.messageId) AS reply_message_id,
           min(r.ts - q.ts) AS wait_ms
    FROM timed q
    LEFT JOIN timed r ON r.kind = 'reply' AND r.parent = q.id AND r.ts BETWEEN q.ts AND q.ts + 60000
    WHERE q.kind = 'request' AND q.id IS NOT NULL GROUP BY q.messageId"""
