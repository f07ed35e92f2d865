"""Jobs that read, parse and profile stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.envelope import ENVELOPE_SQL, PAYLOAD_TEXT_SQL, envelope_columns
from ackline.functions.events import events_sql
from ackline.jobs.shared_sql import INBOX_EVENTS
from ackline.jobs.sites import Folder, JobWorkspace, create_inbox_backlog
from ackline.operators.lineage import find_roots, extract_parent_links
from ackline.operators.payloads import (
    STATUS_VALID,
    summarize_decoding_loss,
    compute_decoding_stats,
    get_lossy_messages,
    compute_json_field_history,
    typed_events,
)
from ackline.operators.rejects import group_rejected_payloads
from ackline.session import materialize, prepare_for_events
from ackline.sinks.tables import AppendTable
from ackline.sinks.writers import with_transform, fan_out
from ackline.sources.tables import load_table


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored messages in the sources' three-column schema, without acknowledging them.

    This lets streaming code be tested on historical data. Each row also has its ``topic_name``.
    """
    return load_table(spark, data_dir, "messages").select(
        "topic_name", *envelope_columns()
    )


STORED_ENVELOPES_SQL = f"SELECT topic_name, {ENVELOPE_SQL} FROM messages"


def payload_decode_report(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Report UTF-8 decoding loss per topic and quarantine the affected raw payloads.

    Consumers see malformed UTF-8 as U+FFFD and cannot recover the original bytes. ``n_lossy``
    counts these payloads, and ``n_replaced`` counts the replacement characters inserted.
    """
    decoding_stats = materialize(
        compute_decoding_stats(load_table(spark, data_dir, "messages"))
    )
    JobWorkspace.open(spark, folder).stored(
        "quarantine", get_lossy_messages(decoding_stats)
    )
    return summarize_decoding_loss(decoding_stats)


DECODING_ERRORS_SQL = f"""
    SELECT topic_name, count(*) AS n_messages, count(*) FILTER (data = '') AS n_empty,
           count(*) FILTER (encode(data) <> payload) AS n_lossy,
           sum(octet_length(payload))::BIGINT AS n_bytes, sum(length(data))::BIGINT AS n_chars,
           sum(len(string_split(data, chr(65533)))
               - len(string_split(payload::VARCHAR, '\\xEF\\xBF\\xBD')))::BIGINT AS n_replaced
    FROM (SELECT *, {PAYLOAD_TEXT_SQL} AS data FROM messages) GROUP BY topic_name"""


def parse_events_with_quarantine(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Stream the inbox into a typed table, quarantining payloads that fail schema validation.

    One bad payload must not stop the stream. Returns the union of both tables: ``verdict`` is
    ``ok``, ``not_object``, ``bad_field`` or ``oversize`` (exceeds the JSON parser's limits). Typed
    columns are populated only for valid events.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    events_table = AppendTable(backlog.path("events"))
    quarantine_table = AppendTable(backlog.path("quarantine"))
    is_valid = F.col("verdict") == STATUS_VALID

    def select_valid(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_valid).drop("data")

    def select_invalid(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(~is_valid).select("messageId", "verdict", "data")

    write_batch = fan_out(
        with_transform(select_valid, events_table.write),
        with_transform(select_invalid, quarantine_table.write),
    )
    backlog.drain(write_batch, typed_events)
    quarantined_df = quarantine_table.read(spark).drop("data")
    return events_table.read(spark).unionByName(
        quarantined_df, allowMissingColumns=True
    )


TYPED_EVENTS_SQL = f"""
    SELECT messageId, if(ok, 'ok', if(event IS NULL, 'not_object', 'bad_field')) AS verdict,
           if(ok, id, NULL) AS event_id, if(ok, key, NULL) AS event_key, if(ok, kind, NULL) AS kind,
           if(ok, ts, NULL) AS ts_ms, if(ok, value, NULL) AS event_value,
           if(ok, parent, NULL) AS parent_id
    FROM (SELECT *, id IS NOT NULL AND key IS NOT NULL AND kind IS NOT NULL AND ts IS NOT NULL
                    AND (value IS NOT NULL OR (event ->> '$.value') IS NULL)
                    AND (parent IS NOT NULL OR (event ->> '$.parent') IS NULL) AS ok
          FROM {INBOX_EVENTS})"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's JSON fields and types, with when each was first and last seen.

    A field with multiple types, or one that first appears late, indicates that a publisher changed
    its schema.
    """
    prepare_for_events(spark)
    return compute_json_field_history(load_table(spark, data_dir, "messages"))


FIELD_HISTORY_SQL = f"""
    SELECT topic_name, member.key AS member_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS n_messages, min(publishTime) AS first_publish_time,
           max(publishTime) AS last_publish_time
    FROM (SELECT topic_name, publishTime, event FROM {events_sql("messages")}),
         json_each(event) AS member
    GROUP BY ALL"""


def cluster_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the inbox payloads that are not JSON objects, with one example per cluster.

    A cluster's example and its first and last publish times help identify the faulty publisher.
    """
    prepare_for_events(spark)
    return group_rejected_payloads(load_table(spark, data_dir, "inbox"))


def trace_event_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each inbox event's parent links to its root event.

    An event whose parent is missing or unknown is a root, at depth 0. Events whose links lead into
    a cycle have a null root and depth.
    """
    prepare_for_events(spark)
    return find_roots(extract_parent_links(load_table(spark, data_dir, "inbox")))


EVENT_ROOTS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT id, parent FROM {INBOX_EVENTS} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id) = 1),
    reached AS (
        SELECT a.id, a.id AS root_id, 0 AS depth FROM links a ANTI JOIN links b ON a.parent = b.id
        UNION ALL
        SELECT links.id, root_id, depth + 1 FROM links JOIN reached ON links.parent = reached.id)
    SELECT id AS event_id, root_id, depth FROM links LEFT JOIN reached USING (id)"""
