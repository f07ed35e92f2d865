"""Jobs that publish messages and read the topics back for verification."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.envelope import PAYLOAD_TEXT_SQL, envelope_columns, payload_text
from ackline.jobs.shared_sql import DELIVERED_MESSAGES, FIRST_DELIVERIES
from ackline.jobs.sites import Folder, JobWorkspace, topic_name
from ackline.operators.dead_letters import (
    DeadLetterPublisher,
    find_exhausted_messages,
    parse_dead_letters,
)
from ackline.operators.outbox import (
    DEFAULT_PROBE_COUNT,
    deduplicate_outbox,
    publish_probes,
    publish_table,
)
from ackline.operators.payloads import rows_from_json, rows_to_json
from ackline.sinks.publish import (
    commit_staged_files,
    publish,
    stage_messages,
    text_messages,
)
from ackline.sinks.tables import AppendTable
from ackline.sources.stored import read_topics
from ackline.sources.tables import load_table, load_tables
from ackline.streaming.faults import Crash, with_restart

log = logging.getLogger(__name__)

N_PUBLISHERS = 3


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbox message bodies to their topics and quarantine unpublishable rows.

    Duplicate rows are published once. Returns the messages read back from the topics.
    """
    workspace = JobWorkspace.open(spark)
    outbox, topics = load_tables(spark, data_dir, "outbox", "topics")
    report = publish_table(
        workspace.broker, outbox, topics, AppendTable(workspace.path("quarantine"))
    )
    return read_topics(spark, workspace.broker, report.published).select(
        "topic_name", *envelope_columns()
    )


ACCEPTED_BODIES_SQL = """
    SELECT topic_name, body AS data
    FROM (SELECT DISTINCT * FROM outbox) JOIN topics USING (topic_name) WHERE body IS NOT NULL"""


def publish_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one numbered probe message per outbox row, with a minimum of 10000.

    Returns the messages read back from the topic, with the reported publish count, so that lost or
    duplicate messages can be detected.
    """
    broker = JobWorkspace.open(spark).broker
    topic = topic_name("probes")
    n_probes = max(DEFAULT_PROBE_COUNT, load_table(spark, data_dir, "outbox").count())
    n_published = publish_probes(spark, broker, topic, n_probes)
    return read_topics(spark, broker, [topic]).select(
        payload_text().alias("data"),
        F.col("message_id").alias("messageId"),
        F.lit(n_published).cast("bigint").alias("n_published"),
    )


PROBE_NUMBERS_SQL = """
    SELECT unnest(generate_series(1, n_published))::VARCHAR AS data, n_published
    FROM (SELECT greatest(count(*), 10000) AS n_published FROM outbox)"""


def publish_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events table to a topic as JSON and deserialize its rows from the stream.

    The round trip is lossless, preserving nulls, microsecond precision, NaN and infinities.
    """
    workspace = JobWorkspace.open(spark)
    events = load_table(spark, data_dir, "events")
    publish(workspace.broker, rows_to_json(events, topic_name("rows")))
    return workspace.subscribe("rows").received(
        partial(rows_from_json, schema=events.schema)
    )


EVENT_ROWS_SQL = "SELECT event_id, ts, user_id, event_type, value, props FROM events"


def publish_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to one topic from three concurrent publishers; one fails and retries.

    Each payload is prefixed with its row's id. Returns the messages read back from the topic: every
    row exactly once, and nothing from the failed attempt.
    """
    broker = JobWorkspace.open(spark).broker
    topic = topic_name("shared")
    fault_injector = Crash()
    outbox = load_table(spark, data_dir, "outbox")
    shard_id = F.pmod(F.xxhash64("outbox_id"), F.lit(N_PUBLISHERS))
    payload = F.concat_ws(":", "outbox_id", "body")

    def publish_shard(publisher_id: int) -> None:
        shard_df = deduplicate_outbox(outbox.filter(shard_id == publisher_id))
        staged_files = stage_messages(broker, text_messages(shard_df, payload, topic))
        if publisher_id == 0:
            fault_injector.strike()
        counts = commit_staged_files(
            broker, staged_files, writer=f"publisher-{publisher_id}"
        )
        log.info(
            "publisher %d published %d messages", publisher_id, sum(counts.values())
        )

    with ThreadPoolExecutor(N_PUBLISHERS) as pool:
        futures = [
            pool.submit(with_restart, partial(publish_shard, n))
            for n in range(N_PUBLISHERS)
        ]
    for future in futures:
        future.result()
    payload_parts = F.split(payload_text(), ":", 2)
    return read_topics(spark, broker, [topic]).select(
        payload_parts[0].cast("bigint").alias("outbox_id"),
        payload_parts[1].alias("body"),
        F.col("message_id").alias("messageId"),
    )


DISTINCT_BODIES_SQL = (
    "SELECT DISTINCT outbox_id, body FROM outbox WHERE body IS NOT NULL"
)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Move messages that exhausted their attempts to their subscriptions' dead-letter topics.

    An unacknowledged message would otherwise be redelivered indefinitely. Returns the messages read
    back from the dead-letter topics, each with its origin and delivery count.
    """
    workspace = JobWorkspace.open(spark, folder)
    tables = load_tables(spark, data_dir, "subscriptions", "deliveries", "ack_requests")
    dead_letter_publisher = DeadLetterPublisher(
        workspace.broker, workspace.path("moved")
    )
    dead_letter_publisher.move(find_exhausted_messages(*tables))
    return parse_dead_letters(
        read_topics(spark, workspace.broker, dead_letter_publisher.topics(spark))
    )


DEAD_LETTERS_SQL = f"""
    SELECT subscription_name, message_id, dead_letter_topic, n_deliveries,
           {PAYLOAD_TEXT_SQL} AS data
    FROM {DELIVERED_MESSAGES}
    JOIN {FIRST_DELIVERIES} USING (subscription_name, message_id)
    JOIN subscriptions USING (subscription_name)
    WHERE acked_at IS NULL AND n_deliveries >= max_attempts AND dead_letter_topic IS NOT NULL"""
