"""Jobs that ingest deliveries from an external queue, replayed here from its delivery log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.envelope import ENVELOPE_SQL, envelope_columns
from ackline.jobs.sites import JobWorkspace, topic_name
from ackline.operators.landing import LandingLog, SubscriptionMirror
from ackline.operators.pulling import drain_all
from ackline.sinks.tables import AppendTable
from ackline.sources.external import RecordedQueue
from ackline.sources.stored import read_positioned
from ackline.sources.tables import load_table, load_tables
from ackline.streaming.faults import Crash, with_restart


def _create_queue_and_log(
    workspace: JobWorkspace, deliveries: DataFrame
) -> tuple[RecordedQueue, LandingLog]:
    queue = RecordedQueue(deliveries, workspace.path("receipts"))
    return queue, LandingLog(workspace.spark, workspace.path("log"))


def land_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recorded deliveries to a durable log, injecting one failure before acknowledging them.

    Returns the log with one row per ack id and a flag for whether the queue received the ack.
    """
    queue, landing_log = _create_queue_and_log(
        JobWorkspace.open(spark), load_table(spark, data_dir, "deliveries")
    )
    fault_injector = Crash()

    def acknowledge(deliveries: DataFrame) -> None:
        fault_injector.strike()
        queue.acknowledge(deliveries)

    with_restart(lambda: landing_log.land(queue.pull, acknowledge))
    unacked_df = queue.unacknowledged().withColumn("acked", F.lit(False))
    landed_df = landing_log.read().select(
        "ack_id", "subscription_name", *envelope_columns()
    )
    return landed_df.join(unacked_df, "ack_id", "left").fillna(True, "acked")


LANDED_DELIVERIES_SQL = f"""
    SELECT DISTINCT ack_id, subscription_name, {ENVELOPE_SQL}, true AS acked FROM deliveries"""


def stream_landed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an external queue's deliveries through a landing log and a topic.

    The topic shares the log's files. Each delivery is emitted once, so a redelivered message
    appears more than once.
    """
    workspace = JobWorkspace.open(spark)
    queue, landing_log = _create_queue_and_log(
        workspace, load_table(spark, data_dir, "deliveries")
    )
    landing_log.land(queue.pull, queue.acknowledge)
    landing_log.forward(workspace.broker.topic(topic_name("landed")))
    return workspace.subscribe("landed").received()


DELIVERED_ENVELOPES_SQL = (
    f"SELECT {ENVELOPE_SQL} FROM (SELECT DISTINCT * FROM deliveries)"
)


def mirror_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror an external queue's listed subscriptions under the same names, and drain each one.

    Returns the envelopes that each mirrored subscription received, one per delivery. Deliveries
    for unlisted subscriptions are neither pulled nor acknowledged.
    """
    workspace = JobWorkspace.open(spark)
    broker = workspace.broker
    received_table = AppendTable(workspace.path("received"))
    subscriptions, deliveries = load_tables(
        spark, data_dir, "subscriptions", "deliveries"
    )
    matched_deliveries = deliveries.join(
        subscriptions, "subscription_name", "left_semi"
    )
    mirror = SubscriptionMirror(
        broker, *_create_queue_and_log(workspace, matched_deliveries)
    )
    mirror.subscribe(subscriptions)
    read_mirrored = partial(read_positioned, spark, broker, mirror.refresh())
    mirrored_subscriptions = subscriptions.withColumn(
        "topic_name", F.col("subscription_name")
    )
    drain_all(
        broker,
        mirrored_subscriptions,
        read_mirrored,
        partial(received_table.write, batch_no=0),
    )
    return received_table.read(spark)


MIRRORED_ENVELOPES_SQL = f"""
    SELECT subscription_name, {ENVELOPE_SQL}
    FROM (SELECT DISTINCT * FROM deliveries) SEMI JOIN subscriptions USING (subscription_name)"""
