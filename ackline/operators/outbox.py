"""Publish an application's outbox table, or numbered probe messages for testing a topic."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.broker import Broker
from ackline.sinks.publish import publish, text_messages
from ackline.sinks.tables import AppendTable

log = logging.getLogger(__name__)

DEFAULT_PROBE_COUNT = 10_000


@dataclass(frozen=True)
class OutboxReport:
    """Published message counts per topic and the number of rejected rows."""

    published: dict[str, int]
    n_refused: int

    @property
    def n_published(self) -> int:
        """The total number of messages published across all topics."""
        return sum(self.published.values())


def deduplicate_outbox(outbox: DataFrame) -> DataFrame:
    """Drop rows with a null body and deduplicate by ``outbox_id``."""
    return outbox.filter(F.col("body").isNotNull()).dropDuplicates(["outbox_id"])


def publish_table(
    broker: Broker,
    outbox: DataFrame,
    topics: DataFrame,
    quarantine: AppendTable,
    run_id: str | None = None,
) -> OutboxReport:
    """Publish each distinct row's ``body`` to its ``topic_name``.

    Rows with a null body or no exact match in ``topics`` are written to ``quarantine`` with a
    rejection reason. That write happens first, so nothing is published unless it succeeds.
    Topics commit separately; a retry with the same ``run_id`` skips those already committed.
    """
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("topic_name").isNull(), "no_topic")
        .when(F.col("is_known").isNull(), "unknown_topic")
    )
    known_topics = topics.select("topic_name", F.lit(True).alias("is_known"))
    validated = (
        outbox.join(known_topics, "topic_name", "left")
        .withColumn("reason", reason)
        .drop("is_known")
    )

    writer_id = None if run_id is None else f"outbox run {run_id}"
    rejected = validated.filter(F.col("reason").isNotNull()).dropDuplicates(
        ["outbox_id"]
    )
    quarantine.write(rejected, 0 if writer_id else quarantine.n_batches, writer_id)

    # One range shuffle colocates duplicates, keeps small topics together and splits large ones.
    keys = ["topic_name", "outbox_id"]
    accepted = validated.filter(F.col("reason").isNull()).select(*keys, "body")
    deduplicated = accepted.repartitionByRange(*keys).dropDuplicates(keys)
    messages = text_messages(deduplicated, F.col("body"), F.col("topic_name"))
    report = OutboxReport(
        published=publish(broker, messages, writer_id),
        n_refused=quarantine.read_last_batch(outbox.sparkSession).count(),
    )
    log.info("published %d rows and refused %d", report.n_published, report.n_refused)
    return report


def generate_probe_messages(
    spark: SparkSession, topic: str, n_probes: int = DEFAULT_PROBE_COUNT
) -> DataFrame:
    """Generate messages for ``topic`` whose payloads are the numbers 1 to ``n_probes`` as text."""
    return text_messages(
        spark.range(1, n_probes + 1), F.col("id").cast("string"), topic
    )


def publish_probes(
    spark: SparkSession, broker: Broker, topic: str, n_probes: int = DEFAULT_PROBE_COUNT
) -> int:
    """Publish the output of ``generate_probe_messages`` and return the number published."""
    return publish(broker, generate_probe_messages(spark, topic, n_probes)).get(
        topic, 0
    )
