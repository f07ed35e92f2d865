"""Dead-letter handling for messages that are repeatedly delivered but never acknowledged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.broker import Broker
from ackline.functions.envelope import payload_text
from ackline.operators.outcomes import MESSAGE_KEY, get_delivery_outcomes
from ackline.session import materialize
from ackline.sinks.publish import publish
from ackline.sinks.tables import AppendTable

# Columns published as message attributes to record a dead letter's origin.
ORIGIN_COLUMNS = (*MESSAGE_KEY, "n_deliveries")


def find_exhausted_messages(
    subscriptions: DataFrame, deliveries: DataFrame, ack_requests: DataFrame
) -> DataFrame:
    """Find unacked messages that reached ``max_attempts``, with their first delivery's payload.

    The messages are identified and materialized without payloads so that Spark knows the result's
    size. As long as it is small, Spark can broadcast it and avoid shuffling all the payloads.
    """
    policy_columns = ["max_attempts", "dead_letter_topic"]
    policies = subscriptions.select("subscription_name", *policy_columns).dropna()
    eligible_deliveries = deliveries.join(policies, "subscription_name", "left_semi")
    exhausted = materialize(
        get_delivery_outcomes(
            eligible_deliveries, ack_requests, *MESSAGE_KEY, "received_at"
        )
        .groupBy(MESSAGE_KEY)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count("acked_at").alias("n_acked"),
            F.min(F.struct("received_at", "ack_id"))["ack_id"].alias("ack_id"),
        )
        .join(policies, "subscription_name")
        .filter(
            (F.col("n_acked") == 0) & (F.col("n_deliveries") >= F.col("max_attempts"))
        )
        .select("ack_id", "dead_letter_topic", *ORIGIN_COLUMNS)
    )
    payloads = eligible_deliveries.select("ack_id", "payload")
    return payloads.join(exhausted, "ack_id").dropDuplicates(MESSAGE_KEY).drop("ack_id")


class DeadLetterPublisher:
    """Publishes each exhausted message to its dead-letter topic exactly once across runs.

    Each run first writes its messages to a table as a batch, then publishes that batch using the
    run number as an idempotency key. The next run republishes the same batch, which completes an
    interrupted run and is otherwise a no-op.
    """

    def __init__(self, broker: Broker, location: str) -> None:
        self._broker = broker
        self.moved = AppendTable(location)

    def move(self, exhausted: DataFrame) -> dict[str, int]:
        """Publish ``find_exhausted_messages`` rows not already moved; return counts per topic."""
        spark = exhausted.sparkSession
        if self.moved.n_batches:
            self._publish_last_record(spark)
            exhausted = exhausted.join(self.moved.read(spark), MESSAGE_KEY, "left_anti")
        self.moved.write(exhausted, self.moved.n_batches)
        return self._publish_last_record(spark)

    def topics(self, spark: SparkSession) -> list[str]:
        """Return the names of the dead-letter topics that any run has moved messages to."""
        names = self.moved.read(spark).select("dead_letter_topic").distinct()
        return [name for (name,) in names.collect()]

    def _publish_last_record(self, spark: SparkSession) -> dict[str, int]:
        attributes = [
            F.struct(
                F.lit(name).alias("attr_key"),
                F.col(name).cast("string").alias("attr_value"),
            )
            for name in ORIGIN_COLUMNS
        ]
        dead_letters = self.moved.read_last_batch(spark).select(
            F.col("dead_letter_topic").alias("topic_name"),
            "payload",
            F.array(*attributes).alias("attributes"),
        )
        return publish(
            self._broker, dead_letters, self.moved.location, self.moved.n_batches
        )


def parse_dead_letters(stored_messages: DataFrame) -> DataFrame:
    """Extract the origin and payload text of each dead letter read with ``read_topics``."""
    origin = F.map_from_entries("attributes")
    return stored_messages.select(
        *[origin[name].alias(name) for name in MESSAGE_KEY],
        F.col("topic_name").alias("dead_letter_topic"),
        origin["n_deliveries"].cast("bigint").alias("n_deliveries"),
        payload_text().alias("data"),
    )
