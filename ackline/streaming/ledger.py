"""Incrementally join the delivery and acknowledgement logs.

Either side may arrive first, with unbounded delay, so no watermark could bound a stream-stream
join. Instead, both are unioned as facts and aggregated by ack id, which yields a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.operators.outcomes import (
    MESSAGE_KEY,
    get_accepted_acks,
    overrun_us,
    with_deadlines,
)
from ackline.sinks.tables import MergeTable

DELIVERY_FACT_COLUMNS = (*MESSAGE_KEY, "received_at")
FACT_COLUMNS = (*DELIVERY_FACT_COLUMNS, "acked_at")


def build_ack_facts(deliveries: DataFrame, ack_requests: DataFrame) -> DataFrame:
    """Union deliveries and accepted acknowledgements, filling missing columns with nulls."""
    return deliveries.select("ack_id", *DELIVERY_FACT_COLUMNS).unionByName(
        get_accepted_acks(ack_requests), allowMissingColumns=True
    )


def join_facts(facts: DataFrame) -> DataFrame:
    """Merge each ack id's delivery and earliest acknowledgement; a missing side stays null."""
    return facts.groupBy("ack_id").agg(
        *[F.min(name).alias(name) for name in FACT_COLUMNS]
    )


def find_deadline_overruns(
    joined_facts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find deliveries in ``join_facts`` output that were acknowledged late or not at all."""
    overrun = F.col("overrun_us")
    return (
        with_deadlines(joined_facts, subscriptions)
        .withColumn("overrun_us", overrun_us())
        .filter(overrun.isNull() | (overrun > 0))
        .select(
            "ack_id",
            *MESSAGE_KEY,
            F.when(overrun.isNull(), "never").otherwise("late").alias("outcome"),
            overrun,
        )
    )


class DeliveryLedger:
    """An incrementally updated table of each message's deliveries and acknowledgement.

    Storing one row per ack id distinguishes new deliveries from duplicate rows and retains an
    acknowledgement until its delivery arrives. Each batch is merged only with the newest layers of
    the table, so the merge cost does not grow with the ledger's history.
    """

    def __init__(self, location: str) -> None:
        self._lines = MergeTable(location, join_facts)

    def merge(self, facts: DataFrame) -> None:
        """Upsert a batch of ``build_ack_facts`` output by ack id.

        This is idempotent: merging the same rows again does not change the result.
        """
        self._lines.write(facts, self._lines.n_batches)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per subscription and delivered message."""
        return (
            self._lines.read(spark)
            .dropna(subset="received_at")
            .groupBy(*MESSAGE_KEY)
            .agg(
                F.count("*").alias("n_deliveries"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                F.min("acked_at").alias("acked_at"),
            )
        )
