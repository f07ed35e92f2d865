"""Per-batch progress metrics for a running consumer."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from ackline.broker import Subscription
from ackline.broker.subscription import PULL_SCHEMA
from ackline.journal import Journal
from ackline.streaming.consumer import Consumer, get_committed_pulls

OBSERVATION_NAME = "ackline_batch"
LAST_EVENT_TIMEOUT_S = 120


class ProgressRecorder(StreamingQueryListener):
    """Records progress metrics for each batch that a consumer reads from a subscription."""

    def __init__(
        self, consumer: Consumer, subscription: Subscription, location: str
    ) -> None:
        self._consumer = consumer
        self._subscription = subscription
        self._journal = Journal(location)
        self._run_id = None
        self._terminated = threading.Event()

    @staticmethod
    def observed(messages: DataFrame) -> DataFrame:
        """Attach observed metrics to the stream to measure each batch without a second pass."""
        return messages.observe(
            OBSERVATION_NAME,
            F.count("*").alias("n_messages"),
            F.max("publishTime").alias("newest_publish_time"),
        )

    @contextmanager
    def listening(self, spark: SparkSession) -> Iterator[None]:
        """Record one run of the consumer, which must start and stop within the block."""
        self._terminated.clear()
        spark.streams.addListener(self)
        try:
            yield
            if not self._terminated.wait(LAST_EVENT_TIMEOUT_S):
                raise TimeoutError(
                    f"no end was reported for {self._consumer.query_name}"
                )
        finally:
            spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._consumer.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            progress.runId != self._run_id
            or OBSERVATION_NAME not in progress.observedMetrics
        ):
            return
        pull = dict(get_committed_pulls(progress))[self._subscription.name]
        record = {
            **pull._asdict(),
            **progress.observedMetrics[OBSERVATION_NAME].asDict(),
            "batch_no": progress.batchId,
        }
        self._journal.append(record)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._terminated.set()

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each non-empty batch's metrics with the ack count recorded by the subscription."""
        batches = spark.read.schema(
            f"{PULL_SCHEMA}, batch_no bigint, n_messages bigint, newest_publish_time bigint"
        ).json([self._journal.record_files] if len(self._journal) else [])
        ack_counts = (
            spark.read.schema(
                f"acked struct<{PULL_SCHEMA}, n_acked bigint, n_left bigint>"
            )
            .json(self._subscription.journal.record_files)
            .select("acked.*")
        )
        return (
            batches.filter(F.col("n_messages") > 0)
            .join(ack_counts, ["epoch", "start", "end"], "left")
            .select(
                "batch_no",
                F.col("start").alias("start_offset"),
                F.col("end").alias("end_offset"),
                "n_messages",
                F.coalesce("n_acked", F.lit(0)).alias("n_acked"),
                "n_left",
                "newest_publish_time",
            )
        )
