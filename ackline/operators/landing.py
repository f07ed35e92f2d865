"""Persist an external queue's deliveries to a durable log before acknowledging them.

A pull from a hosted queue cannot be repeated, so a stream cannot replay it. Once landed, the same
deliveries can be read any number of times and streamed as a topic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ackline.broker import Broker, Topic
from ackline.journal import Journal
from ackline.sinks.publish import attach_files, import_messages
from ackline.sinks.tables import AppendTable
from ackline.sources.external import ExternalQueue

Acknowledge = Callable[[DataFrame], object]


class LandingLog:
    """Stores pulled deliveries, deduplicated by ``ack_id``, with all columns unchanged.

    A live queue assigns a unique ack id to every delivery. ``ack_ids_repeat=False`` relies on this
    to skip deduplication, avoiding a shuffle and a scan of the ever-growing log.
    """

    def __init__(
        self, spark: SparkSession, location: str, ack_ids_repeat: bool = True
    ) -> None:
        self._spark = spark
        self._table = AppendTable(location)
        self._ack_ids_repeat = ack_ids_repeat

    def land(self, pull: Callable[[], DataFrame], acknowledge: Acknowledge) -> None:
        """Persist the deliveries returned by ``pull``, then acknowledge the stored rows.

        Deliveries must include ``subscription_name`` and ``ack_id``; ``acknowledge`` receives
        those two columns as read back from the log. To recover from an interruption, call this
        again: it sends any pending acknowledgements first.
        """
        self._settle(acknowledge)
        new_deliveries = (
            pull().dropDuplicates(["ack_id"]) if self._ack_ids_repeat else pull()
        )
        if self._ack_ids_repeat and self._table.n_batches:
            new_deliveries = new_deliveries.join(self.read(), "ack_id", "left_anti")
        self._table.write(new_deliveries, self._table.n_batches)
        self._settle(acknowledge)

    def read(self) -> DataFrame:
        """Return all deliveries landed so far."""
        return self._table.read(self._spark)

    def forward(self, topic: Topic) -> int:
        """Attach deliveries not yet forwarded to ``topic`` and return their count.

        Message ids and publish times are preserved. No data is copied.
        """
        writer_id = self._table.location
        return sum(
            attach_files(
                topic,
                self._table.read_batch(self._spark, batch_no),
                writer_id,
                batch_no,
            )
            for batch_no in range(topic.next_batch_no(writer_id), self._table.n_batches)
        )

    def distribute(self, broker: Broker) -> dict[str, int]:
        """Copy each new delivery to the topic named after its subscription; return the counts."""
        counts: Counter[str] = Counter()
        for batch_no, batch in self._batches_not_yet("distributed"):
            messages = batch.withColumn("topic_name", F.col("subscription_name"))
            counts.update(
                import_messages(broker, messages, self._table.location, batch_no)
            )
        return dict(counts)

    def _settle(self, acknowledge: Acknowledge) -> None:
        for _, batch in self._batches_not_yet("acknowledged"):
            acknowledge(batch.select("subscription_name", "ack_id"))

    def _batches_not_yet(self, step: str) -> Iterator[tuple[int, DataFrame]]:
        """Yield the batches pending for ``step``, marking each done when the next is requested."""
        completed = Journal(f"{self._table.location}/{step}")
        for batch_no in range(len(completed), self._table.n_batches):
            yield batch_no, self._table.read_batch(self._spark, batch_no)
            completed.append({"batch_no": batch_no})


class SubscriptionMirror:
    """Mirrors an external queue's subscriptions into broker subscriptions of the same names.

    A query migrated from the external queue keeps its ``projectId`` and ``subscriptionId``. Its
    batches become replayable and may run longer than the queue's ack deadline.
    """

    def __init__(self, broker: Broker, queue: ExternalQueue, log: LandingLog) -> None:
        self._broker = broker
        self._queue = queue
        self._log = log

    def subscribe(self, subscriptions: DataFrame) -> None:
        """Create each listed subscription on a topic of the same name. Idempotent."""
        broker = self._broker

        def create_subscription(row: Row) -> None:
            broker.subscribe(row.subscription_name, row.subscription_name, start=0)

        subscriptions.select("subscription_name").foreach(create_subscription)

    def refresh(self) -> dict[str, int]:
        """Ingest the queue's available deliveries; return the count added per subscription."""
        self._log.land(self._queue.pull, self._queue.acknowledge)
        return self._log.distribute(self._broker)
