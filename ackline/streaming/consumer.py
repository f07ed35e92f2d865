"""Manage the lifecycle of a streaming query over subscriptions, including final acknowledgement."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ackline.broker import Pull, Subscription
from ackline.journal import is_object_store
from ackline.sources.options import (
    DEFAULT_MAX_MESSAGES,
    SLICED,
    get_subscription_options,
)
from ackline.sources.stream import get_committed_offsets, offset_to_pull, read_stream
from ackline.streaming.queries import start_query

log = logging.getLogger(__name__)

DEFAULT_HANDLING_TIME_S = 30


def get_committed_pulls(progress: StreamingQueryProgress) -> list[tuple[str, Pull]]:
    """Return (subscription name, pull) pairs for the committed batch reported by ``progress``."""
    return [
        (offset["subscription"], offset_to_pull(offset))
        for offset in get_committed_offsets(progress)
    ]


class Consumer:
    """A subscription consumer, identified by its checkpoint directory.

    Restarting with the same checkpoint resumes where it stopped. Consumers with different
    checkpoints compete for a subscription's messages. See ``start_query`` for ``state_partitions``.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, state_partitions: int | None = None
    ) -> None:
        self._spark = spark
        self._checkpoint = checkpoint
        self._state_partitions = state_partitions
        self._subscriptions: dict[str, Subscription] = {}
        self.consumer_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    @property
    def query_name(self) -> str:
        """The streaming query name, built from the subscription names and the consumer id."""
        return f"{', '.join(self._subscriptions)} ({self.consumer_id})"

    def stream(
        self,
        subscription: Subscription,
        max_messages: int = DEFAULT_MAX_MESSAGES,
        num_partitions: int | None = None,
        source: str = SLICED,
        max_pulls: int | None = None,
        columns: Sequence[str] | None = None,
        key_file: str = "",
        only_waiting: bool = False,
    ) -> DataFrame:
        """Read a subscription as a stream of message envelopes, optionally pruned to ``columns``.

        ``max_pulls`` limits the number of batches per run. ``only_waiting`` excludes messages
        published after this call, so draining terminates even if the topic keeps receiving messages.
        """
        self._subscriptions[subscription.name] = subscription
        options = {
            **get_subscription_options(subscription.name),
            "path": subscription.root,
            "jsonKey": key_file,
            "maxMessages": max_messages,
            "numPartitions": num_partitions,
            "maxPulls": max_pulls,
            "endPosition": subscription.head() if only_waiting else None,
            "singleWriter": is_object_store(subscription.root),
            "columns": None if columns is None else ",".join(columns),
            "consumerId": self.consumer_id,
        }
        return read_stream(self._spark, source, options)

    @contextmanager
    def running(
        self, writer: DataStreamWriter, trigger_s: float = 0
    ) -> Iterator[StreamingQuery]:
        """Run a query over this consumer's streams, triggering every ``trigger_s`` seconds.

        On exit, including on error, stop the query, acknowledge its last committed batch and
        release any uncommitted batch back to the subscription.
        """
        interval = f"{int(trigger_s * 1000)} milliseconds"
        writer = writer.queryName(self.query_name).trigger(processingTime=interval)
        query = start_query(
            self._spark, writer, self._checkpoint, self._state_partitions
        )
        try:
            yield query
        finally:
            query.stop()
            self._settle(query.lastProgress)

    def catch_up(self, query: StreamingQuery) -> None:
        """Block until none of this consumer's subscriptions has a backlog. Call inside ``running``.

        ``processAllAvailable`` alone can return after a poll that started before the last publish.
        """
        query.processAllAvailable()
        while any(
            subscription.backlog() for subscription in self._subscriptions.values()
        ):
            if not query.isActive:
                raise RuntimeError(
                    f"{self.query_name} was stopped before it had caught up"
                )
            query.processAllAvailable()

    def drain(self, writer: DataStreamWriter, trigger_s: float = 0) -> int:
        """Run a query until it has nothing left to pull, and return the remaining backlog size.

        Remaining messages are either held by other consumers or beyond the streams' read limits.
        """
        self.run(writer, time_limit_s=None, trigger_s=trigger_s)
        n_unacked = sum(
            subscription.backlog() for subscription in self._subscriptions.values()
        )
        if n_unacked:
            log.warning(
                "%s has ended with %d messages unacknowledged",
                self.query_name,
                n_unacked,
            )
        return n_unacked

    def drain_to_parquet(self, df: DataFrame, location: str) -> DataFrame:
        """Drain a stream into Spark's exactly-once Parquet sink and return the sink's contents."""
        self.drain(df.writeStream.format("parquet").option("path", location))
        return self._spark.read.schema(df.schema).parquet(location)

    def run(
        self, writer: DataStreamWriter, time_limit_s: float | None, trigger_s: float = 0
    ) -> None:
        """Run a query for ``time_limit_s`` seconds (may be infinite), or until drained if None."""
        with self.running(writer, trigger_s) as query:
            if time_limit_s is None:
                query.processAllAvailable()
            else:
                query.awaitTermination(
                    time_limit_s if math.isfinite(time_limit_s) else None
                )

    def handle_each(
        self,
        messages: DataFrame,
        handler: Callable[[Row], None] | object,
        time_limit_s: float | None = DEFAULT_HANDLING_TIME_S,
    ) -> None:
        """Call ``handler`` on the executors for every message in a stream.

        The handler is a function that takes a row, or an object with ``process`` and optional
        ``open`` and ``close`` methods. A batch is acknowledged once the handler has returned for
        all its messages; if it raises, the query fails and the batch stays unacknowledged. To
        continue after a message fails, use ``handle_messages`` instead.
        """
        self.run(messages.writeStream.foreach(handler), time_limit_s)

    def _settle(self, progress: StreamingQueryProgress | None) -> None:
        committed_pulls = (
            dict(get_committed_pulls(progress)) if progress is not None else {}
        )
        for name, subscription in self._subscriptions.items():
            if name in committed_pulls:
                subscription.acknowledge(committed_pulls[name])
            subscription.release(self.consumer_id)
