"""External queue adapters that provide ``pull`` and ``acknowledge`` operations for ingestion."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ackline.plans.joins import join_aggregate
from ackline.sinks.tables import AppendTable
from ackline.sources.options import DEFAULT_MAX_MESSAGES

DELIVERY_SCHEMA = pa.schema(
    {
        "ack_id": pa.string(),
        "subscription_name": pa.string(),
        "message_id": pa.string(),
        "payload": pa.binary(),
        "publish_time": pa.timestamp("us", "UTC"),
    }
)


class QueueClient(Protocol):
    """A connection to a hosted queue, usually a thin wrapper around its client library."""

    def pull(self, subscription_name: str, max_messages: int) -> Sequence[Mapping]:
        """Return deliveries with ``ack_id``, ``message_id``, ``payload`` and ``publish_time``."""

    def acknowledge(self, subscription_name: str, ack_ids: Sequence[str]) -> None:
        """Acknowledge deliveries, ignoring expired ids; raise if the request itself failed."""

    def publish(self, topic_name: str, payloads: Sequence[bytes]) -> Sequence[str]:
        """Publish payloads synchronously and return their assigned message ids."""

    def close(self) -> None:
        """Close the connection."""


class ExternalQueue(Protocol):
    """A queue whose deliveries and acknowledgements are DataFrames."""

    def pull(self) -> DataFrame:
        """Return some or all pending deliveries, with at least the ``DELIVERY_SCHEMA`` columns."""

    def acknowledge(self, deliveries: DataFrame) -> None:
        """Acknowledge the deliveries identified by ``subscription_name`` and ``ack_id``."""


class HostedQueue:
    """Pulls and acknowledges messages from a hosted queue on the executors.

    ``connect`` is called inside the tasks and handles authentication. Each of the
    ``subscriptions`` is pulled by ``pullers`` concurrent tasks. If a task fails, its messages
    remain unacknowledged, so the service redelivers them.
    """

    def __init__(
        self,
        connect: Callable[[], QueueClient],
        subscriptions: DataFrame,
        max_messages: int = DEFAULT_MAX_MESSAGES,
        pullers: int = 1,
        max_pulls: int = 100,
    ) -> None:
        self._connect = connect
        self._subscriptions = subscriptions
        self._max_messages = max_messages
        self._pullers = pullers
        self._max_pulls = max_pulls

    def pull(self) -> DataFrame:
        """Pull deliveries until each puller receives an empty response.

        A puller also stops after ``max_pulls`` responses so that the run finishes within the ack
        deadline. Remaining messages stay in the queue for the next run.
        """
        connect = self._connect
        max_messages = self._max_messages
        max_pulls = self._max_pulls

        def pull_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name in (name for batch in batches for name in batch[0].to_pylist()):
                with closing(connect()) as client:
                    for _ in range(max_pulls):
                        response = client.pull(name, max_messages)
                        if not response:
                            break
                        rows = [
                            {**delivery, "subscription_name": name}
                            for delivery in response
                        ]
                        yield pa.RecordBatch.from_pylist(rows, DELIVERY_SCHEMA)

        num_partitions = (
            self._subscriptions.sparkSession.sparkContext.defaultParallelism
        )
        repeated_names = F.explode(F.array_repeat("subscription_name", self._pullers))
        pullers_df = self._subscriptions.select(repeated_names).repartition(
            num_partitions
        )
        return pullers_df.mapInArrow(pull_partition, from_arrow_schema(DELIVERY_SCHEMA))

    def acknowledge(self, deliveries: DataFrame) -> None:
        """Acknowledge deliveries in non-empty requests of at most ``max_messages`` ids."""
        connect = self._connect
        request_size = self._max_messages

        def acknowledge_partition(rows: Iterator[tuple[str, str]]) -> None:
            pending_acks: dict[str, list[str]] = defaultdict(list)
            with closing(connect()) as client:
                for name, ack_id in rows:
                    pending_acks[name].append(ack_id)
                    if len(pending_acks[name]) == request_size:
                        client.acknowledge(name, pending_acks.pop(name))
                for name, ack_ids in pending_acks.items():
                    client.acknowledge(name, ack_ids)

        deliveries.select("subscription_name", "ack_id").foreachPartition(
            acknowledge_partition
        )


class RecordedQueue:
    """Replays a table of logged deliveries until they are acknowledged, e.g. for a backfill.

    Each acknowledgement materializes the remaining unacknowledged ids. This gives Spark size
    statistics, so while that set is small, a pull can join on it without shuffling payloads.
    """

    def __init__(self, deliveries: DataFrame, location: str) -> None:
        self._deliveries = deliveries
        self._open_ids = AppendTable(location)

    def pull(self) -> DataFrame:
        """Return all logged deliveries that are still unacknowledged."""
        if not self._open_ids.n_batches:
            return self._deliveries
        return join_aggregate(
            self._deliveries, self.unacknowledged(), ["ack_id"], "left_semi"
        )

    def acknowledge(self, deliveries: DataFrame) -> None:
        """Acknowledge deliveries, excluding them from future pulls."""
        unacked_df = self.unacknowledged().join(deliveries, "ack_id", "left_anti")
        self._open_ids.write(unacked_df, self._open_ids.n_batches)

    def unacknowledged(self) -> DataFrame:
        """Return each ``ack_id`` that has not been acknowledged."""
        if not self._open_ids.n_batches:
            return self._deliveries.select("ack_id").distinct()
        return self._open_ids.read_last_batch(self._deliveries.sparkSession)
