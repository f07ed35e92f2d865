"""Batch operations on subscriptions: one-off pulls, seeking by timestamp and fan-out."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ackline.broker import Broker, Pull, Subscription
from ackline.broker.catalog import SubscriptionNotFoundError
from ackline.broker.subscription import EMPTY_PULL, PULL_SCHEMA
from ackline.functions.envelope import envelope_columns
from ackline.journal import Journal
from ackline.session import materialize
from ackline.sinks.publish import write_requeue_files
from ackline.sources.stored import read_pulled_files, read_range

log = logging.getLogger(__name__)

DEFAULT_PULL_SIZE = 100
POLL_INTERVAL_S = 0.2


def pull_once(
    spark: SparkSession,
    subscription: Subscription,
    receive: Callable[[DataFrame], object],
    max_messages: int = DEFAULT_PULL_SIZE,
    wait_s: float = 0,
) -> int:
    """Pull up to ``max_messages``, pass them to ``receive``, ack them and return the count.

    ``receive`` gets the envelopes with their ``position``, or an empty DataFrame if no message
    arrives within ``wait_s``. If it raises, the messages are released for redelivery.
    """
    consumer_id = uuid.uuid4().hex
    deadline = time.monotonic() + wait_s
    while (
        not (pull := subscription.pull(consumer_id, max_messages))
        and time.monotonic() < deadline
    ):
        time.sleep(POLL_INTERVAL_S)
    pull = pull or EMPTY_PULL
    try:
        messages = read_range(spark, subscription, pull.positions)
        receive(messages.select("position", *envelope_columns()))
        subscription.acknowledge(pull)
    finally:
        subscription.release(consumer_id)
    log.info("%s: pulled %d messages", subscription.name, pull.size)
    return pull.size


class TableCursor:
    """Keyset pagination over a message table by publish time, then ID, without a full sort.

    The last acknowledged time and ID are checkpointed under ``location``. Each pull is a top-N
    scan of the rows after that offset, so messages added later must not sort before it.
    Concurrent consumers are not supported.
    """

    def __init__(self, messages: DataFrame, location: str) -> None:
        self._messages = messages
        self._journal = Journal(location)

    def backlog(self) -> int:
        """Return the number of unacknowledged messages."""
        return self._waiting().count()

    def pull_once(
        self,
        receive: Callable[[DataFrame], object],
        max_messages: int = DEFAULT_PULL_SIZE,
    ) -> int:
        """Pass the oldest pending envelopes to ``receive``, ack them and return the count."""
        oldest_first = self._waiting().orderBy("publish_time", "message_id")
        pulled = materialize(oldest_first.limit(max_messages))
        receive(pulled.select(*envelope_columns()))
        max_offset = F.max(F.struct(F.unix_micros("publish_time"), "message_id"))
        n_pulled, offset = pulled.agg(F.count("*"), max_offset).first()
        if n_pulled:
            self._journal.append(
                {"publish_time_us": offset[0], "message_id": offset[1]}
            )
        log.info("pulled %d messages", n_pulled)
        return n_pulled

    def _waiting(self) -> DataFrame:
        if (offset := self._journal.latest()) is None:
            return self._messages
        publish_time = F.col("publish_time")
        offset_time = F.timestamp_micros(F.lit(offset["publish_time_us"]))
        is_pending = (publish_time > offset_time) | (
            F.col("message_id") > offset["message_id"]
        )
        return self._messages.where((publish_time >= offset_time) & is_pending)


def rewind(spark: SparkSession, subscription: Subscription, epoch_seconds: int) -> int:
    """Reset the backlog to the messages published at or after ``epoch_seconds``; return its size.

    The subscription seeks to the position after the last older message. If the topic is not in
    time order, matching messages before that position are requeued. Both time filters are pushed
    down to the Parquet scan.
    """
    should_replay = F.col("publish_time") >= F.timestamp_seconds(F.lit(epoch_seconds))
    older = read_range(spark, subscription, range(subscription.head())).where(
        ~should_replay
    )
    (position,) = older.agg(F.coalesce(F.max("position") + 1, F.lit(0))).first()
    out_of_order = read_range(spark, subscription, range(position)).where(should_replay)
    subscription.seek(position, write_requeue_files(subscription, out_of_order))
    return subscription.backlog()


def subscribe_all(
    broker: Broker, subscriptions: DataFrame, messages: DataFrame
) -> None:
    """Create each subscription, starting at its topic's first message since ``created_at``.

    ``messages`` holds their topics, as returned by ``read_positioned``. A single scan finds all
    start positions. The subscriptions are created on the executors, which is idempotent.
    """
    is_since_creation = F.col("publish_time") >= F.col("created_at")
    starts = (
        messages.join(subscriptions, "topic_name")
        .where(is_since_creation)
        .groupBy("subscription_name")
        .agg(F.min("position").alias("start"))
    )

    def subscribe(row: Row) -> None:
        broker.subscribe(
            row.subscription_name, row.topic_name, row.start, row.ack_deadline_s
        )

    settings = subscriptions.select("subscription_name", "topic_name", "ack_deadline_s")
    _repartition_across_cores(
        settings.join(starts, "subscription_name", "left")
    ).foreach(subscribe)


def drain_all(
    broker: Broker,
    subscriptions: DataFrame,
    read_stored: Callable[[], DataFrame],
    receive: Callable[[DataFrame], object],
) -> None:
    """Pass the backlogs of all ``subscriptions`` to ``receive`` in one call, then ack each.

    ``read_stored`` reads their topics; each topic is scanned once for all its subscriptions.
    Pulls and acks run on the executors and are idempotent: a retried task gets the same pulls
    and never acks twice. If ``receive`` raises, the messages are released for redelivery.
    """
    consumer_id = uuid.uuid4().hex

    def pull_all(row: dict) -> list[dict]:
        pulls = broker.subscription(row["subscription_name"]).pull_all(consumer_id)
        return [pull._asdict() for pull in pulls]

    def acknowledge(row: Row) -> None:
        broker.subscription(row.subscription_name).acknowledge(
            Pull(row.epoch, row.start, row.end)
        )

    def release(row: Row) -> None:
        with suppress(SubscriptionNotFoundError):
            broker.subscription(row.subscription_name).release(consumer_id)

    subscription_topics = subscriptions.select("subscription_name", "topic_name")
    is_pulled = F.col("position").between(F.col("start"), F.col("end") - 1)
    try:
        pulls = _flat_map_rows(subscription_topics, pull_all, PULL_SCHEMA)
        topic_messages = read_stored().join(pulls, "topic_name")
        requeued = _read_requeued(broker, pulls).join(pulls, "subscription_name")
        pulled = topic_messages.unionByName(requeued).where(is_pulled)
        receive(pulled.select("subscription_name", *envelope_columns()))
    except Exception:
        _repartition_across_cores(subscription_topics).foreach(release)
        raise
    pulls.foreach(acknowledge)


def with_backlogs(broker: Broker, subscriptions: DataFrame) -> DataFrame:
    """Add an ``n_left`` column with each subscription's current backlog size."""

    def get_backlog(row: dict) -> list[dict]:
        return [{"n_left": broker.subscription(row["subscription_name"]).backlog()}]

    return _flat_map_rows(subscriptions, get_backlog, "n_left bigint")


def _read_requeued(broker: Broker, pulls: DataFrame) -> DataFrame:
    """Read the files for pulls of requeued messages. Such pulls are few enough to collect."""
    requeued = (
        pulls.where(F.col("start") < 0)
        .select("subscription_name", "start", "end")
        .collect()
    )
    ranges = [
        (broker.subscription(name), range(start, end)) for name, start, end in requeued
    ]
    return read_pulled_files(pulls.sparkSession, ranges)


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition even a small table across all cores, as each row needs several storage calls."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map ``func`` on the executors, merge each result with its input row and materialize."""
    schema = StructType([*df.schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                row | result for row in batch.to_pylist() for result in func(row)
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return materialize(_repartition_across_cores(df).mapInArrow(map_partition, schema))
