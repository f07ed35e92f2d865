"""Structured Streaming sources for subscriptions, registered as ``sliced`` and ``plain``.

Each micro-batch is one bounded pull. Its offset is the pulled range of positions, so a replayed
batch contains the same messages. Planning handles only ranges and file names; executors read
the messages directly from the topic's files.
"""

from __future__ import annotations

import json
import logging
import os
import signal
from collections.abc import Callable, Iterator, Mapping
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)
from pyspark.sql.types import StructType

from ackline.broker import Broker, Pull, Subscription
from ackline.broker.subscription import EMPTY_PULL
from ackline.functions.envelope import ENVELOPE_SCHEMA
from ackline.session import require_unambiguous_path
from ackline.sources.options import PLAIN_SOURCE, SLICED, SourceOptions, parse_options
from ackline.sources.segments import read_envelopes
from ackline.sources.slices import split_evenly, get_file_ranges, split_fixed_width

FIXED_SCHEMA_ERROR = "the %s source has a fixed schema and takes no other"

# Sessions in which the sources are registered, mapped to their default broker root.
_registered_sessions: WeakKeyDictionary[SparkSession, str | None] = WeakKeyDictionary()


def offset_to_pull(offset: Mapping) -> Pull:
    """Convert a subscription source offset to a ``Pull``."""
    return Pull(offset["epoch"], offset["start"], offset["end"])


def get_committed_offsets(progress: StreamingQueryProgress) -> list[dict]:
    """Return the subscription sources' end offsets for the committed batch in ``progress``."""
    offsets = [source["endOffset"] for source in json.loads(progress.json)["sources"]]
    fields = {"subscription", *Pull._fields}
    return [
        offset
        for offset in offsets
        if isinstance(offset, dict) and fields <= offset.keys()
    ]


def _open_subscription(options: SourceOptions) -> Subscription:
    return Broker(options.root, options.single_writer).subscription(
        options.subscription_name
    )


class Acknowledger(StreamingQueryListener):
    """Acknowledges each batch as soon as it is committed.

    Spark notifies a source of a commit only on the next trigger, so it misses the final commit.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: nothing has been pulled yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        for offset in get_committed_offsets(event.progress):
            if "root" in offset:
                broker = Broker(offset["root"])
                broker.subscription(offset["subscription"]).acknowledge(
                    offset_to_pull(offset)
                )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """No-op: the reader releases any in-flight pull."""


class SubscriptionReader(DataSourceStreamReader):
    """Stream reader that pulls messages on each trigger and acknowledges them on commit."""

    def __init__(
        self, options: SourceOptions, split_fn: Callable[[range], list[range]]
    ) -> None:
        self._options = options
        self._cut = split_fn
        self._subscription = _open_subscription(options)
        self._newest = self._offset(EMPTY_PULL)
        self._in_progress: Pull | None = None
        self._pulls_made = 0

    def initialOffset(self) -> dict:
        """Return an empty offset for a new checkpoint; the subscription tracks the backlog."""
        return self._offset(EMPTY_PULL)

    def latestOffset(self) -> dict:
        """Pull the next batch. With no pending messages, the offset is unchanged and no batch runs.

        Spark calls this only after the previous batch is committed, but calls ``commit`` only when
        another batch follows. Acknowledging here covers the last batch before the stream goes idle.
        """
        # Spark terminates this process with SIGTERM, so stop() would never run without a handler.
        signal.signal(signal.SIGTERM, self._stop_and_exit)
        if self._in_progress is not None:
            self._subscription.acknowledge(self._in_progress)
            self._in_progress = None
        options = self._options
        if self._pulls_made != options.max_pulls:
            bounds = options.max_messages, options.end_position
            if (
                pull := self._subscription.pull(options.consumer_id, *bounds)
            ) is not None:
                self._newest = self._offset(pull)
                self._pulls_made += 1
        return self._newest

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan one partition of file ranges per slice. Also restores the offset after a restart."""
        if end["subscription"] != self._subscription.name:
            raise ValueError(f"this checkpoint belongs to {end['subscription']}")
        self._newest = end
        pull = self._in_progress = offset_to_pull(end)
        if pull == offset_to_pull(start):
            return []
        segments = self._subscription.segments(pull.positions)
        slices = self._cut(pull.positions)
        return [
            InputPartition(get_file_ranges(segments, positions)) for positions in slices
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read one partition, in order, on an executor."""
        for file_range in partition.value:
            yield from read_envelopes(*file_range, self._options.columns)

    def commit(self, end: dict) -> None:
        """Acknowledge a batch that the sink has committed."""
        self._subscription.acknowledge(offset_to_pull(end))

    def stop(self) -> None:
        """Release any in-flight pull back to the subscription."""
        self._subscription.release(self._options.consumer_id)

    def _stop_and_exit(self, *_: object) -> None:
        try:
            self.stop()
        finally:
            os._exit(0)

    def _offset(self, pull: Pull) -> dict:
        """Build an offset. Single-writer mode omits the root so ``Acknowledger`` does not write."""
        root_field = (
            {} if self._options.single_writer else {"root": self._subscription.root}
        )
        return {**root_field, "subscription": self._subscription.name, **pull._asdict()}


class SubscriptionSource(DataSource):
    """Base class for both sources. Options are validated on ``load()`` and the schema is fixed."""

    # Set by register_sources, because planning runs in a process without a SparkSession.
    default_parallelism = 1
    default_root: str | None = None
    log_level = logging.WARNING

    def __init__(self, options: dict[str, str]) -> None:
        super().__init__(options)
        self.settings = parse_options(self.name(), options, self.default_root)
        _open_subscription(self.settings)
        self.own_schema = StructType(
            [ENVELOPE_SCHEMA[name] for name in self.settings.columns]
        )
        self.caller_gave_schema = True

    def schema(self) -> StructType:
        """Return the source schema. Spark calls this only if there is no user-specified schema."""
        self.caller_gave_schema = False
        return self.own_schema

    def streamReader(self, schema: StructType) -> SubscriptionReader:
        """Create the stream reader, rejecting an unsupported user-specified schema."""
        if self.caller_gave_schema and not self.tolerates(schema):
            raise ValueError(FIXED_SCHEMA_ERROR % self.name())
        logging.basicConfig()
        logging.getLogger("ackline").setLevel(self.log_level)
        return SubscriptionReader(self.settings, self.cut)

    def tolerates(self, schema: StructType) -> bool:
        """Return whether the source supports the user-specified schema."""
        return False

    def cut(self, positions: range) -> list[range]:
        """Split a pull's positions into one slice per task."""
        raise NotImplementedError


class SlicedSource(SubscriptionSource):
    """Splits each pull into up to ``numPartitions`` fixed-width slices."""

    @classmethod
    def name(cls) -> str:
        return SLICED

    def tolerates(self, schema: StructType) -> bool:
        return schema == self.own_schema

    def cut(self, positions: range) -> list[range]:
        return split_fixed_width(
            positions, self.settings.max_messages, self.settings.num_partitions
        )


class PlainSource(SubscriptionSource):
    """Splits each pull evenly according to the session's default parallelism."""

    @classmethod
    def name(cls) -> str:
        return PLAIN_SOURCE

    def cut(self, positions: range) -> list[range]:
        return split_evenly(positions, self.default_parallelism)


def register_sources(spark: SparkSession, root: str | None = None) -> None:
    """Make ``readStream.format("sliced")`` and ``readStream.format("plain")`` available.

    Once a broker ``root`` is registered, the ``path`` option can be omitted.
    """
    if spark not in _registered_sessions:
        spark.streams.addListener(Acknowledger())
    elif root in (None, _registered_sessions[spark]):
        return
    session_defaults = {
        "default_parallelism": spark.sparkContext.defaultParallelism,
        "default_root": root,
        "log_level": logging.getLogger("ackline").getEffectiveLevel(),
    }
    for source in (SlicedSource, PlainSource):
        spark.dataSource.register(type(source.__name__, (source,), session_defaults))
    _registered_sessions[spark] = root


def read_stream(
    spark: SparkSession,
    source: str,
    options: Mapping[str, object],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Open a subscription as a stream of ``messageId``, ``data`` and ``publishTime``.

    Invalid options raise a ValueError here, before any query starts. The plain source rejects a
    user-specified ``schema``; the sliced source ignores it. Spark cannot prune the columns of a
    Python data source, so use the ``columns`` option to read only those the query needs.
    """
    source = source.lower()
    if source == PLAIN_SOURCE and schema is not None:
        raise ValueError(FIXED_SCHEMA_ERROR % source)
    require_unambiguous_path(
        spark, parse_options(source, options, _registered_sessions.get(spark)).root
    )
    register_sources(spark)
    reader_options = {
        key: str(value) for key, value in options.items() if value is not None
    }
    return spark.readStream.format(source).options(**reader_options).load()
