"""Workspaces that hold a job's topics, checkpoints and tables, and set up its input streams.

A job that is given a ``folder`` persists its state there. Rerunning it with the same folder resumes
from the checkpoint and processes only new input files. Without a folder, the job is a test run
(``is_rehearsal``) in a new scratch directory: even small tables are split into several batches, and
fault injection is enabled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from inspect import signature
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ackline.broker import Broker, Subscription
from ackline.session import (
    prepare_for_events,
    require_unambiguous_path,
    get_shuffle_partitions,
    workspace,
)
from ackline.sinks.publish import attach_files, import_in_order
from ackline.sinks.tables import AppendTable, MergeTable, UpsertTable
from ackline.sinks.writers import BatchWriter
from ackline.sources.options import MAX_COUNT, SUBSCRIPTION_NAME_FORMAT
from ackline.sources.tables import load_table
from ackline.streaming.consumer import Consumer
from ackline.streaming.faults import Crash
from ackline.streaming.queries import run_available_now

log = logging.getLogger(__name__)

Folder = str | None
Transform = Callable[[DataFrame], DataFrame]

PROJECT = "jobs"
DEFAULT_BATCHES = 3
# Partitions below the minimum aren't worth the task overhead; those above the maximum are split.
MIN_SLICE_MESSAGES = 4_000
MAX_SLICE_MESSAGES = 1_000_000


def topic_name(name: str) -> str:
    """Return the fully qualified name of a topic in the jobs project."""
    return f"projects/{PROJECT}/topics/{name}"


def accepts_folder(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job accepts a ``folder`` to persist its state between runs."""
    return "folder" in signature(job).parameters


@dataclass(frozen=True)
class JobWorkspace:
    """A job's working directory, holding its broker, checkpoints and tables."""

    spark: SparkSession
    folder: str
    is_rehearsal: bool

    @classmethod
    def open(cls, spark: SparkSession, folder: Folder = None) -> JobWorkspace:
        """Open the workspace in ``folder``, or a new one in the cluster's shared scratch space."""
        job_workspace = cls(
            spark, folder or workspace(spark, "job"), is_rehearsal=not folder
        )
        require_unambiguous_path(spark, job_workspace.folder)
        prepare_for_events(spark)
        log.info("working in %s", job_workspace.folder)
        return job_workspace

    @property
    def broker(self) -> Broker:
        """The broker for this workspace's topics and subscriptions."""
        return Broker(self.path("broker"))

    @property
    def min_batches(self) -> int:
        """Minimum batches per file stream; test runs use several to exercise batch boundaries."""
        return DEFAULT_BATCHES if self.is_rehearsal else 1

    @property
    def state_partitions(self) -> int:
        """State store partition count; state is small, so one wave of tasks can commit it."""
        return min(
            get_shuffle_partitions(self.spark),
            self.spark.sparkContext.defaultParallelism,
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.folder}/{name}"

    def crash(self) -> Crash:
        """Return a fault injector that is enabled only in test runs."""
        return Crash(armed=self.is_rehearsal)

    def consumer(
        self, name: str = "consumer", state_partitions: int | None = None
    ) -> Consumer:
        """Return the named consumer. Consumers with the same name share a checkpoint."""
        return Consumer(self.spark, self.path(f"checkpoints/{name}"), state_partitions)

    def subscribe(
        self, name: str, start: int | None = 0, ack_deadline_s: float | None = None
    ) -> BacklogWorkspace:
        """Subscribe to topic ``name``, by default from the earliest offset with no ack deadline."""
        subscription_name = SUBSCRIPTION_NAME_FORMAT % (PROJECT, name)
        subscription = self.broker.subscribe(
            subscription_name, topic_name(name), start, ack_deadline_s
        )
        return BacklogWorkspace(
            self.spark, self.folder, self.is_rehearsal, subscription
        )

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table version, keeping earlier versions, and read it back."""
        table = AppendTable(self.path(name))
        table.write(df, table.n_batches)
        return table.read_last_batch(self.spark)

    def consume(self, stream_df: DataFrame, write_batch: BatchWriter) -> None:
        """Call ``write_batch`` on each batch of a file stream until all files are processed."""
        run_available_now(
            self.spark,
            stream_df.writeStream.foreachBatch(write_batch),
            self.path("checkpoint"),
        )

    def aggregated(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run a streaming aggregation over all available files and return the result table."""
        table = UpsertTable(self.path("aggregate"), keys)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            table.write
        )
        run_available_now(
            self.spark, writer, self.path("checkpoint"), self.state_partitions
        )
        return table.read(self.spark)

    def merged(self, stream_df: DataFrame, combine: Transform) -> DataFrame:
        """Merge all batches of a file stream into a table and return the table."""
        table = MergeTable(self.path("merged"), combine)
        self.consume(stream_df, table.write)
        return table.read(self.spark)


@dataclass(frozen=True)
class BacklogWorkspace(JobWorkspace):
    """A workspace with one subscription, whose pulls are sized by the topic's message count."""

    subscription: Subscription

    def pull_size(
        self, batches: int, expected_messages: int = 0, exactly: bool = False
    ) -> int:
        """Return the ``maxMessages`` needed to read existing and expected messages in ``batches``.

        Unless ``exactly`` is set, a large topic takes more batches: each pull is capped at one full
        partition per core, which limits the data cached per batch and replayed after a failure.
        """
        max_messages = max(
            ceil((self.subscription.head() + expected_messages) / batches), 1
        )
        if not exactly:
            n_cores = self.spark.sparkContext.defaultParallelism
            return min(max_messages, n_cores * MAX_SLICE_MESSAGES, MAX_COUNT)
        if max_messages > MAX_COUNT:
            raise ValueError(
                f"{batches} batches need pulls of {max_messages}, but the most is {MAX_COUNT}"
            )
        return max_messages

    def stream(
        self,
        consumer: Consumer,
        batches: int = DEFAULT_BATCHES,
        expected_messages: int = 0,
        exactly: bool = False,
        **options: object,
    ) -> DataFrame:
        """Read the subscription as a stream, partitioned to use the cluster's available cores."""
        # A partial pull fills only the first partitions, so cap the pull size at the pending count.
        n_pending = max(self.subscription.backlog() + expected_messages, 1)
        max_messages = min(
            self.pull_size(batches, expected_messages, exactly), n_pending
        )
        n_cores = self.spark.sparkContext.defaultParallelism
        n_partitions = max(
            min(n_cores, max_messages // MIN_SLICE_MESSAGES),
            ceil(max_messages / MAX_SLICE_MESSAGES),
            2,
        )
        return consumer.stream(
            self.subscription, max_messages, min(n_partitions, max_messages), **options
        )

    def drain(
        self,
        write_batch: BatchWriter,
        transform: Transform | None = None,
        **options: object,
    ) -> None:
        """Drain the subscription, passing each batch through ``transform`` to ``write_batch``."""
        consumer = self.consumer()
        messages = self.stream(consumer, **options)
        output_df = transform(messages) if transform else messages
        consumer.drain(output_df.writeStream.foreachBatch(write_batch))

    def received(
        self, transform: Transform | None = None, **options: object
    ) -> DataFrame:
        """Drain the subscription into Spark's Parquet sink and return the sink's contents."""
        consumer = self.consumer()
        messages = self.stream(consumer, **options)
        output_df = transform(messages) if transform else messages
        return consumer.drain_to_parquet(output_df, self.path("received"))

    def kept_current(
        self, aggregate: Transform, keys: Sequence[str], **options: object
    ) -> DataFrame:
        """Drain the subscription through a streaming aggregation and return the upserted table."""
        table = UpsertTable(self.path("aggregate"), keys)
        consumer = self.consumer(state_partitions=self.state_partitions)
        writer = aggregate(self.stream(consumer, **options)).writeStream.outputMode(
            "update"
        )
        consumer.drain(writer.foreachBatch(table.write))
        return table.read(self.spark)


def create_inbox_backlog(
    spark: SparkSession, data_dir: str, folder: Folder = None, start: int | None = 0
) -> BacklogWorkspace:
    """Expose the ``inbox`` table as a topic with one subscription, reading its files in place."""
    job_workspace = JobWorkspace.open(spark, folder)
    attach_files(
        job_workspace.broker.topic(topic_name("inbox")),
        load_table(spark, data_dir, "inbox"),
    )
    return job_workspace.subscribe("inbox", start)


def create_ordered_backlog(
    spark: SparkSession, data_dir: str, **options: float | None
) -> BacklogWorkspace:
    """Copy the ``inbox`` to a topic in publish order and call ``subscribe`` with ``options``."""
    job_workspace = JobWorkspace.open(spark)
    import_in_order(
        job_workspace.broker, load_table(spark, data_dir, "inbox"), topic_name("inbox")
    )
    return job_workspace.subscribe("inbox", **options)
