"""Run a handler on each message, with per-message acknowledgement."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ackline.broker import Subscription
from ackline.broker.topic import MESSAGE_SCHEMA
from ackline.functions.envelope import ENVELOPE_SCHEMA
from ackline.operators.pulling import POLL_INTERVAL_S
from ackline.sinks.publish import write_requeue_files
from ackline.sources.options import DEFAULT_MAX_MESSAGES
from ackline.sources.segments import read_rows, to_envelopes
from ackline.sources.slices import split_evenly, get_file_ranges

log = logging.getLogger(__name__)

# A callable that takes a message, or an object with ``process`` and optional ``open``/``close``.
Handler = Callable[[Row], object] | object


class HandlingReport(NamedTuple):
    """Counts of successful and failed handler calls."""

    n_handled: int
    n_failed: int


def handle_messages(
    spark: SparkSession,
    subscription: Subscription,
    handler: Handler,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_s: float | None = None,
    num_partitions: int | None = None,
) -> HandlingReport:
    """Run ``handler`` on the executors and acknowledge each message it processes successfully.

    If the handler raises, the message is requeued unchanged and does not block other messages. It
    is redelivered after the ack deadline, or to the next consumer once this one exits. Without a
    time limit, the run processes only the backlog present at its start; no checkpoint is needed.
    Each pull is split across ``num_partitions`` tasks, by default one per core.
    """
    consumer_id = uuid.uuid4().hex
    requeue_holder = f"{consumer_id}-failed"
    has_time_limit = time_limit_s is not None
    end_at = time.monotonic() + (time_limit_s or 0)
    end_position = subscription.head()
    n_tasks = num_partitions or spark.sparkContext.defaultParallelism
    n_attempted = n_failed = pull_no = 0
    try:
        while not has_time_limit or time.monotonic() < end_at:
            pull = subscription.pull(
                consumer_id, max_messages, None if has_time_limit else end_position
            )
            if pull is None:
                if not has_time_limit:
                    break
                time.sleep(POLL_INTERVAL_S)
                continue
            segments = subscription.segments(pull.positions)
            slices = [
                get_file_ranges(segments, part)
                for part in split_evenly(pull.positions, n_tasks)
            ]
            requeue_files = write_requeue_files(
                subscription, _run_handler_on_slices(spark, slices, handler, pull_no)
            )
            subscription.acknowledge(
                pull, requeue_files, requeue_holder, expiring=has_time_limit
            )
            n_attempted, pull_no = n_attempted + pull.size, pull_no + 1
            n_failed += sum(n_rows for _, n_rows in requeue_files)
    finally:
        subscription.release(consumer_id)
        subscription.release(requeue_holder)
    log.info(
        "%s: offered %d messages, of which %d failed",
        subscription.name,
        n_attempted,
        n_failed,
    )
    return HandlingReport(n_attempted - n_failed, n_failed)


def _run_handler_on_slices(
    spark: SparkSession,
    slices: list[list[tuple[str, int, int]]],
    handler: Handler,
    pull_no: int,
) -> DataFrame:
    """Run the handler in one task per slice of file ranges; return the stored messages that fail."""
    schema = to_arrow_schema(StructType.fromDDL(MESSAGE_SCHEMA))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_no in (
            slice_no for batch in batches for slice_no in batch["id"].to_pylist()
        ):
            with _open_handler(handler, slice_no, pull_no) as process:
                for messages in (
                    rows
                    for file_range in slices[slice_no]
                    for rows in read_rows(*file_range)
                ):
                    if failed_indices := _process_messages(messages, process):
                        yield pa.RecordBatch.from_pylist(
                            messages.take(failed_indices).to_pylist(), schema
                        )

    return spark.range(0, len(slices), 1, len(slices)).mapInArrow(
        process_partition, MESSAGE_SCHEMA
    )


def _process_messages(
    messages: pa.RecordBatch, process: Callable[[Row], object]
) -> list[int]:
    """Call ``process`` on each row and return the failed indices. Log only the first error."""
    make_row = Row(*ENVELOPE_SCHEMA.names)
    failed_indices = []
    columns = [column.to_pylist() for column in to_envelopes(messages).columns]
    for index, values in enumerate(zip(*columns)):
        try:
            process(make_row(*values))
        except Exception:
            if not failed_indices:
                log.exception("the handler failed for message %s", values[0])
            failed_indices.append(index)
    return failed_indices


@contextmanager
def _open_handler(
    handler: Handler, slice_no: int, pull_no: int
) -> Iterator[Callable[[Row], object]]:
    """Open and close a handler around a task, as Spark does for a streaming ``foreach``."""
    if hasattr(handler, "open"):
        handler.open(slice_no, pull_no)
    close = getattr(handler, "close", lambda error: None)
    try:
        yield getattr(handler, "process", handler)
    except BaseException as error:
        close(error)
        raise
    close(None)
