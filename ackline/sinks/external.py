"""Publish messages to a hosted queue from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.sources.external import QueueClient

DEFAULT_REQUEST_MESSAGES = 1000
DEFAULT_REQUEST_BYTES = 4 * 2**20


def publish_hosted(
    client_factory: Callable[[], QueueClient],
    messages: DataFrame,
    request_messages: int = DEFAULT_REQUEST_MESSAGES,
    request_bytes: int = DEFAULT_REQUEST_BYTES,
) -> int:
    """Publish each ``payload`` to its ``topic_name`` and return the count once all have an ID.

    Each task connects through ``client_factory`` and sends its own partition, so there is no
    shuffle. Delivery is at-least-once: a retried task republishes its rows.
    """

    def publish_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        n_published = 0
        with closing(client_factory()) as client:
            for topic, payloads in _requests(rows, request_messages, request_bytes):
                n_ids = len(client.publish(topic, payloads))
                if n_ids != len(payloads):
                    raise RuntimeError(
                        f"{topic} gave {n_ids} ids for {len(payloads)} messages"
                    )
                n_published += n_ids
        yield pa.record_batch({"n_published": [n_published]})

    sorted_messages = messages.select("topic_name", "payload").sortWithinPartitions(
        "topic_name"
    )
    counts = sorted_messages.mapInArrow(publish_partition, "n_published bigint")
    return counts.agg(F.sum("n_published")).first()[0] or 0


def _requests(
    rows: Iterable[tuple[str, bytes]], max_messages: int, max_bytes: int
) -> Iterator[tuple[str, list[bytes]]]:
    """Batch consecutive rows by topic. A payload over ``max_bytes`` gets its own request."""
    current_topic, payloads, n_bytes = "", [], 0
    for topic, payload in rows:
        is_full = len(payloads) == max_messages or n_bytes + len(payload) > max_bytes
        if payloads and (topic != current_topic or is_full):
            yield current_topic, payloads
            payloads, n_bytes = [], 0
        current_topic = topic
        n_bytes = n_bytes + len(payload)
        payloads.append(payload)
    if payloads:
        yield current_topic, payloads
