"""Helpers for small test topics and a fake hosted queue client. All data is synthetic."""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from ackline.broker import Broker, Subscription

TOPIC = "projects/test/topics/numbers"
SUBSCRIPTION = "projects/test/subscriptions/numbers"


def add_numbers(broker: Broker, numbers: Sequence[int], topic: str = TOPIC) -> None:
    """Append one segment, using each number as message ID, payload and publish time in seconds."""
    message_ids = [str(number) for number in numbers]
    messages = pa.table(
        {
            "message_id": message_ids,
            "payload": pa.array(message_ids, pa.binary()),
            "publish_time": pa.array(numbers, pa.timestamp("s", "UTC")),
        }
    )
    segment_dir = Path(broker.new_segment_folder())
    segment_dir.mkdir(parents=True)
    pq.write_table(messages, segment_dir / "part.parquet", row_group_size=4)
    broker.topic(topic).append([(f"file:{segment_dir}/part.parquet", len(message_ids))])


def create_subscription_with_backlog(
    broker: Broker, count: int, name: str = SUBSCRIPTION
) -> Subscription:
    """Create a subscription with a backlog of messages 0 to ``count - 1``, in segments of nine."""
    subscription = broker.subscribe(name, TOPIC)
    for start in range(0, count, 9):
        add_numbers(broker, range(start, min(start + 9, count)))
    return subscription


class FolderClient:
    """Fake hosted queue client that shares state across processes via the ``key_file`` directory.

    Each message is a file that moves from ``waiting`` to ``held`` to ``acknowledged``.
    """

    def __init__(self, key_file: str) -> None:
        self._folder = Path(key_file).parent

    def publish(self, topic_name: str, payloads: Sequence[bytes]) -> list[str]:
        message_ids = [uuid.uuid4().hex for _ in payloads]
        for message_id, payload in zip(message_ids, payloads, strict=True):
            (self._tray(topic_name, "waiting") / message_id).write_bytes(payload)
        self._note("publish", len(message_ids))
        return message_ids

    def pull(self, subscription_name: str, max_messages: int) -> list[dict]:
        response = []
        for message_path in self._tray(subscription_name, "waiting").iterdir():
            ack_id = f"{message_path.name}.{uuid.uuid4().hex}"
            try:
                in_flight_path = message_path.rename(
                    self._tray(subscription_name, "held") / ack_id
                )
            except FileNotFoundError:
                continue
            content = {
                "payload": in_flight_path.read_bytes(),
                "publish_time": datetime.now(UTC),
            }
            response.append(
                {"ack_id": ack_id, "message_id": message_path.name, **content}
            )
            if len(response) == max_messages:
                break
        return response

    def acknowledge(self, subscription_name: str, ack_ids: Sequence[str]) -> None:
        for ack_id in ack_ids:
            in_flight_path = self._tray(subscription_name, "held") / ack_id
            if in_flight_path.exists():
                in_flight_path.rename(
                    self._tray(subscription_name, "acknowledged") / ack_id
                )
        self._note("acknowledge", len(ack_ids))

    def close(self) -> None:
        pass

    def payloads(self, name: str, state: str) -> list[bytes]:
        """Return the sorted payloads in the given state for a topic or subscription."""
        return sorted(path.read_bytes() for path in self._tray(name, state).iterdir())

    def request_sizes(self, operation: str) -> list[int]:
        """Return the sorted per-request message counts for the given operation."""
        return sorted(json.loads(size) for size in self.payloads("requests", operation))

    def _note(self, operation: str, size: int) -> None:
        (self._tray("requests", operation) / uuid.uuid4().hex).write_text(str(size))

    def _tray(self, name: str, state: str) -> Path:
        """Return the directory for a queue's messages in ``state``, creating it if needed.

        A topic and a subscription share a queue if their names have the same last path segment.
        """
        state_dir = self._folder / name.rpartition("/")[2] / state
        state_dir.mkdir(parents=True, exist_ok=True)
        return state_dir


cloudpickle.register_pickle_by_value(sys.modules[__name__])
