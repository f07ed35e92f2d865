"""Subscription state: tracks which positions of a topic are pending, leased or acknowledged."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from ackline.broker.topic import Segment, Topic
from ackline.journal import Journal

log = logging.getLogger(__name__)

# Requeued messages are numbered from this offset so that they sort before all topic positions.
REQUEUE_START_OFFSET = -(2**52)


class Pull(NamedTuple):
    """The position range ``[start, end)`` delivered to one consumer.

    ``epoch`` increments on every seek, so acknowledging a pull from before a seek is a no-op.
    """

    epoch: int
    start: int
    end: int

    @property
    def positions(self) -> range:
        """The positions of the messages in the pull."""
        return range(self.start, self.end)

    @property
    def size(self) -> int:
        """The number of messages in the pull."""
        return self.end - self.start


EMPTY_PULL = Pull(epoch=0, start=0, end=0)
PULL_SCHEMA = "epoch bigint, start bigint, end bigint"


class Lease(NamedTuple):
    """A range of unacknowledged positions reserved for ``consumer`` until ``expires_at``."""

    start: int
    end: int
    consumer: str | None = None
    expires_at: float | None = None

    def is_free(self, now: float) -> bool:
        """Return whether the lease is unassigned or expired."""
        return self.consumer is None or (
            self.expires_at is not None and self.expires_at <= now
        )

    def without(self, pull: Pull) -> list[Lease]:
        """Return the parts of the lease that do not overlap ``pull``."""
        before = self._replace(end=min(self.end, pull.start))
        after = self._replace(start=max(self.start, pull.end))
        return [part for part in (before, after) if part.start < part.end]


class Subscription:
    """At-least-once delivery of one topic, tracked independently of any streaming checkpoint.

    The state holds the first undelivered position plus one lease per unacknowledged pull, so it
    grows with the number of consumers, not messages. To keep it that way, the unacknowledged
    messages of a partially acknowledged pull are *requeued*: Spark copies them to separate
    files, which the subscription delivers as additional position ranges.
    """

    def __init__(
        self, root: str, name: str, topic: Topic | None, journal: Journal
    ) -> None:
        self.root = root
        self.name = name
        self.topic = topic
        self.journal = journal
        self._requeued = Topic(name, Journal(f"{journal.location}/requeued"))

    @staticmethod
    def first_state(
        name: str, topic_name: str | None, start: int, ack_deadline_s: float | None
    ) -> dict:
        """Build the initial journal record for a new subscription."""
        return {
            "subscription_name": name,
            "topic_name": topic_name,
            "ack_deadline_s": ack_deadline_s,
            "epoch": 0,
            "next_position": start,
            "leases": [],
        }

    def head(self) -> int:
        """Return the position after the topic's latest message, or 0 if there is no topic."""
        return self.topic.head() if self.topic else 0

    def backlog(self) -> int:
        """Return the number of unacknowledged messages, including leased ones."""
        return self._backlog(self.journal.latest())

    def unacknowledged(self) -> list[range]:
        """Return the position ranges of all unacknowledged messages."""
        state = self.journal.latest()
        leases = [
            *sorted(_parse_leases(state)),
            Lease(state["next_position"], self.head()),
        ]
        return [
            range(lease.start, lease.end) for lease in leases if lease.start < lease.end
        ]

    def segments(self, positions: range) -> list[Segment]:
        """Return the segments that contain a pull's positions, in order."""
        if positions.start < 0:
            bounds = (
                position - REQUEUE_START_OFFSET
                for position in (positions.start, positions.stop)
            )
            return [
                segment.shifted(REQUEUE_START_OFFSET)
                for segment in self._requeued.segments(*bounds)
            ]
        return (
            self.topic.segments(positions.start, positions.stop) if self.topic else []
        )

    def pull(
        self,
        consumer: str,
        max_messages: int | None = None,
        end_position: int | None = None,
    ) -> Pull | None:
        """Lease up to ``max_messages`` positions before ``end_position``; None if there are none.

        A consumer holds one pull at a time, which is redelivered until acknowledged. Otherwise,
        messages from released or expired leases take priority over new messages.
        """

        def acquire_lease(state: dict) -> dict | None:
            now = time.time()
            leases = _parse_leases(state)
            next_position = state["next_position"]
            candidates = [lease for lease in leases if lease.consumer == consumer]
            candidates = candidates or [lease for lease in leases if lease.is_free(now)]
            selected = (
                min(candidates) if candidates else Lease(next_position, self.head())
            )
            end = (
                selected.end
                if max_messages is None
                else min(selected.end, selected.start + max_messages)
            )
            end = end if end_position is None else min(end, end_position)
            if selected.start >= end:
                return None
            other_leases = [lease for lease in leases if lease != selected]
            if candidates and end < selected.end:
                other_leases.append(Lease(end, selected.end))
            acquired = Lease(
                selected.start, end, consumer, _get_lease_expiry(state, now)
            )
            return _build_next_state(
                state,
                leases=[acquired, *other_leases],
                next_position=max(next_position, end),
            )

        if max_messages is not None and max_messages < 1:
            raise ValueError(f"max_messages must be at least 1, not {max_messages}")
        state = self.journal.advance(acquire_lease)
        if state is None:
            return None
        acquired = _parse_leases(state)[0]
        return Pull(state["epoch"], acquired.start, acquired.end)

    def pull_all(self, consumer: str) -> list[Pull]:
        """Lease to ``consumer`` every position range that no other consumer holds."""

        def acquire_leases(state: dict) -> dict | None:
            now, head = time.time(), self.head()
            leases = [
                (
                    Lease(
                        lease.start, lease.end, consumer, _get_lease_expiry(state, now)
                    )
                    if lease.is_free(now)
                    else lease
                )
                for lease in [
                    *_parse_leases(state),
                    Lease(state["next_position"], head),
                ]
                if lease.start < lease.end
            ]
            return (
                _build_next_state(state, leases=leases, next_position=head)
                if leases
                else None
            )

        state = self.journal.advance(acquire_leases)
        consumer_leases = (
            [lease for lease in _parse_leases(state) if lease.consumer == consumer]
            if state
            else []
        )
        return [
            Pull(state["epoch"], lease.start, lease.end) for lease in consumer_leases
        ]

    def acknowledge(
        self,
        pull: Pull,
        failed_files: Sequence[tuple[str, int]] = (),
        lease_owner: str | None = None,
        expiring: bool = True,
    ) -> int:
        """Acknowledge ``pull`` and return the number of newly acknowledged messages.

        ``failed_files`` lists ``(uri, row count)`` files with copies of the messages to retry.
        They are requeued in the same commit and leased to ``lease_owner`` to prevent immediate
        redelivery. The lease lasts until it is released or, if ``expiring``, the ack deadline.
        """
        requeued_leases = self._requeue(failed_files)

        def apply_ack(state: dict) -> dict | None:
            leases = _parse_leases(state)
            remaining = [part for lease in leases for part in lease.without(pull)]
            if (
                _count_leased_messages(remaining) == _count_leased_messages(leases)
                or pull.epoch != state["epoch"]
            ):
                return None
            expiry = _get_lease_expiry(state, time.time()) if expiring else None
            for lease in requeued_leases:
                remaining = _merge_lease(
                    remaining, Lease(lease.start, lease.end, lease_owner, expiry)
                )
            next_state = _build_next_state(state, leases=remaining)
            n_acked = max(
                _count_leased_messages(leases) - _count_leased_messages(remaining), 0
            )
            ack_summary = {
                **pull._asdict(),
                "n_acked": n_acked,
                "n_left": self._backlog(next_state),
            }
            return {**next_state, "acked": ack_summary}

        state = self.journal.advance(apply_ack)
        if state is None:
            return 0
        log.info("%s: acknowledged %d messages", self.name, state["acked"]["n_acked"])
        return state["acked"]["n_acked"]

    def release(self, consumer: str) -> None:
        """Release the leases of ``consumer`` so others can acquire them before they expire."""

        def release_leases(state: dict) -> dict | None:
            leases = _parse_leases(state)
            updated_leases = [
                Lease(lease.start, lease.end) if lease.consumer == consumer else lease
                for lease in leases
            ]
            return (
                None
                if updated_leases == leases
                else _build_next_state(state, leases=updated_leases)
            )

        self.journal.advance(release_leases)

    def seek(
        self, position: int, requeue_files: Sequence[tuple[str, int]] = ()
    ) -> None:
        """Mark all messages before ``position`` as acknowledged and the rest as pending.

        ``requeue_files`` lists ``(uri, row count)`` files of additional messages to deliver.
        """
        if not 0 <= position <= self.head():
            raise ValueError(
                f"position {position} lies outside the topic of {self.name}"
            )
        leases = self._requeue(requeue_files)
        self.journal.advance(
            lambda state: _build_next_state(
                state, epoch=state["epoch"] + 1, next_position=position, leases=leases
            )
        )

    def _backlog(self, state: dict) -> int:
        return (
            self.head()
            - state["next_position"]
            + _count_leased_messages(_parse_leases(state))
        )

    def _requeue(self, files: Sequence[tuple[str, int]]) -> list[Lease]:
        """Add files to the requeue log. They are visible only once their lease is committed."""
        if not files:
            return []
        positions = self._requeued.place(files)
        return [
            Lease(
                positions.start + REQUEUE_START_OFFSET,
                positions.stop + REQUEUE_START_OFFSET,
            )
        ]


def _merge_lease(leases: list[Lease], new_lease: Lease) -> list[Lease]:
    """Add a lease, merging it into one of the same consumer that ends where it starts, if any."""
    for index, lease in enumerate(leases):
        if (lease.end, lease.consumer) == (new_lease.start, new_lease.consumer):
            return [
                *leases[:index],
                lease._replace(end=new_lease.end),
                *leases[index + 1 :],
            ]
    return [*leases, new_lease]


def _parse_leases(state: dict) -> list[Lease]:
    return [Lease(*entry) for entry in state["leases"]]


def _get_lease_expiry(state: dict, now: float) -> float | None:
    return None if state["ack_deadline_s"] is None else now + state["ack_deadline_s"]


def _count_leased_messages(leases: list[Lease]) -> int:
    return sum(lease.end - lease.start for lease in leases)


def _build_next_state(state: dict, **changes: object) -> dict:
    """Return the updated state, clearing ``acked``, which only acknowledgement records set."""
    return {**state, "acked": None, **changes}
