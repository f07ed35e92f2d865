"""Catalog for looking up topics and subscriptions by name under a root directory."""

from __future__ import annotations

import hashlib
import re
import uuid

from ackline.broker.subscription import Subscription
from ackline.broker.topic import Topic
from ackline.journal import Journal, is_object_store

DEFAULT_ACK_DEADLINE_S = 600


class SubscriptionNotFoundError(LookupError):
    """Raised when the requested subscription does not exist."""


class Broker:
    """Manages the topics and subscriptions under ``root``, which all executors must be able to access.

    On an object store, concurrent writes to the same topic or subscription could both succeed,
    causing a lost update. Object store roots therefore require ``single_writer=True``.
    """

    def __init__(self, root: str, single_writer: bool = False) -> None:
        if is_object_store(root) and not single_writer:
            raise ValueError(
                f"{root} has no atomic rename, so it needs a declared single writer"
            )
        self.root = root.rstrip("/")

    def topic(self, name: str) -> Topic:
        """Return the named topic. Topics exist implicitly and are empty until published to."""
        return Topic(name, self._journal("topics", name))

    def subscription(self, name: str) -> Subscription:
        """Return the named subscription, or raise ``SubscriptionNotFoundError``."""
        journal = self._journal("subscriptions", name)
        state = journal.latest()
        if state is None:
            raise SubscriptionNotFoundError(
                f"there is no subscription {name} under {self.root}"
            )
        topic = None if state["topic_name"] is None else self.topic(state["topic_name"])
        return Subscription(self.root, name, topic, journal)

    def subscribe(
        self,
        name: str,
        topic_name: str | None,
        start: int | None = None,
        ack_deadline_s: float | None = DEFAULT_ACK_DEADLINE_S,
    ) -> Subscription:
        """Create a subscription, or return it unchanged if it exists on the same topic.

        Delivery begins at position ``start``, which defaults to the topic's head (new messages
        only). A subscription with no topic, e.g. after topic deletion, receives nothing. A pull
        left unacknowledged for ``ack_deadline_s`` may be redelivered to another consumer; None
        disables the deadline.
        """
        head = 0 if topic_name is None else self.topic(topic_name).head()
        start = head if start is None else start
        if not 0 <= start <= head:
            raise ValueError(f"position {start} lies outside {topic_name}")

        def create_if_missing(state: dict | None) -> dict | None:
            if state is None:
                return Subscription.first_state(name, topic_name, start, ack_deadline_s)
            if state["topic_name"] != topic_name:
                raise ValueError(f"{name} already belongs to {state['topic_name']}")
            return None

        self._journal("subscriptions", name).advance(create_if_missing)
        return self.subscription(name)

    def new_segment_folder(self) -> str:
        """Return a unique directory path for the files of one publish attempt."""
        return f"{self.root}/segments/{uuid.uuid4().hex}"

    def _journal(self, kind: str, name: str) -> Journal:
        """Return the journal for ``name`` at a portable path: a slug plus a hash for uniqueness."""
        slug = re.sub(r"[^A-Za-z0-9]+", "-", name)[-60:]
        digest = hashlib.sha256(name.encode()).hexdigest()[:24]
        return Journal(f"{self.root}/{kind}/{slug}-{digest}")
