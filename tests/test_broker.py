"""Test topic offsets and at-least-once delivery for subscriptions."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ackline.broker import Broker, Pull, Segment
from tests.queues import SUBSCRIPTION, TOPIC


def subscribe(broker, n_messages, **options):
    broker.topic(TOPIC).append([("file", n_messages)])
    return broker.subscribe(SUBSCRIPTION, TOPIC, start=0, **options)


@pytest.mark.parametrize("files_per_record", [500, 1])
def test_range_lookup_returns_exactly_the_overlapping_segments(
    broker, monkeypatch, files_per_record
):
    monkeypatch.setattr("ackline.broker.topic.FILES_PER_RECORD", files_per_record)
    topic = broker.topic(TOPIC)
    for files in ([("a", 3), ("b", 1)], [], [("c", 5)], [("d", 2), ("e", 2)]):
        topic.append(files)
    all_segments = topic.segments()
    assert all_segments[2] == Segment("c", 4, 9)
    assert topic.head() == 13
    for start in range(15):
        for end in range(start, 15):
            expected = [
                segment
                for segment in all_segments
                if max(segment.start, start) < min(segment.end, end)
            ]
            assert topic.segments(start, end) == expected


def test_metadata_record_size_is_bounded_with_many_files(broker, tmp_path):
    broker.topic(TOPIC).append([(f"file-{i}", 2) for i in range(50_000)])
    assert max(file.stat().st_size for file in tmp_path.rglob("*.json")) < 20_000
    assert broker.topic(TOPIC).segments(77_777, 77_778) == [
        Segment("file-38888", 77_776, 77_778)
    ]


@pytest.mark.parametrize("root", ["s3a://bucket/queue", "gs://bucket/queue"])
def test_object_store_requires_single_writer_flag(root):
    with pytest.raises(ValueError, match="single writer"):
        Broker(root)
    assert Broker(root, single_writer=True).root == root


def test_append_is_idempotent_per_writer_and_batch(broker):
    topic = broker.topic(TOPIC)
    attempts = [
        ("one", 0),
        ("one", 0),
        ("two", 0),
        ("one", 2),
        ("one", 1),
        (None, 0),
        (None, 0),
    ]
    appended_counts = [
        topic.append([("file", 10)], writer, batch_no) for writer, batch_no in attempts
    ]
    assert appended_counts == [10, 0, 10, 10, 0, 10, 10]
    assert (topic.next_batch_no("one"), topic.next_batch_no("new")) == (3, 0)


def test_similar_topic_names_do_not_collide(broker):
    names = ["a/b", "a-b", "A/b", "a/b ", "../a/b", "", "x" * 500]
    for size, name in enumerate(names, 1):
        broker.topic(name).append([("file", size)])
    assert [broker.topic(name).head() for name in names] == list(
        range(1, len(names) + 1)
    )


def test_subscription_receives_only_messages_published_after_creation(broker):
    broker.topic(TOPIC).append([("old", 5)])
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC)
    assert subscription.pull("reader") is None
    broker.topic(TOPIC).append([("new", 2)])
    assert broker.subscribe(SUBSCRIPTION, TOPIC).pull("reader") == Pull(0, 5, 7)


def test_subscription_without_topic_receives_no_messages(broker):
    subscription = broker.subscribe(SUBSCRIPTION, None)
    assert (subscription.pull("reader"), subscription.backlog()) == (None, 0)


def test_rejects_invalid_requests(broker):
    subscription = subscribe(broker, 5)
    with pytest.raises(LookupError, match="no subscription"):
        broker.subscription("unknown")
    with pytest.raises(ValueError, match="already belongs"):
        broker.subscribe(SUBSCRIPTION, "another topic")
    with pytest.raises(ValueError, match="outside"):
        broker.subscribe("late", TOPIC, start=6)
    with pytest.raises(ValueError, match="outside"):
        subscription.seek(-1)
    with pytest.raises(ValueError, match="at least 1"):
        subscription.pull("reader", 0)


def test_pull_is_redelivered_until_acknowledged(broker, caplog):
    subscription = subscribe(broker, 10)
    pull = subscription.pull("reader", 7)
    assert subscription.pull("reader", 7) == pull == Pull(0, 0, 7)
    assert subscription.backlog() == 10
    with caplog.at_level(logging.INFO, "ackline"):
        assert [subscription.acknowledge(pull) for _ in range(2)] == [7, 0]
    assert caplog.messages == [f"{SUBSCRIPTION}: acknowledged 7 messages"]
    assert broker.subscription(SUBSCRIPTION).pull("reader", 7) == Pull(0, 7, 10)


def test_subscriptions_to_same_topic_acknowledge_independently(broker):
    first = subscribe(broker, 10)
    second = broker.subscribe("second", TOPIC, start=4)
    first.acknowledge(first.pull("reader"))
    assert (first.backlog(), second.backlog()) == (0, 6)


@pytest.mark.parametrize(("deadline_s", "start"), [(0, 0), (600, 4), (None, 4)])
def test_pull_is_reassigned_only_after_ack_deadline(broker, deadline_s, start):
    subscription = subscribe(broker, 10, ack_deadline_s=deadline_s)
    subscription.pull("slow", 4)
    assert subscription.pull("other", 4).start == start


def test_pull_all_returns_ranges_not_leased_by_other_consumers(broker):
    subscription = subscribe(broker, 10)
    for consumer in ("gave up", "busy"):
        subscription.pull(consumer, 3)
    subscription.release("gave up")
    for _ in range(2):
        assert sorted(subscription.pull_all("reader")) == [
            Pull(0, 0, 3),
            Pull(0, 6, 10),
        ]
    assert subscription.pull_all("latecomer") == []


def test_acknowledging_stale_pull_after_seek_is_noop(broker):
    subscription = subscribe(broker, 10)
    stale_pull = subscription.pull("reader", 8)
    subscription.seek(2)
    assert subscription.pull("reader", 8) == Pull(1, 2, 10)
    assert (subscription.acknowledge(stale_pull), subscription.backlog()) == (0, 8)


def test_concurrent_consumers_receive_each_message_once(broker):
    subscribe(broker, 500)

    def drain(consumer):
        subscription = broker.subscription(SUBSCRIPTION)
        received = []
        while pull := subscription.pull(consumer, 7):
            received += range(pull.start, pull.end)
            subscription.acknowledge(pull)
        return received

    with ThreadPoolExecutor(4) as pool:
        offsets_per_consumer = list(pool.map(drain, "abcd"))
    assert sorted(
        offset for offsets in offsets_per_consumer for offset in offsets
    ) == list(range(500))


STEP_STRATEGY = st.tuples(
    st.sampled_from(["pull", "acknowledge", "release"]),
    st.sampled_from("abc"),
    st.integers(1, 9),
)


@settings(deadline=None, database=None)
@given(st.lists(STEP_STRATEGY, max_size=30))
def test_no_operation_sequence_loses_or_double_leases_messages(tmp_path_factory, steps):
    subscription = subscribe(Broker(str(tmp_path_factory.mktemp("broker"))), 40)
    unacknowledged, pulls = set(range(40)), {}

    def get_offsets(pull):
        return set(range(pull.start, pull.end)) if pull else set()

    for action, consumer, max_messages in steps:
        in_flight_pull = pulls.pop(consumer, None)
        if action == "pull":
            available_offsets = unacknowledged.difference(
                *map(get_offsets, pulls.values())
            )
            pull = pulls[consumer] = subscription.pull(consumer, max_messages)
            assert get_offsets(pull) <= available_offsets
            assert 0 < pull.size <= max_messages if available_offsets else pull is None
        elif action == "release":
            subscription.release(consumer)
        elif in_flight_pull:
            assert subscription.acknowledge(in_flight_pull) == in_flight_pull.size
            unacknowledged -= get_offsets(in_flight_pull)
        assert subscription.backlog() == len(unacknowledged)
