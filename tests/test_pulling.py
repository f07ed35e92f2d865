"""Tests for one-off pulls, subscription rewinds and fan-out."""

from __future__ import annotations

from functools import partial
from threading import Timer

import pytest
from pyspark.sql import functions as F

from ackline import pull_once, read_backlog, read_topics, rewind
from ackline.operators.pulling import TableCursor, drain_all
from ackline.sinks.publish import import_messages
from ackline.sources.stored import read_positioned, read_range
from ackline.sources.tables import load_table
from ackline.streaming.faults import Crash, PlannedFailure
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.queues import (
    SUBSCRIPTION,
    TOPIC,
    add_numbers,
    create_subscription_with_backlog,
)


def test_pull_is_acked_after_handler_returns(spark, broker):
    subscription = create_subscription_with_backlog(broker, 12)
    handler_calls = []

    def record_call(messages):
        handler_calls.append(
            (collect_sorted_values(messages, "publishTime"), subscription.backlog())
        )

    assert [pull_once(spark, subscription, record_call, 10) for _ in range(3)] == [
        10,
        2,
        0,
    ]
    assert handler_calls == [(list(range(10)), 12), ([10, 11], 2), ([], 0)]


def test_pull_waits_for_messages_until_timeout(spark, broker):
    subscription = create_subscription_with_backlog(broker, 0)
    assert pull_once(spark, subscription, lambda _: None, wait_s=0.3) == 0
    Timer(0.5, add_numbers, (broker, [1, 2])).start()
    assert pull_once(spark, subscription, lambda _: None, wait_s=60) == 2


def test_messages_are_redelivered_after_handler_failure(spark, broker):
    subscription = create_subscription_with_backlog(broker, 5)
    with pytest.raises(PlannedFailure):
        pull_once(spark, subscription, lambda _: Crash().strike())
    assert pull_once(spark, subscription, lambda _: None) == 5


def test_read_range_skips_files_outside_range(spark, broker):
    messages = read_range(
        spark, create_subscription_with_backlog(broker, 45), range(17, 19)
    )
    assert len(messages.inputFiles()) == 2
    assert collect_sorted_rows(messages, "position", "payload") == [
        (17, b"17"),
        (18, b"18"),
    ]


@pytest.mark.parametrize(("epoch_seconds", "n_waiting"), [(-5, 20), (12, 8), (20, 0)])
def test_rewind_is_idempotent(spark, broker, epoch_seconds, n_waiting):
    subscription = create_subscription_with_backlog(broker, 20)
    subscription.acknowledge(subscription.pull("reader"))
    for _ in range(2):
        rewind(spark, subscription, epoch_seconds)
        assert broker.subscription(SUBSCRIPTION).backlog() == n_waiting


def test_rewind_on_unsorted_topic_replays_only_messages_since_cutoff(spark, broker):
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC)
    received = []
    for numbers in ([50, 1, 60], [2, 70, 3, 80], [90]):
        add_numbers(broker, numbers)
    assert [rewind(spark, subscription, 60) for _ in range(2)] == [4, 4]
    add_numbers(broker, [4])
    while pull_once(
        spark,
        subscription,
        lambda df: received.extend(collect_sorted_values(df, "publishTime")),
    ):
        pass
    assert (sorted(received), subscription.head()) == ([4, 60, 70, 80, 90], 9)


def test_rewind_on_imported_topic_replays_messages_since_cutoff(spark, broker, odd_dir):
    inbox = load_table(spark, odd_dir, "inbox")
    import_messages(broker, inbox.withColumn("topic_name", F.lit(TOPIC)))
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC)
    publish_time_s = F.unix_seconds("publish_time")
    (cutoff_s,) = inbox.agg(F.median(publish_time_s).cast("long")).first()
    rewind(spark, subscription, cutoff_s)
    expected_df = inbox.filter(publish_time_s >= cutoff_s)
    assert collect_sorted_rows(
        read_backlog(spark, subscription), *inbox.columns
    ) == collect_sorted_rows(expected_df)


def test_table_cursor_persists_and_advances_only_after_handler_succeeds(
    spark, broker, tmp_path
):
    add_numbers(broker, [3, 1, 2])
    open_cursor = partial(
        TableCursor, read_topics(spark, broker, [TOPIC]), f"{tmp_path}/at"
    )
    received = []
    with pytest.raises(PlannedFailure):
        open_cursor().pull_once(lambda _: Crash().strike())
    for _ in range(3):
        open_cursor().pull_once(
            lambda df: received.append(collect_sorted_values(df, "data")),
            max_messages=2,
        )
    assert (received, open_cursor().backlog()) == ([["1", "2"], ["3"], []], 0)


def test_failed_fan_out_acks_nothing_and_can_be_retried(spark, broker):
    subscriptions = [
        create_subscription_with_backlog(broker, 4),
        broker.subscribe("late", TOPIC, start=3),
    ]
    rows = [(subscription.name, TOPIC) for subscription in subscriptions]
    subscriptions_df = spark.createDataFrame(
        rows, "subscription_name string, topic_name string"
    )
    drain = partial(
        drain_all,
        broker,
        subscriptions_df,
        partial(read_positioned, spark, broker, [TOPIC]),
    )
    with pytest.raises(PlannedFailure):
        drain(lambda _: Crash().strike())
    assert [subscription.backlog() for subscription in subscriptions] == [4, 1]
    received = []
    drain(
        lambda messages: received.extend(
            collect_sorted_rows(messages, "subscription_name", "data")
        )
    )
    assert received == [("late", "3"), *((SUBSCRIPTION, text) for text in "0123")]
    assert [subscription.backlog() for subscription in subscriptions] == [0, 0]


def test_fan_out_delivers_requeued_messages(spark, broker):
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC)
    received = []
    add_numbers(broker, [50, 1, 60])
    rewind(spark, subscription, 50)
    subscriptions_df = spark.createDataFrame(
        [(SUBSCRIPTION, TOPIC)], ["subscription_name", "topic_name"]
    )
    read_messages = partial(read_positioned, spark, broker, [TOPIC])
    drain_all(
        broker,
        subscriptions_df,
        read_messages,
        lambda messages: received.extend(collect_sorted_values(messages, "data")),
    )
    assert (received, subscription.backlog()) == (["50", "60"], 0)
