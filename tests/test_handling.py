"""Test per-message acknowledgement: only failed messages are requeued and redelivered."""

from __future__ import annotations

from pyspark import TaskContext

from ackline import Consumer, handle_messages, read_backlog
from ackline.sinks.lines import LineRecorder
from ackline.sinks.publish import attach_files
from ackline.sources.tables import load_table
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.queues import (
    SUBSCRIPTION,
    TOPIC,
    add_numbers,
    create_subscription_with_backlog,
)


def fail_on_multiples_of(divisor):
    return lambda message: str(1 // (int(message.data) % divisor))


def test_failures_do_not_block_or_redeliver_other_messages(spark, broker, tmp_path):
    subscription = create_subscription_with_backlog(broker, 20)
    first_recorder, second_recorder = (
        LineRecorder(f"{tmp_path}/{n}", fail_on_multiples_of(n)) for n in (4, 8)
    )
    assert handle_messages(spark, subscription, first_recorder, max_messages=7) == (
        15,
        5,
    )
    assert len(subscription.unacknowledged()) == 1
    assert handle_messages(
        spark, broker.subscription(SUBSCRIPTION), second_recorder
    ) == (2, 3)
    assert sorted(
        map(int, collect_sorted_values(first_recorder.read(spark), "messageId"))
    ) == list(range(20))
    assert sorted(
        map(int, collect_sorted_values(second_recorder.read(spark), "messageId"))
    ) == [0, 4, 8, 12, 16]

    consumer = Consumer(spark, f"file:{tmp_path}/checkpoint")
    received_df = consumer.drain_to_parquet(
        consumer.stream(subscription, 2), f"{tmp_path}/rest"
    )
    assert (
        collect_sorted_values(received_df, "publishTime"),
        subscription.backlog(),
    ) == ([0, 8, 16], 0)


def test_requeued_messages_preserve_payload_and_attributes(spark, broker, odd_dir):
    inbox_df = load_table(spark, odd_dir, "inbox")
    attach_files(broker.topic(TOPIC), inbox_df)
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC, start=0, ack_deadline_s=0)
    assert handle_messages(spark, subscription, lambda _: 1 / 0) == (
        0,
        inbox_df.count(),
    )
    assert collect_sorted_rows(
        read_backlog(spark, subscription), *inbox_df.columns
    ) == collect_sorted_rows(inbox_df)


def test_failed_message_is_redelivered_after_ack_deadline_within_time_limit(
    spark, broker, tmp_path
):
    subscription = broker.subscribe(SUBSCRIPTION, TOPIC, ack_deadline_s=0.1)
    add_numbers(broker, [1])

    def fail_once(_):
        if not (tmp_path / "failed").exists():
            (tmp_path / "failed").touch()
            raise RuntimeError("not yet")

    assert handle_messages(spark, subscription, fail_once, time_limit_s=6) == (1, 1)


def test_retried_task_requeues_failed_messages_once(spark, broker):
    class FlakyHandler:
        def process(self, message):
            return 1 // int(message.data)

        def close(self, error):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost")

    subscription = create_subscription_with_backlog(broker, 5)
    assert handle_messages(spark, subscription, FlakyHandler()) == (4, 1)
    assert collect_sorted_values(read_backlog(spark, subscription), "message_id") == [
        "0"
    ]
