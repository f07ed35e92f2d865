"""Test retries of tasks that fail partway through, simulating executor loss."""

from __future__ import annotations

from functools import partial

from pyspark import TaskContext

from ackline import Consumer, publish, read_topics
from ackline.operators.landing import LandingLog
from ackline.operators.outbox import generate_probe_messages
from ackline.sinks.lines import LineRecorder
from ackline.sources.external import HostedQueue
from tests.comparing import collect_sorted_values
from tests.queues import (
    SUBSCRIPTION,
    TOPIC,
    FolderClient,
    create_subscription_with_backlog,
)


def test_publish_stores_each_message_once_on_task_retry(spark, broker):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    probes_df = generate_probe_messages(spark, TOPIC, 200).coalesce(2)
    assert publish(
        broker, probes_df.mapInArrow(fail_first_attempt, probes_df.schema)
    ) == {TOPIC: 200}
    stored_df = read_topics(spark, broker, [TOPIC])
    assert collect_sorted_values(stored_df, "payload") == collect_sorted_values(
        probes_df, "payload"
    )
    assert len(set(collect_sorted_values(stored_df, "message_id"))) == 200


def test_handler_records_each_message_once_on_task_retry(spark, broker, tmp_path):
    class FlakyRecorder(LineRecorder):
        def process(self, message):
            super().process(message)
            if message.data == "7" and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost")

    subscription = create_subscription_with_backlog(broker, 10)
    recorder = FlakyRecorder(str(tmp_path / "lines"))
    consumer = Consumer(spark, f"file:{tmp_path}/checkpoint")
    consumer.handle_each(
        consumer.stream(subscription, 10, 2), recorder, time_limit_s=None
    )
    assert collect_sorted_values(recorder.read(spark), "line") == [
        f"Data : {number}" for number in range(10)
    ]
    assert subscription.backlog() == 0


def test_messages_pulled_by_failed_task_are_not_acknowledged(spark, tmp_path):
    class FlakyClient(FolderClient):
        def pull(self, subscription_name, max_messages):
            response = super().pull(subscription_name, max_messages)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost")
            return response

    connect = partial(FlakyClient, str(tmp_path / "service" / "key.json"))
    client = connect()
    log = LandingLog(spark, str(tmp_path / "log"))
    client.publish(TOPIC, [b"%d" % number for number in range(10)])
    subscriptions_df = spark.createDataFrame(
        [(SUBSCRIPTION,)], "subscription_name string"
    )
    queue = HostedQueue(connect, subscriptions_df, max_messages=4)
    log.land(queue.pull, queue.acknowledge)
    assert client.payloads(SUBSCRIPTION, "acknowledged") == collect_sorted_values(
        log.read(), "payload"
    )
    assert (len(client.payloads(SUBSCRIPTION, "held")), log.read().count()) == (4, 6)
