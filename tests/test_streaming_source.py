"""Tests for micro-batch contents and ack timing in the sliced and plain streaming sources."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from ackline import Consumer, read_stream, register_sources
from ackline.functions.envelope import ENVELOPE_SCHEMA
from ackline.session import using_settings
from ackline.sources.options import PLAIN_SOURCE, SLICED, get_subscription_options
from ackline.streaming.faults import Crash, with_restart
from tests.queues import (
    SUBSCRIPTION,
    TOPIC,
    add_numbers,
    create_subscription_with_backlog,
)


class RecordingSink:
    """A sink that records each batch's values by partition and the backlog at write time."""

    def __init__(self, subscription):
        self.subscription = subscription
        self.batches = []
        self.backlogs = []

    def write(self, batch_df, _):
        partitions = {}
        for partition_id, text in batch_df.select(
            F.spark_partition_id(), "data"
        ).collect():
            partitions.setdefault(partition_id, []).append(int(text))
        self.batches.append(list(partitions.values()))
        self.backlogs.append(self.subscription.backlog())

    @property
    def numbers(self):
        return [
            number
            for batch in self.batches
            for partition in batch
            for number in partition
        ]


@pytest.fixture
def options(broker):
    # The key path is a placeholder; the file does not exist.
    return {
        **get_subscription_options(SUBSCRIPTION),
        "jsonKey": "key.json",
        "path": broker.root,
    }


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(spark, f"file:{tmp_path}/checkpoint")


def test_standard_query_partitions_pulls_and_acks_after_each_commit(
    spark, broker, options, tmp_path
):
    sink = RecordingSink(create_subscription_with_backlog(broker, 16))
    register_sources(spark)
    reader = spark.readStream.format("sliced").options(
        **options, maxMessages=7, numPartitions=2
    )
    writer = reader.load().writeStream.foreachBatch(sink.write)
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sink.batches == [
        [[0, 1, 2], [3, 4, 5, 6]],
        [[7, 8, 9], [10, 11, 12, 13]],
        [[14, 15]],
    ]
    assert sink.backlogs == [16, 9, 2]
    assert sink.subscription.backlog() == 0


def wait_until(condition, limit_s=60):
    deadline = time.monotonic() + limit_s
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def get_lease_holders(subscription):
    return {
        consumer for _, _, consumer, _ in subscription.journal.latest()["leases"]
    } - {None}


@pytest.mark.parametrize("source", [SLICED, PLAIN_SOURCE])
def test_query_with_minimal_options_leaves_no_backlog_or_leases_when_stopped_between_triggers(
    spark, broker, options, tmp_path, source
):
    subscription = create_subscription_with_backlog(broker, 7)
    register_sources(spark, root=options.pop("path"))
    writer = (
        spark.readStream.format(source)
        .options(**options)
        .load()
        .writeStream.format("noop")
    )
    query = writer.trigger(processingTime="1 day").start(
        checkpointLocation=f"{tmp_path}/offsets"
    )
    try:
        wait_until(lambda: query.lastProgress)
    finally:
        query.stop()
    wait_until(lambda: subscription.backlog() == 0, limit_s=5)
    assert not get_lease_holders(subscription)


@pytest.mark.parametrize("source", [SLICED, PLAIN_SOURCE])
def test_standard_query_releases_lease_on_failure(
    spark, broker, options, consumer, source
):
    sink = RecordingSink(create_subscription_with_backlog(broker, 20))
    messages = read_stream(spark, source, {**options, "maxMessages": 7})
    with pytest.raises(StreamingQueryException, match="PlannedFailure"):
        messages.writeStream.foreachBatch(
            lambda *_: Crash().strike()
        ).start().awaitTermination()
    wait_until(lambda: not get_lease_holders(sink.subscription), limit_s=5)
    writer = consumer.stream(sink.subscription).writeStream.foreachBatch(sink.write)
    assert (consumer.drain(writer), sink.numbers) == (0, list(range(20)))


def test_drain_reports_messages_leased_by_others_or_published_after_start(
    broker, consumer
):
    sink = RecordingSink(create_subscription_with_backlog(broker, 10))
    sink.subscription.pull("another consumer", 3)
    messages = consumer.stream(sink.subscription, 4, only_waiting=True)
    add_numbers(broker, [10, 11])
    assert consumer.drain(messages.writeStream.foreachBatch(sink.write)) == 5
    assert sink.batches == [[[3, 4, 5, 6]], [[7, 8, 9]]]


def test_named_query_recovers_from_session_checkpoint_location(
    spark, broker, options, tmp_path
):
    sink = RecordingSink(create_subscription_with_backlog(broker, 5))
    write_batch = Crash().in_batch(1, after=sink.write)

    def run_query():
        messages = read_stream(spark, SLICED, {**options, "maxMessages": 2})
        query = (
            messages.writeStream.foreachBatch(write_batch).queryName("numbers").start()
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    with using_settings(
        spark, {"spark.sql.streaming.checkpointLocation": str(tmp_path)}
    ):
        with_restart(run_query)
    assert sink.numbers == [0, 1, 2, 3, 2, 3, 4]
    assert sink.subscription.backlog() == 0


def test_plain_source_partitions_pull_using_default_parallelism(
    spark, broker, consumer
):
    parallelism = spark.sparkContext.defaultParallelism
    sink = RecordingSink(create_subscription_with_backlog(broker, 2 * parallelism + 1))
    messages = consumer.stream(
        sink.subscription, 2 * parallelism, num_partitions=999, source=PLAIN_SOURCE
    )
    consumer.drain(messages.writeStream.foreachBatch(sink.write))
    assert [[len(partition) for partition in batch] for batch in sink.batches] == [
        [2] * parallelism,
        [1],
    ]
    assert sink.subscription.backlog() == 0


@pytest.mark.parametrize("source", [SLICED, PLAIN_SOURCE])
def test_invalid_options_are_rejected_on_load(spark, broker, options, source):
    register_sources(spark)
    with pytest.raises(AnalysisException, match="there is no subscription"):
        spark.readStream.format(source).options(**options).load()
    del options["jsonKey"]
    with pytest.raises(AnalysisException, match="jsonKey is required"):
        spark.readStream.format(source).options(**options).load()


def test_user_schema_is_ignored_by_sliced_source_and_rejected_by_plain_source(
    spark, broker, options
):
    create_subscription_with_backlog(broker, 1)
    assert read_stream(spark, SLICED, options, schema="x int").schema == ENVELOPE_SCHEMA
    with pytest.raises(ValueError, match="fixed schema"):
        read_stream(spark, PLAIN_SOURCE, options, schema=ENVELOPE_SCHEMA)


@pytest.mark.parametrize(
    ("source", "schema"), [(PLAIN_SOURCE, ENVELOPE_SCHEMA), (SLICED, "x int")]
)
def test_schema_set_on_stream_reader_is_rejected(
    spark, broker, options, consumer, source, schema
):
    create_subscription_with_backlog(broker, 1)
    register_sources(spark)
    messages = spark.readStream.format(source).schema(schema).options(**options).load()
    with pytest.raises(StreamingQueryException, match="fixed schema"):
        consumer.drain(messages.writeStream.format("noop"))


def test_failed_batch_stays_unacked_and_is_replayed_unchanged(broker, consumer):
    sink = RecordingSink(create_subscription_with_backlog(broker, 7))
    write_batch = Crash().in_batch(1, after=sink.write)
    with pytest.raises(StreamingQueryException, match="PlannedFailure"):
        consumer.drain(
            consumer.stream(sink.subscription, 5).writeStream.foreachBatch(write_batch)
        )
    assert sink.subscription.backlog() == 2
    add_numbers(broker, [7, 8])
    consumer.drain(
        consumer.stream(sink.subscription, 100).writeStream.foreachBatch(write_batch)
    )
    assert sink.batches == [[[0, 1, 2, 3, 4]], [[5, 6]], [[5, 6]], [[7, 8]]]
    assert sink.subscription.backlog() == 0


def test_committed_batch_is_not_replayed_after_lost_ack(broker, consumer):
    sink = RecordingSink(create_subscription_with_backlog(broker, 5))
    messages = consumer.stream(sink.subscription, 3, max_pulls=1)
    consumer.drain(messages.writeStream.foreachBatch(sink.write))
    journal = sink.subscription.journal
    journal.append(next(state for state in journal if state["leases"]))
    assert sink.subscription.backlog() == 5
    consumer.drain(
        consumer.stream(sink.subscription, 3).writeStream.foreachBatch(sink.write)
    )
    assert sink.numbers == [0, 1, 2, 3, 4]
    assert sink.subscription.backlog() == 0


def test_handler_failure_releases_messages_to_other_consumers(broker, consumer):
    subscription = create_subscription_with_backlog(broker, 6)

    def fail_on_four(message):
        if message.data == "4":
            raise RuntimeError("cannot handle four")

    with pytest.raises(StreamingQueryException, match="cannot handle four"):
        consumer.handle_each(
            consumer.stream(subscription, 3), fail_on_four, time_limit_s=None
        )
    pull = subscription.pull("another consumer")
    assert (pull.start, pull.end) == (3, 6)


def test_self_union_pulls_stream_once(broker, consumer):
    sink = RecordingSink(create_subscription_with_backlog(broker, 5))
    messages = consumer.stream(sink.subscription, 3, columns=["data"])
    assert messages.columns == ["data"]
    consumer.drain(messages.union(messages).writeStream.foreachBatch(sink.write))
    assert sink.batches == [[[0, 1, 2]] * 2, [[3, 4]] * 2]


def test_running_query_emits_no_batches_when_idle_and_resumes_after_seek(
    broker, consumer
):
    sink = RecordingSink(create_subscription_with_backlog(broker, 4))
    writer = consumer.stream(sink.subscription).writeStream.foreachBatch(sink.write)
    with consumer.running(writer, trigger_s=0.05) as query:
        assert SUBSCRIPTION in query.name
        consumer.catch_up(query)
        time.sleep(0.3)
        sink.subscription.seek(2)
        consumer.catch_up(query)
    assert sink.batches == [[[0, 1, 2, 3]], [[2, 3]]]
    assert not query.isActive


def test_union_of_subscriptions_continues_after_one_is_drained(broker, consumer):
    sink = RecordingSink(create_subscription_with_backlog(broker, 6))
    short_subscription = broker.subscribe(
        "projects/test/subscriptions/short", TOPIC, start=5
    )
    union_df = consumer.stream(sink.subscription, 2).union(
        consumer.stream(short_subscription, 2)
    )
    consumer.drain(union_df.writeStream.foreachBatch(sink.write))
    assert sink.numbers == [0, 1, 5, 2, 3, 4, 5]
    assert (sink.subscription.backlog(), short_subscription.backlog()) == (0, 0)


def test_checkpoint_from_another_subscription_is_rejected(broker, consumer):
    first_subscription = create_subscription_with_backlog(broker, 3)
    second_subscription = broker.subscribe(
        "projects/test/subscriptions/second", TOPIC, start=0
    )
    consumer.drain(consumer.stream(first_subscription).writeStream.format("noop"))
    with pytest.raises(StreamingQueryException, match="checkpoint belongs to"):
        consumer.drain(consumer.stream(second_subscription).writeStream.format("noop"))
    assert second_subscription.backlog() == 3
