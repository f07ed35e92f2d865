"""Test landing, mirroring and publishing against a fake hosted queue."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ackline import jobs, read_topics, text_messages
from ackline.operators.landing import LandingLog, SubscriptionMirror
from ackline.operators.outbox import generate_probe_messages
from ackline.sinks.external import publish_hosted
from ackline.sources.external import HostedQueue
from ackline.sources.tables import load_table, load_tables
from ackline.streaming.faults import Crash, PlannedFailure
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.queues import SUBSCRIPTION, TOPIC, FolderClient

# Synthetic payloads; the last one is intentionally invalid UTF-8.
PAYLOADS = sorted([b"", *(b"%d" % number for number in range(23)), b"\xff\x00"])


@pytest.fixture
def connect(tmp_path):
    return partial(FolderClient, str(tmp_path / "service" / "key.json"))


@pytest.fixture
def listed(spark):
    return spark.createDataFrame(
        [(SUBSCRIPTION,), ("idle",)], "subscription_name string"
    )


@pytest.fixture
def log(spark, tmp_path):
    return LandingLog(spark, str(tmp_path / "log"))


def test_deliveries_are_persisted_before_acknowledgement(connect, listed, log):
    client = connect()
    queue = HostedQueue(connect, listed, max_messages=4, pullers=3)
    client.publish(TOPIC, PAYLOADS)
    with pytest.raises(PlannedFailure):
        log.land(queue.pull, lambda _: Crash().strike())
    assert (
        collect_sorted_values(log.read(), "payload")
        == client.payloads(SUBSCRIPTION, "held")
        == PAYLOADS
    )
    log.land(queue.pull, queue.acknowledge)
    assert collect_sorted_values(log.read(), "payload") == PAYLOADS
    assert client.payloads(SUBSCRIPTION, "acknowledged") == PAYLOADS
    assert set(client.request_sizes("acknowledge")) <= {1, 2, 3, 4}


def test_failed_landing_does_not_persist_or_acknowledge(spark, log):
    ack_id = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("connection lost")
    )
    failing_df = spark.range(10).select(
        ack_id.alias("ack_id"), F.lit("s").alias("subscription_name")
    )
    with pytest.raises(Exception, match="connection lost"):
        log.land(
            lambda: failing_df, lambda _: pytest.fail("nothing may be acknowledged")
        )
    with pytest.raises(LookupError):
        log.read()


def test_landing_and_forwarding_are_idempotent(spark, broker, odd_dir, log):
    deliveries_df = load_table(spark, odd_dir, "deliveries")
    topic = broker.topic(TOPIC)
    forwarded_counts = []
    for _ in range(2):
        log.land(lambda: deliveries_df, lambda _: None)
        forwarded_counts.append(log.forward(topic))
    assert collect_sorted_rows(
        log.read(), *deliveries_df.columns
    ) == collect_sorted_rows(deliveries_df.distinct())
    assert forwarded_counts == [deliveries_df.distinct().count(), 0]


def test_mirror_ingests_backlog_incrementally(spark, broker, connect, listed, tmp_path):
    connect().publish(TOPIC, PAYLOADS)
    queue = HostedQueue(connect, listed, max_messages=10, max_pulls=2)
    mirror = SubscriptionMirror(
        broker, queue, LandingLog(spark, str(tmp_path / "log"), ack_ids_repeat=False)
    )
    mirror.subscribe(listed)
    assert [mirror.refresh() for _ in range(3)] == [
        {SUBSCRIPTION: 20},
        {SUBSCRIPTION: 5},
        {},
    ]
    assert (
        collect_sorted_values(read_topics(spark, broker, [SUBSCRIPTION]), "payload")
        == PAYLOADS
    )
    assert [broker.subscription(name).backlog() for name in (SUBSCRIPTION, "idle")] == [
        25,
        0,
    ]


def test_only_listed_subscriptions_are_mirrored(spark, odd_dir, tmp_path, monkeypatch):
    deliveries_df, subscriptions_df = load_tables(
        spark, odd_dir, "deliveries", "subscriptions"
    )
    name = (
        subscriptions_df.join(deliveries_df, "subscription_name")
        .first()
        .subscription_name
    )
    is_listed = F.col("subscription_name") == name
    deliveries_df.write.parquet(f"{tmp_path}/deliveries.parquet")
    subscriptions_df.filter(is_listed).write.parquet(
        f"{tmp_path}/subscriptions.parquet"
    )
    monkeypatch.setattr("ackline.jobs.sites.workspace", lambda *_: f"{tmp_path}/site")
    received_df = jobs.mirror_subscriptions(spark, str(tmp_path))
    landed_df = LandingLog(spark, f"{tmp_path}/site/log").read()
    assert (
        landed_df.count()
        == received_df.count()
        == deliveries_df.filter(is_listed).distinct().count()
    )
    assert len(list(tmp_path.glob("site/broker/topics/*"))) == 1


def test_publish_requests_are_batched_by_topic_within_size_limits(spark, connect):
    rows = [*[("a", "x"), ("b", "y" * 4)] * 4, ("c", "z" * 50)]
    texts_df = spark.createDataFrame(rows, "topic string, text string").coalesce(1)
    messages_df = text_messages(texts_df, F.col("text"), F.col("topic"))
    assert (
        publish_hosted(connect, messages_df, request_messages=3, request_bytes=10) == 9
    )
    assert connect().request_sizes("publish") == [1, 1, 2, 2, 3]
    assert connect().payloads("b", "waiting") == [b"yyyy"] * 4
    assert publish_hosted(connect, messages_df.limit(0)) == 0


def test_publish_fails_when_response_is_missing_message_ids(spark, tmp_path):
    class MissingIdClient(FolderClient):
        def publish(self, topic_name, payloads):
            return super().publish(topic_name, payloads)[1:]

    connect = partial(MissingIdClient, str(tmp_path / "key.json"))
    with pytest.raises(PythonException, match="gave 0 ids for 1 messages"):
        publish_hosted(connect, generate_probe_messages(spark, TOPIC, 1))
