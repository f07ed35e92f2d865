"""Tests that publishing is atomic, is safe to retry and preserves message contents."""

from __future__ import annotations

import time
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ackline import Broker, publish, read_topics, text_messages
from ackline.broker import Topic
from ackline.jobs.publishing import DEAD_LETTERS_SQL
from ackline.operators import dead_letters
from ackline.operators.dead_letters import (
    DeadLetterPublisher,
    find_exhausted_messages,
    parse_dead_letters,
)
from ackline.operators.outbox import generate_probe_messages, publish_table
from ackline.sinks import publish as publishing
from ackline.sinks.tables import AppendTable
from ackline.sources import stored as stored_topics
from ackline.sources.segments import read_envelopes
from ackline.sources.tables import load_table, load_tables
from ackline.streaming.faults import Crash, PlannedFailure
from tests import odd_tables
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.queues import TOPIC


def test_publish_assigns_consecutive_positions_and_publish_time(spark, broker):
    start_time = time.time()
    for _ in range(2):
        assert publish(broker, generate_probe_messages(spark, TOPIC, 50)) == {TOPIC: 50}
    stored_df = stored_topics.read_positioned(spark, broker, [TOPIC])
    assert collect_sorted_values(stored_df, "position") == list(range(100))
    assert len(set(collect_sorted_values(stored_df, "message_id"))) == 100
    assert all(
        start_time <= ts.timestamp() <= time.time()
        for ts in collect_sorted_values(stored_df, "publish_time")
    )


def test_staged_messages_are_invisible_and_commit_is_idempotent(spark, broker):
    staged_files = publishing.stage_messages(
        broker, generate_probe_messages(spark, TOPIC, 20)
    )
    assert read_topics(spark, broker, [TOPIC]).isEmpty()
    counts = [
        publishing.commit_staged_files(broker, staged_files, "writer", batch_no=3)
        for _ in range(2)
    ]
    assert counts == [{TOPIC: 20}, {TOPIC: 0}]
    assert read_topics(spark, broker, [TOPIC]).count() == 20


def test_null_payload_fails_entire_publish(spark, broker):
    text = F.when(F.col("id") != 17, F.col("id").cast("string"))
    with pytest.raises(Exception, match="every message needs a payload"):
        publish(broker, text_messages(spark.range(20), text, TOPIC))
    assert broker.topic(TOPIC).head() == 0


@pytest.mark.parametrize("root", ["{}/a queue", "file:{}/größe", "file://{}/100%"])
def test_broker_root_supports_uris_and_special_characters(spark, tmp_path, root):
    broker = Broker(root.format(tmp_path))
    publish(broker, generate_probe_messages(spark, TOPIC, 1))
    assert collect_sorted_values(read_topics(spark, broker, [TOPIC]), "payload") == [
        b"1"
    ]
    (segment,) = broker.topic(TOPIC).segments()
    assert next(read_envelopes(segment.uri, 0, 1))["data"].to_pylist() == ["1"]


def test_ordered_import_preserves_columns_and_order_with_chunked_file_lists(
    spark, broker, odd_dir, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_FOOTERS_WITHOUT_A_JOB", 0)
    monkeypatch.setattr(stored_topics, "FILES_PER_LIST", 2)
    messages = load_table(spark, odd_dir, "messages")
    counts = publishing.import_in_order(broker, messages, F.col("topic_name"))
    stored_df = stored_topics.read_positioned(spark, broker, counts)
    assert collect_sorted_rows(stored_df, *messages.columns) == collect_sorted_rows(
        messages
    )
    by_position = collect_sorted_rows(
        stored_df, "topic_name", "position", "publish_time", "message_id"
    )
    by_publish_time = collect_sorted_rows(
        messages, "topic_name", "publish_time", "message_id"
    )
    assert [(topic, *rest) for topic, _, *rest in by_position] == by_publish_time


def test_topic_files_have_publish_time_statistics_for_data_skipping(spark, broker):
    publish(broker, generate_probe_messages(spark, TOPIC, 1))
    (file,) = Path(broker.root).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    (time_metadata,) = [
        column for column in columns if column["path_in_schema"] == "publish_time"
    ]
    assert (
        time_metadata["physical_type"] == "INT64"
        and time_metadata["statistics"]["has_min_max"]
    )


def test_attached_files_are_not_copied(spark, broker, odd_dir):
    inbox = load_table(spark, odd_dir, "inbox")
    assert publishing.attach_files(broker.topic(TOPIC), inbox) == inbox.count()
    assert collect_sorted_rows(
        read_topics(spark, broker, [TOPIC]), *inbox.columns
    ) == collect_sorted_rows(inbox)
    assert not list(Path(broker.root).rglob("*.parquet"))


def test_rejected_rows_are_deduplicated_and_quarantined_with_reason(
    spark, broker, tmp_path
):
    rows = [(1, "t", ""), (2, "t", None), (3, None, "x"), (4, "T", "x"), (5, "t", "")]
    outbox = spark.createDataFrame(
        rows * 2, "outbox_id bigint, topic_name string, body string"
    )
    topics = spark.createDataFrame([("t",)], "topic_name string")
    quarantine = AppendTable(str(tmp_path / "quarantine"))
    report = publish_table(broker, outbox, topics, quarantine)
    assert (report.published, report.n_refused) == ({"t": 2}, 3)
    reasons = collect_sorted_rows(quarantine.read(spark), "outbox_id", "reason")
    assert reasons == [(2, "no_body"), (3, "no_topic"), (4, "unknown_topic")]


def test_retry_after_partial_failure_creates_no_duplicates(spark, broker, tmp_path):
    rows = [(1, "a", "x"), (2, "b", "y"), (3, "b", None)]
    outbox = spark.createDataFrame(
        rows, "outbox_id bigint, topic_name string, body string"
    )
    topics = outbox.select("topic_name").distinct()
    quarantine = AppendTable(f"{tmp_path}/refused")
    run_publish = partial(publish_table, broker, outbox, topics, quarantine, "monday")
    original_append = Topic.append

    def fail_unless_topic_a(topic, *args):
        return original_append(topic, *args) if topic.name == "a" else Crash().strike()

    with patch.object(Topic, "append", fail_unless_topic_a), pytest.raises(
        PlannedFailure
    ):
        run_publish()
    assert run_publish().published == {"a": 0, "b": 1}
    assert collect_sorted_values(read_topics(spark, broker, "ab"), "payload") == [
        b"x",
        b"y",
    ]
    assert quarantine.read(spark).count() == 1


def test_dead_letters_are_published_once_across_failures_and_reruns(
    spark, broker, odd_dir, tmp_path, monkeypatch
):
    tables = load_tables(spark, odd_dir, "subscriptions", "deliveries", "ack_requests")
    exhausted_df = find_exhausted_messages(*tables)
    publisher = DeadLetterPublisher(broker, str(tmp_path / "moved"))
    with monkeypatch.context() as patcher, pytest.raises(PlannedFailure):
        patcher.setattr(dead_letters, "publish", lambda *_: Crash().strike())
        publisher.move(exhausted_df)
    publisher.move(exhausted_df)
    assert publisher.move(exhausted_df) == {}
    dead_letters_df = parse_dead_letters(read_topics(spark, broker, odd_tables.TOPICS))
    assert not dead_letters_df.isEmpty()
    assert_matches_sql(dead_letters_df, odd_dir, DEAD_LETTERS_SQL)
