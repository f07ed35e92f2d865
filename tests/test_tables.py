"""Tests that sink tables apply each batch exactly once and never expose uncommitted writes."""

from __future__ import annotations

import math
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ackline.jobs.merging import DELIVERY_LEDGER_SQL, FIRST_ENVELOPES_SQL
from ackline.journal import Journal
from ackline.sinks import tables
from ackline.sinks.tables import AppendTable, MergeTable, UpsertTable
from ackline.sinks.writers import fan_out
from ackline.sources.tables import load_tables, stream_table
from ackline.streaming.duplicates import deliveries_to_envelopes, keep_first_deliveries
from ackline.streaming.enrichment import EnrichedRequests
from ackline.streaming.faults import Crash, with_restart
from ackline.streaming.ledger import DeliveryLedger, build_ack_facts
from ackline.streaming.queries import run_available_now
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_replayed_and_failed_batches_append_no_rows(spark, tmp_path):
    table = AppendTable(str(tmp_path))
    table.write(spark.range(3), 0)
    table.write(spark.range(3), 0)
    failing_expr = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(spark.range(10).withColumn("id", failing_expr), 1)
    table.write(spark.range(3, 5), 1)
    assert collect_sorted_values(AppendTable(str(tmp_path)).read(spark), "id") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_first_batch_of_new_checkpoint_is_not_treated_as_replay(
    spark, odd_dir, tmp_path
):
    table = AppendTable(str(tmp_path / "table"))
    writer = stream_table(spark, odd_dir, "topics").writeStream.foreachBatch(
        table.write
    )
    for checkpoint in ("first", "first", "second"):
        run_available_now(spark, writer, f"file:{tmp_path}/{checkpoint}")
    assert set(
        collect_sorted_values(table.read(spark).groupBy("topic_name").count(), "count")
    ) == {2}


def test_concurrent_writer_is_detected(spark, tmp_path):
    def write_conflicting_batch(rows):
        MergeTable(str(tmp_path), add_up).write(rows, 0)
        return rows

    with pytest.raises(RuntimeError, match="another writer"):
        MergeTable(str(tmp_path), write_conflicting_batch).write(
            spark.range(2).withColumn("n", F.lit(1)), 0
        )


@pytest.fixture(params=["small", "large"])
def is_large(request, monkeypatch):
    """Run a test with the default small-layer threshold, then with 0 to simulate a large table."""
    if request.param == "large":
        monkeypatch.setattr(tables, "SMALL_LAYER_BYTES", 0)
    return request.param == "large"


def test_merge_rewrites_small_table_and_adds_layers_to_large_table(
    spark, tmp_path, is_large
):
    table = MergeTable(str(tmp_path), add_up)
    layer_counts = []
    for batch_id in range(12):
        table.write(
            spark.range(batch_id + 1, numPartitions=1).withColumn("n", F.lit(1)),
            batch_id,
        )
        layer_counts.append(
            len({file.rpartition("/")[0] for file in table.read(spark).inputFiles()})
        )
    assert collect_sorted_rows(table.read(spark)) == [
        (key, 12 - key) for key in range(12)
    ]
    assert (max(layer_counts) > 1) == is_large
    assert layer_counts[-1] <= 4


def test_layer_count_and_write_amplification_grow_logarithmically():
    n_batches, batch_bytes = 10_000, 2**30
    layer_sizes, bytes_written = [], 0
    for _ in range(n_batches):
        n_retained = tables.count_layers_to_keep(layer_sizes)
        layer_sizes[n_retained:] = [sum(layer_sizes[n_retained:]) + batch_bytes]
        bytes_written += layer_sizes[-1]
        assert len(layer_sizes) <= tables.LAYER_GROWTH_FACTOR * math.log(n_batches)
    assert bytes_written / sum(layer_sizes) <= 1 + math.log(
        n_batches, tables.LAYER_GROWTH_FACTOR + 1
    )


@pytest.mark.usefixtures("is_large")
def test_upsert_keeps_latest_row_with_null_keys_and_values(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"])
    batches = [
        [(1, "a"), (2, "b"), (None, "c")],
        [(1, None)],
        [(None, "d")],
        [(3, "e")],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, "key int, value string"), batch_id)
    assert collect_sorted_rows(table.read(spark)) == [
        (None, "d"),
        (1, None),
        (2, "b"),
        (3, "e"),
    ]


def test_fan_out_evaluates_batch_once_for_all_writers(spark):
    received = []
    random_uuid = F.expr("java_method('java.util.UUID', 'randomUUID')")
    batch_df = spark.range(5).withColumn("id", random_uuid)
    fan_out(*[lambda rows, _: received.append(collect_sorted_rows(rows))] * 2)(
        batch_df, 0
    )
    assert received[0] == received[1]
    assert not batch_df.is_cached


@pytest.mark.usefixtures("is_large")
def test_deduplication_state_survives_restart(spark, odd_dir, tmp_path):
    injector = Crash()
    table_path = str(tmp_path / "table")

    def run_query():
        table = MergeTable(table_path, keep_first_deliveries)
        envelopes = deliveries_to_envelopes(
            stream_table(spark, odd_dir, "deliveries", min_batches=4)
        )
        writer = envelopes.writeStream.foreachBatch(
            injector.in_batch(1, after=table.write)
        )
        run_available_now(spark, writer, f"file:{tmp_path}/checkpoint")
        return table.read(spark).drop("received_at", "ack_id")

    assert_matches_sql(with_restart(run_query), odd_dir, FIRST_ENVELOPES_SQL)
    assert not injector.armed


@pytest.mark.usefixtures("is_large")
def test_ledger_handles_out_of_order_acks_and_duplicate_loads(spark, odd_dir, tmp_path):
    deliveries, ack_requests = load_tables(spark, odd_dir, "deliveries", "ack_requests")
    ack_facts = build_ack_facts(deliveries.limit(0), ack_requests)
    delivery_facts = build_ack_facts(deliveries, ack_requests.limit(0))
    for facts in (ack_facts, delivery_facts, delivery_facts):
        DeliveryLedger(str(tmp_path)).merge(facts)
    assert_matches_sql(
        DeliveryLedger(str(tmp_path)).read(spark), odd_dir, DELIVERY_LEDGER_SQL
    )


@pytest.mark.parametrize(("grace_s", "n_folders"), [(0, 2), (3600, 4)])
def test_writer_deletes_own_superseded_layers_after_grace_period(
    spark, tmp_path, grace_s, n_folders
):
    rows = spark.range(1).withColumn("n", F.lit(1).cast("long"))
    MergeTable(str(tmp_path), add_up).write(rows, 0)
    table = MergeTable(str(tmp_path), add_up, grace_s)
    for batch_id in (1, 2, 3):
        table.write(rows, batch_id)
    assert collect_sorted_rows(table.read(spark)) == [(0, 4)]
    assert len(list(tmp_path.glob("data-*"))) == n_folders


def test_late_change_updates_only_requests_at_or_after_its_event_time(spark, tmp_path):
    schema = "messageId string, event_key string, ts_ms bigint, kind string, event_value double"
    requests = [(f"r{ts}", "k", ts, "request", None) for ts in (15, 20, 40)]
    batches = [
        [("p", "k", 10, "put", 1.5), *requests],
        [
            ("d", "k", 20, "delete", 9.0),
            ("q", "k", 30, "put", 2.5),
            ("x", "other", 1, "put", 0.0),
        ],
        [("r50", "k", 50, "request", None), ("r05", "k", 5, "request", None)],
    ]
    table = EnrichedRequests(str(tmp_path))
    snapshots = []
    for batch_id in (0, 1, 1, 2):
        table.write(spark.createDataFrame(batches[batch_id], schema), batch_id)
        snapshots.append(
            collect_sorted_rows(
                table.read(spark), "ts_ms", "change_message_id", "event_value"
            )
        )
    assert snapshots[0] == [(15, "p", 1.5), (20, "p", 1.5), (40, "p", 1.5)]
    assert (
        snapshots[1]
        == snapshots[2]
        == [(15, "p", 1.5), (20, "d", None), (40, "q", 2.5)]
    )
    assert snapshots[3] == [(5, None, None), *snapshots[2], (50, "q", 2.5)]


def test_append_table_reads_all_batches_without_scanning_full_journal(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_RECORD", 3)
    for batch_id in range(7):
        AppendTable(str(tmp_path)).write(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
    original_getitem = Journal.__getitem__
    with patch.object(
        Journal, "__getitem__", autospec=True, side_effect=original_getitem
    ) as getitem_spy:
        assert collect_sorted_values(
            AppendTable(str(tmp_path)).read(spark), "id"
        ) == list(range(7))
    assert {call.args[1] for call in getitem_spy.call_args_list} == {2, 5, 6}
