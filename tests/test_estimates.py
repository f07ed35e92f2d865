"""Test approximation and sampling jobs against exact results."""

from __future__ import annotations

import json
from math import sqrt

import pytest
from pyspark.sql import functions as F

from ackline import jobs
from ackline.functions.events import events_sql
from ackline.jobs.shared_sql import (
    FIRST_DELIVERIES,
    INBOX_EVENTS,
    TIMED_INBOX_EVENTS,
    utc_date_sql,
)
from ackline.jobs.sites import create_ordered_backlog
from ackline.operators.arrivals import sample_traces
from ackline.sources.tables import load_table
from ackline.streaming import sketches, totals
from tests.comparing import collect_sorted_rows, fetch_sql_rows

ON_TIME_AND_TOTAL_EVENTS_SQL = f"""
    SELECT ts // 3600000 * 3600, count(*) FILTER (newest - ts < 3600000), count(*)
    FROM (SELECT ts, max(ts) OVER (ORDER BY publish_time, message_id) AS newest
          FROM {TIMED_INBOX_EVENTS})
    GROUP BY ALL"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    """Assert that both keys and the count match exactly and both estimates are within tolerance."""
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, exact_row in zip(estimated, exact, strict=True):
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_distinct_deliveries_and_messages(spark, data_dir):
    query = f"""
        SELECT subscription_name, {utc_date_sql("received_at")}, count(*), count(DISTINCT ack_id),
               count(DISTINCT message_id)
        FROM deliveries GROUP BY ALL"""
    estimated = collect_sorted_rows(jobs.approx_distinct_messages(spark, data_dir))
    assert_close(estimated, fetch_sql_rows(data_dir, query))


def test_distinct_keys_per_day_and_week(spark, data_dir):
    query = f"""
        WITH keyed AS MATERIALIZED (
            SELECT topic_name, {utc_date_sql("publish_time")} AS sent_on, key
            FROM {events_sql("messages")} WHERE key IS NOT NULL)
        SELECT topic_name, today, count(*) FILTER (sent_on = today),
               count(DISTINCT key) FILTER (sent_on = today), count(DISTINCT key)
        FROM (SELECT DISTINCT topic_name, sent_on AS today FROM keyed) JOIN keyed USING (topic_name)
        WHERE today - sent_on BETWEEN 0 AND 6 GROUP BY ALL"""
    estimated = collect_sorted_rows(jobs.rolling_distinct_keys(spark, data_dir))
    assert_close(estimated, fetch_sql_rows(data_dir, query))


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        SELECT subscription_name, list_sort(list(epoch_us(received_at) - epoch_us(publish_time)))
        FROM {FIRST_DELIVERIES} GROUP BY ALL"""
    estimated = collect_sorted_rows(jobs.delivery_latency_quantiles(spark, data_dir))
    for row, (name, latencies) in zip(
        estimated, fetch_sql_rows(data_dir, query), strict=True
    ):
        n = len(latencies)
        assert (row[0], row[1], row[-1]) == (name, n, latencies[-1])
        assert list(row[2:]) == sorted(row[2:])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[2:5], strict=True):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def assert_heavy_hitters_found(reported, exact_counts):
    n_total = sum(exact_counts.values())
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= n_total / 200
    }
    assert heavy_hitters <= {key for key, _, _ in reported}
    for key, estimate, reported_total in reported:
        assert reported_total == n_total
        assert abs(estimate - exact_counts[key]) <= n_total / 400 <= exact_counts[key]


def test_heavy_keys(spark, data_dir):
    query = (
        f"SELECT key, count(*) FROM {INBOX_EVENTS} WHERE key IS NOT NULL GROUP BY key"
    )
    reported = collect_sorted_rows(jobs.heavy_keys(spark, data_dir))
    assert_heavy_hitters_found(reported, dict(fetch_sql_rows(data_dir, query)))


def test_heavy_hitters_are_found_when_rare_keys_exceed_sketch_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id < 1000, "heavy").when(row_id < 1499, "light")
    keys_df = spark.range(200_000).select(
        key.otherwise(row_id.cast("string")).alias("key")
    )
    messages_df = keys_df.select(F.to_json(F.struct("key")).alias("data"))
    reported = collect_sorted_rows(
        sketches.find_heavy_hitters(sketches.frequent_keys(messages_df))
    )
    assert_heavy_hitters_found(
        reported, dict(collect_sorted_rows(keys_df.groupBy("key").count()))
    )


def test_watermarked_counts_drop_only_late_events(spark, data_dir):
    counts_by_hour = dict(collect_sorted_rows(jobs.watermarked_counts(spark, data_dir)))
    for hour, n_on_time, n_total in fetch_sql_rows(
        data_dir, ON_TIME_AND_TOTAL_EVENTS_SQL
    ):
        assert n_on_time <= counts_by_hour.pop(hour, 0) <= n_total
    assert not counts_by_hour


def test_watermarked_counts_evict_state_for_closed_windows(spark, sample_dir):
    backlog = create_ordered_backlog(spark, sample_dir)
    consumer, hours = backlog.consumer(), set()
    update_writer = totals.watermarked_counts(
        backlog.stream(consumer)
    ).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, _: hours.update(collect_sorted_rows(batch_df, "window_start"))
    )
    with consumer.running(writer) as query:
        consumer.catch_up(query)
    state_metrics = [
        json.loads(progress.json)["stateOperators"][0]
        for progress in query.recentProgress
    ]
    exact = fetch_sql_rows(sample_dir, ON_TIME_AND_TOTAL_EVENTS_SQL)
    assert hours >= {(hour,) for hour, n_on_time, _ in exact if n_on_time} != set()
    assert len(hours) - sum(metrics["numRowsRemoved"] for metrics in state_metrics) <= 2


def test_sample_contains_complete_traces_near_target_fraction(spark, data_dir):
    query = "SELECT DISTINCT ack_id, subscription_name, message_id, received_at FROM deliveries"
    deliveries = fetch_sql_rows(data_dir, query)
    sample = collect_sorted_rows(jobs.sample_message_traces(spark, data_dir))
    all_keys, sampled_keys = (
        {row[1:3] for row in rows} for rows in (deliveries, sample)
    )
    assert sample == [row for row in deliveries if row[1:3] in sampled_keys]
    subscription_names = {name for name, _ in all_keys}
    for group in [
        all_keys,
        *({key for key in all_keys if key[0] == name} for name in subscription_names),
    ]:
        assert abs(len(group & sampled_keys) - 0.05 * len(group)) <= 3 + 1.1 * sqrt(
            len(group)
        )


def test_message_sampling_is_independent_of_other_rows(spark, sample_dir):
    deliveries_df = load_table(spark, sample_dir, "deliveries")
    in_subset = F.col("message_id") < "5"
    shuffled_df = deliveries_df.union(deliveries_df).filter(in_subset).repartition(5)
    assert collect_sorted_rows(sample_traces(shuffled_df)) == collect_sorted_rows(
        sample_traces(deliveries_df).filter(in_subset)
    )
