"""Tests for query plans: column pruning, predicate pushdown, shuffles and data skew handling."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ackline import jobs
from ackline.functions.envelope import envelope_columns
from ackline.jobs.sites import MAX_SLICE_MESSAGES, JobWorkspace
from ackline.operators import outbox
from ackline.operators.payloads import typed_events
from ackline.plans.joins import join_aggregate
from ackline.plans.running import (
    running_max,
    last_non_null,
    running_count,
    is_evenly_distributed,
    total,
    with_running_aggregates,
)
from ackline.sources.tables import load_table
from ackline.streaming.calls import join_requests_to_replies
from ackline.streaming.changes import key_changes
from ackline.streaming.totals import watermarked_counts
from tests.comparing import collect_sorted_rows, collect_sorted_values


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_skewed_df(spark, n_rows):
    """Create a DataFrame with key 0 in half the rows, some null keys and long runs of null values."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 7 != 0, row_id % 50 - 25)
    value = F.when(row_id % 3000 < 200, F.hash(row_id) % 100)
    return spark.range(n_rows).select(row_id, key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("spread_evenly", [False, True])
@pytest.mark.parametrize(
    ("keys", "n_rows"), [(["key"], 6000), ([], 6000), (["key"], 3)]
)
def test_running_aggregates_match_window_functions(spark, keys, n_rows, spread_evenly):
    df = create_skewed_df(spark, n_rows)
    value = F.col("value")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "n": F.count("*").over(preceding_window),
            "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
            "max": F.max(value).over(preceding_window),
            "last": F.last(value, ignorenulls=True).over(preceding_window),
        }
    )
    aggregates = {
        "n": running_count(),
        "sum": total(value),
        "max": running_max(value),
        "last": last_non_null(value),
    }
    assert collect_sorted_rows(
        with_running_aggregates(df, keys, ["id"], spread_evenly, **aggregates)
    ) == collect_sorted_rows(expected_df)


def test_is_evenly_distributed_detects_skewed_key(spark):
    df = create_skewed_df(spark, 6000)
    assert [is_evenly_distributed(df, [key]) for key in ("id", "key")] == [True, False]


def test_running_count_splits_skewed_key_across_tasks(spark):
    numbered_df = with_running_aggregates(
        create_skewed_df(spark, 2_000_000), ["key"], ["id"], n=running_count()
    )
    written_df = spark.read.parquet(*numbered_df.inputFiles())
    assert (
        max(
            collect_sorted_values(
                written_df.groupBy("_metadata.file_path").count(), "count"
            )
        )
        < 500_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_aggregate_uses_aqe_skew_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = F.when(F.col("id") % 5 != 0, 0).otherwise(F.col("id"))
    df = session.range(100_000).withColumn("key", join_key)
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"], how)
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_heavily_retried_request_does_not_cause_join_explosion(spark):
    n_copies, row_id = 50_000, F.col("id")
    calls = spark.range(2 * n_copies).select(
        F.lit("hot").alias("call_id"),
        (row_id >= n_copies).alias("is_reply"),
        F.floor(row_id / 2).alias("ts_ms"),
        row_id.cast("string").alias("messageId"),
    )
    outcomes = (
        join_requests_to_replies(calls).groupBy("n_replies", "reply_message_id").count()
    )
    assert collect_sorted_rows(outcomes) == [(n_copies, str(n_copies), n_copies)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.ack_positions,
        jobs.acks_due_on_commit,
        jobs.backlog_by_hour,
        jobs.batch_time_model,
        jobs.delivery_latency_quantiles,
        jobs.early_ack_audit,
        jobs.pull_fill_rates,
        jobs.reconcile_subscriptions,
        jobs.replay_divergence,
        jobs.slice_sizes_per_pull,
        jobs.traffic_forecast,
        jobs.unacked_backlog,
    ],
)
def test_audits_prune_payload_and_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Scan parquet" in plan
    assert not re.search("payload|CartesianProduct|NestedLoop|EvalPython", plan)


def test_status_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(status,OK)" in get_physical_plan(
        jobs.unacked_backlog(spark, sample_dir)
    )


def test_read_envelopes_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(jobs.read_envelopes(spark, sample_dir))


@pytest.mark.parametrize(
    ("read", "n_numbers"),
    [(typed_events, 2), (key_changes, 2), (watermarked_counts, 1)],
)
def test_payload_is_parsed_once_and_each_numeric_field_type_checked_once(
    spark, sample_dir, read, n_numbers
):
    plan = get_physical_plan(
        read(load_table(spark, sample_dir, "inbox").select(*envelope_columns()))
    )
    assert (plan.count("parseJson"), plan.count("schemaOfVariant")) == (1, n_numbers)


def test_published_topics_are_read_without_join_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Join|Exchange", get_physical_plan(jobs.publish_outbox(spark, sample_dir))
    )


def test_valid_outbox_rows_are_shuffled_once(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        outbox, "publish", lambda _, df, __: plans.append(get_physical_plan(df)) or {}
    )
    jobs.publish_outbox(spark, sample_dir)
    assert len(re.findall(r"^\(\d+\) Exchange", plans[0], re.MULTILINE)) == 1


def test_fan_out_result_does_not_requery_broker(spark, odd_dir):
    assert not re.search(
        "Python|Arrow", get_physical_plan(jobs.fan_out_to_subscriptions(spark, odd_dir))
    )


def test_pull_size_is_capped_unless_pull_count_is_exact(spark):
    backlog = JobWorkspace.open(spark).subscribe("huge")
    backlog.subscription.topic.append([("file", 10**10)])
    assert (
        backlog.pull_size(3)
        == spark.sparkContext.defaultParallelism * MAX_SLICE_MESSAGES
    )
    assert backlog.pull_size(5, exactly=True) == 2 * 10**9
    with pytest.raises(ValueError, match="the most is"):
        backlog.pull_size(3, exactly=True)
