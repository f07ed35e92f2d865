"""Failure recovery scenarios: jobs that stop or fail midway and then resume."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.functions.clock import utc_date
from ackline.functions.envelope import (
    ENVELOPE_SCHEMA,
    PAYLOAD_TEXT_SQL,
    envelope_columns,
)
from ackline.jobs.shared_sql import INBOX_EVENTS, NUMBERED_INBOX, utc_date_sql
from ackline.jobs.sites import Folder, create_inbox_backlog, create_ordered_backlog
from ackline.operators.payloads import route_by_kind
from ackline.sinks.publish import publisher
from ackline.sinks.tables import AppendTable, MergeTable
from ackline.sinks.writers import BatchWriter, with_transform, fan_out
from ackline.sources.stored import read_topics
from ackline.streaming.faults import with_restart

TOPICS_BY_KIND = {
    "put": "changes",
    "delete": "changes",
    "request": "calls",
    "reply": "calls",
}
DEFAULT_TOPIC = "other"
TAKEOVER_DEADLINE_S = 2


def _make_batch_writer(table: AppendTable, **constants: int) -> BatchWriter:
    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        literal_columns = {name: F.lit(value) for name, value in constants.items()}
        numbered_df = batch_df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        table.write(numbered_df.withColumns(literal_columns), batch_no)

    return write_batch


def restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a consumer after two of four batches and resume from its checkpoint in a second run.

    Every message is written once, tagged with its batch number and run number.
    """
    backlog = create_ordered_backlog(spark, data_dir)
    received_table = AppendTable(backlog.path("received"))
    backlog.drain(
        _make_batch_writer(received_table, run_no=1),
        batches=4,
        exactly=True,
        max_pulls=2,
    )
    backlog.drain(_make_batch_writer(received_table, run_no=2), batches=4, exactly=True)
    return received_table.read(spark)


BATCHES_OF_TWO_RUNS_SQL = f"""
    SELECT messageId, data, publishTime, place // ((total + 3) // 4) AS batch_no,
           CASE WHEN batch_no < 2 THEN 1 ELSE 2 END AS run_no
    FROM {NUMBERED_INBOX}"""


def resume_with_new_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandon a checkpoint after one of three batches and return what a new consumer receives.

    Acknowledgements are tracked by the subscription, so the new consumer receives everything except
    the first batch.
    """
    backlog = create_ordered_backlog(spark, data_dir)
    backlog.received(batches=3, exactly=True, max_pulls=1)
    new_consumer = backlog.consumer("successor")
    resumed_table = AppendTable(backlog.path("resumed"))
    messages = backlog.stream(new_consumer, batches=3, exactly=True)
    new_consumer.drain(
        messages.writeStream.foreachBatch(_make_batch_writer(resumed_table))
    )
    return resumed_table.read(spark)


BATCHES_AFTER_THE_FIRST_SQL = f"""
    SELECT messageId, data, publishTime, place // ((total + 2) // 3) - 1 AS batch_no
    FROM {NUMBERED_INBOX} WHERE batch_no >= 0"""


def redeliver_after_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver unacknowledged messages to a second consumer after the ack deadline expires.

    The first consumer pulls half of the inbox and never acknowledges it. The second receives the
    whole inbox, at most a third per pull, so the expired pull is redelivered in two batches.
    """
    backlog = create_ordered_backlog(
        spark, data_dir, ack_deadline_s=TAKEOVER_DEADLINE_S
    )
    backlog.subscription.pull("vanished", backlog.pull_size(2, exactly=True))
    time.sleep(TAKEOVER_DEADLINE_S)
    received_table = AppendTable(backlog.path("received"))
    backlog.drain(_make_batch_writer(received_table), batches=3, exactly=True)
    return received_table.read(spark)


BATCHES_AFTER_A_TAKEOVER_SQL = f"""
    SELECT messageId, data, publishTime,
           CASE WHEN place < half THEN place // third
                ELSE (half + third - 1) // third + (place - half) // third END AS batch_no
    FROM (SELECT *, (total + 1) // 2 AS half, (total + 2) // 3 AS third FROM {NUMBERED_INBOX})"""


def redeliver_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail between writing and committing a batch, then count each message in two sinks.

    The batch is replayed on restart. ``deliveries`` counts its messages twice in a plain append
    sink, while ``kept`` counts them once in an idempotent sink keyed by batch number.
    """
    backlog = create_ordered_backlog(spark, data_dir)
    append_path = backlog.path("naive")
    idempotent_table = AppendTable(backlog.path("idempotent"))

    def append_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.parquet(append_path, mode="append")

    write_batch = backlog.crash().in_batch(
        1, after=fan_out(append_batch, idempotent_table.write)
    )
    with_restart(lambda: backlog.drain(write_batch, batches=4, exactly=True))

    def count_by_message(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("messageId").agg(F.count("*").cast("int").alias(count_column))

    delivery_counts = count_by_message(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(append_path), "deliveries"
    )
    return delivery_counts.join(
        count_by_message(idempotent_table.read(spark), "kept"), "messageId", "full"
    ).fillna(0)


DELIVERY_COUNTS_SQL = f"""
    SELECT messageId, CASE WHEN place // ((total + 3) // 4) = 1 THEN 2 ELSE 1 END AS deliveries,
           1 AS kept
    FROM {NUMBERED_INBOX}"""


def _select_daily_metrics(messages: DataFrame) -> DataFrame:
    return messages.select(
        utc_date(F.col("publishTime")).alias("publish_date"),
        F.lit(1).alias("n_messages"),
        F.char_length("data").alias("n_chars"),
    )


def _aggregate_daily_metrics(figures: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_messages", "n_chars")]
    return figures.groupBy("publish_date").agg(*sum_exprs)


def one_stream_two_sinks(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Write each micro-batch to both a detail table and a summary table.

    Returns daily message and character counts from both tables, which must match. A test run fails
    once between the two writes and restarts.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    detail_table = AppendTable(backlog.path("detail"))
    summary_table = MergeTable(backlog.path("summary"), _aggregate_daily_metrics)
    write_detail = backlog.crash().in_batch(1, after=detail_table.write)
    write_batch = fan_out(
        write_detail, with_transform(_select_daily_metrics, summary_table.write)
    )
    with_restart(lambda: backlog.drain(write_batch))
    detail_totals = _aggregate_daily_metrics(
        _select_daily_metrics(detail_table.read(spark))
    )
    summary_totals = summary_table.read(spark).toDF(
        "publish_date", "n_summary", "chars_summary"
    )
    return (
        detail_totals.toDF("publish_date", "n_detail", "chars_detail")
        .join(summary_totals, "publish_date", "full")
        .select(
            "publish_date", "n_detail", "n_summary", "chars_detail", "chars_summary"
        )
    )


DAILY_TOTALS_SQL = f"""
    SELECT publish_date, count(*) AS n_detail, count(*) AS n_summary,
           sum(n_chars)::BIGINT AS chars_detail, sum(n_chars)::BIGINT AS chars_summary
    FROM (SELECT {utc_date_sql("publish_time")} AS publish_date,
                 length({PAYLOAD_TEXT_SQL}) AS n_chars FROM inbox)
    GROUP BY publish_date"""


def relay_by_kind(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Route inbox messages to three topics by event kind, publishing each exactly once.

    Puts and deletes go to ``changes``, requests and replies to ``calls`` and the rest to ``other``.
    A test run fails once between publishing a batch and committing it, and restarts.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    route = partial(route_by_kind, routes=TOPICS_BY_KIND, default=DEFAULT_TOPIC)
    write_batch = backlog.crash().in_batch(1, after=publisher(backlog.broker))
    with_restart(lambda: backlog.drain(write_batch, route))
    routed_df = read_topics(
        spark, backlog.broker, {*TOPICS_BY_KIND.values(), DEFAULT_TOPIC}
    )
    target_topic = F.col("topic_name").alias("target_topic")
    return routed_df.select(target_topic, *envelope_columns()).drop("publishTime")


ROUTED_TEXTS_SQL = f"""
    SELECT CASE WHEN kind IN ('put', 'delete') THEN 'changes'
                WHEN kind IN ('request', 'reply') THEN 'calls'
                ELSE 'other' END AS target_topic, data
    FROM {INBOX_EVENTS}"""
