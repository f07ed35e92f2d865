"""Jobs that consume subscriptions: streaming, batch pulls, competing consumers, unions, replay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ackline.functions.clock import DAY_S, HOUR_S, floor_div, utc_date
from ackline.functions.envelope import ENVELOPE_SQL, PUBLISH_SECONDS_SQL
from ackline.jobs.shared_sql import NUMBERED_INBOX, utc_date_sql
from ackline.jobs.sites import (
    DEFAULT_BATCHES,
    Folder,
    JobWorkspace,
    create_inbox_backlog,
    create_ordered_backlog,
    topic_name,
)
from ackline.operators.handling import handle_messages
from ackline.operators.outbox import deduplicate_outbox
from ackline.operators.payloads import REPLACEMENT_CHARACTER
from ackline.operators.pulling import (
    TableCursor,
    drain_all,
    rewind,
    subscribe_all,
    with_backlogs,
)
from ackline.sinks.lines import LineRecorder, data_line
from ackline.sinks.publish import (
    import_in_order,
    import_messages,
    publish,
    text_messages,
)
from ackline.sinks.tables import AppendTable
from ackline.sources.options import PLAIN_SOURCE, SLICED
from ackline.sources.stored import read_backlog, read_positioned
from ackline.sources.tables import load_table, load_tables
from ackline.streaming.progress import ProgressRecorder


def stream_subscription_sliced(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Stream the inbox through the sliced source, acknowledging each batch once it commits.

    Returns the envelopes written to the Parquet sink, one per message.
    """
    return create_inbox_backlog(spark, data_dir, folder).received(source=SLICED)


def stream_subscription_plain(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Stream the inbox through the plain source, which distributes each batch across all cores.

    Returns the same envelopes as the sliced source; only the partitioning differs.
    """
    return create_inbox_backlog(spark, data_dir, folder).received(source=PLAIN_SOURCE)


INBOX_ENVELOPES_SQL = f"SELECT {ENVELOPE_SQL} FROM inbox"


def streamed_slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per task when streaming the inbox in three pulls of seven slices.

    Sizes are measured inside the running query to verify the partitioning end to end.
    """
    backlog = create_inbox_backlog(spark, data_dir)
    consumer = backlog.consumer()
    sink = AppendTable(backlog.path("sizes"))

    def write_slice_sizes(batch: DataFrame, batch_no: int) -> None:
        slice_cols = [F.lit(batch_no).cast("bigint"), F.spark_partition_id()]
        slices = batch.select(slice_cols).toDF("batch_no", "slice_no")
        sink.write(
            slices.groupBy(slices.columns).agg(F.count("*").alias("n_messages")),
            batch_no,
        )

    max_messages = backlog.pull_size(3, exactly=True)
    messages = consumer.stream(backlog.subscription, max_messages, min(7, max_messages))
    consumer.drain(messages.writeStream.foreachBatch(write_slice_sizes))
    return sink.read(spark)


STREAMED_SLICES_SQL = f"""
    SELECT place // bound AS batch_no,
           least(place % bound // (bound // parts), parts - 1)::INT AS slice_no,
           count(*) AS n_messages
    FROM (SELECT place, (total + 2) // 3 AS bound, least(bound, 7) AS parts FROM {NUMBERED_INBOX})
    GROUP BY ALL"""


def pull_once_and_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull and acknowledge two batches of 100 inbox messages, oldest first, without streaming.

    Each row includes the size of its pull and the backlog remaining after that pull.
    """
    workspace = JobWorkspace.open(spark)
    cursor = TableCursor(load_table(spark, data_dir, "inbox"), workspace.path("cursor"))
    sink = AppendTable(workspace.path("handed_over"))
    pulls = []
    for pull_no in (1, 2):
        n_pulled = cursor.pull_once(partial(sink.write, batch_no=pull_no))
        pulls.append(
            sink.read_last_batch(spark).select(
                F.lit(pull_no).alias("pull_no"),
                "messageId",
                "data",
                "publishTime",
                F.lit(n_pulled).cast("bigint").alias("n_pulled"),
                F.lit(cursor.backlog()).cast("bigint").alias("n_left"),
            )
        )
    return reduce(DataFrame.union, pulls)


TWO_PULLS_SQL = f"""
    SELECT (place // 100 + 1)::INT AS pull_no, messageId, data, publishTime,
           count(*) OVER (PARTITION BY pull_no) AS n_pulled,
           greatest(total - 100 * pull_no, 0) AS n_left
    FROM {NUMBERED_INBOX} WHERE place < 200"""


def handle_each_message(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Call a handler that records one line per inbox message.

    The handler runs on the executors, and a batch is acknowledged only after the handler has
    returned for all of its messages. Returns the recorded lines.
    """
    backlog = create_inbox_backlog(spark, data_dir, folder)
    consumer = backlog.consumer()
    recorder = LineRecorder(backlog.path("lines"))
    consumer.handle_each(backlog.stream(consumer), recorder, time_limit_s=None)
    return recorder.read(spark)


MESSAGE_LINES_SQL = (
    f"SELECT messageId, 'Data : ' || data AS line FROM ({INBOX_ENVELOPES_SQL})"
)


def _format_decodable_line(message: Row) -> str:
    if REPLACEMENT_CHARACTER in message.data:
        raise ValueError("the text is damaged")
    return data_line(message)


def _format_non_empty_line(message: Row) -> str:
    if not message.data:
        raise ValueError("the text is empty")
    return _format_decodable_line(message)


def ack_each_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process inbox messages individually, then retry failures with a more lenient handler.

    The first handler rejects empty and undecodable payloads; the second rejects only undecodable
    ones. Returns each message's number of attempts and, if one succeeded, its run number and output
    line. ``waiting`` is true if the message is still in the subscription's backlog.
    """
    backlog = create_inbox_backlog(spark, data_dir)
    call_logs = []
    for run_no, formatter in enumerate(
        (_format_non_empty_line, _format_decodable_line), start=1
    ):
        recorder = LineRecorder(backlog.path(f"calls-{run_no}"), formatter)
        handle_messages(
            spark, backlog.subscription, recorder, backlog.pull_size(DEFAULT_BATCHES)
        )
        call_logs.append(recorder.read(spark).withColumn("run_no", F.lit(run_no)))
    outcomes = (
        reduce(DataFrame.union, call_logs)
        .groupBy("messageId")
        .agg(
            F.size(F.collect_set("run_no")).alias("n_runs"),
            F.count("line").cast("int").alias("n_handled"),
            F.max(F.when(F.col("line").isNotNull(), F.col("run_no"))).alias("run_no"),
            F.max("line").alias("line"),
        )
    )
    unacked = read_backlog(spark, backlog.subscription)
    unacked_flags = unacked.select(
        F.col("message_id").alias("messageId"), F.lit(True).alias("waiting")
    )
    return outcomes.join(unacked_flags, "messageId", "left").fillna(False, "waiting")


HANDLING_OUTCOMES_SQL = f"""
    SELECT messageId, if(damaged OR data = '', 2, 1) AS n_runs, if(damaged, 0, 1) AS n_handled,
           if(damaged, NULL, n_runs) AS run_no, if(damaged, NULL, 'Data : ' || data) AS line,
           damaged AS waiting
    FROM (SELECT *, contains(data, chr(65533)) AS damaged FROM ({INBOX_ENVELOPES_SQL}))"""


def load_on_schedule(
    workspace: JobWorkspace, input_batches: Sequence[DataFrame]
) -> DataFrame:
    """Incrementally load a subscription into a table in scheduled runs as new messages arrive.

    The first of ``input_batches`` is published before run 1. Each later batch is published during
    the run before the one that loads it, and a final run finds no new messages. Each row includes
    the run that wrote it and the first run after which it was acknowledged.
    """
    backlog = workspace.subscribe("loads")
    topic = topic_name("loads")
    sink = AppendTable(workspace.path("loaded"))
    ack_run_exprs = []
    pending_batches = (
        batch.withColumn("topic_name", F.lit(topic)) for batch in input_batches
    )

    def publish_next_batch() -> None:
        for batch in islice(pending_batches, 1):
            import_messages(workspace.broker, batch)

    publish_next_batch()
    for run_no in range(1, len(input_batches) + 2):
        consumer = workspace.consumer()
        messages = backlog.stream(consumer, only_waiting=True).withColumn(
            "run_no", F.lit(run_no)
        )
        with consumer.running(messages.writeStream.foreachBatch(sink.write)) as query:
            publish_next_batch()
            query.processAllAvailable()
        unacked_starts = [
            positions.start for positions in backlog.subscription.unacknowledged()
        ]
        first_unacked = min(unacked_starts, default=backlog.subscription.head())
        ack_run_exprs.append(F.when(F.col("position") < first_unacked, run_no))
    acks = read_positioned(workspace.spark, workspace.broker, [topic]).select(
        F.col("message_id").alias("messageId"),
        F.coalesce(*ack_run_exprs).alias("ack_run_no"),
    )
    return sink.read(workspace.spark).join(acks, "messageId", "left")


def catch_up_on_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox in three scheduled runs, each reading only messages available at its start.

    Messages from the inbox's last UTC day arrive during the first run, so the second loads them.
    """
    inbox = load_table(spark, data_dir, "inbox")
    day = utc_date(F.unix_seconds("publish_time"))
    is_late = day == F.lit(inbox.agg(F.max(day)).first()[0])
    return load_on_schedule(
        JobWorkspace.open(spark), [inbox.filter(~is_late), inbox.filter(is_late)]
    )


SCHEDULED_LOADS_SQL = f"""
    SELECT {ENVELOPE_SQL}, run_no, run_no AS ack_run_no
    FROM (SELECT *, if(day = max(day) OVER (), 2, 1) AS run_no
          FROM (SELECT *, {utc_date_sql("publish_time")} AS day FROM inbox))"""


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the inbox in five batches and report offsets, acknowledgements and backlog per batch.

    Message counts and timestamps come from the running query and ack counts from the subscription,
    so a mismatch means that a batch was written but not acknowledged.
    """
    backlog = create_ordered_backlog(spark, data_dir)
    consumer = backlog.consumer()
    recorder = ProgressRecorder(
        consumer, backlog.subscription, backlog.path("progress")
    )
    messages = recorder.observed(backlog.stream(consumer, batches=5, exactly=True))
    with recorder.listening(spark):
        consumer.drain(messages.writeStream.format("noop"))
    return recorder.report(spark)


BATCH_PROGRESS_SQL = f"""
    SELECT place // ((total + 4) // 5) AS batch_no, min(place) AS start_offset,
           max(place) + 1 AS end_offset, count(*) AS n_messages, count(*) AS n_acked,
           min(total - place - 1) AS n_left, max(publishTime) AS newest_publish_time
    FROM {NUMBERED_INBOX} GROUP BY ALL"""


def stream_while_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one query on an initially empty topic while publishing the outbox in three rounds.

    Rows are assigned to rounds by the eight-hour window of the UTC day in which they were created.
    The sink tags each message with the round in which it arrived.
    """
    backlog = JobWorkspace.open(spark).subscribe("live")
    consumer = backlog.consumer()
    sink = AppendTable(backlog.path("received"))
    outbox = load_table(spark, data_dir, "outbox")
    publish_round = floor_div(
        F.pmod(F.unix_seconds("created_at"), F.lit(DAY_S)), 8 * HOUR_S
    )
    round_no = 0

    def write_tagged_batch(batch: DataFrame, batch_no: int) -> None:
        sink.write(
            batch.select(F.lit(round_no).alias("round_no"), "messageId", "data"),
            batch_no,
        )

    messages = backlog.stream(consumer, expected_messages=outbox.count(), batches=1)
    with consumer.running(
        messages.writeStream.foreachBatch(write_tagged_batch)
    ) as query:
        while round_no < 3:
            bodies = deduplicate_outbox(outbox.filter(publish_round == round_no))
            publish(
                backlog.broker, text_messages(bodies, F.col("body"), topic_name("live"))
            )
            consumer.catch_up(query)
            round_no += 1
    return sink.read(spark)


BODIES_BY_ROUND_SQL = """
    SELECT (hour(timezone('UTC', created_at)) // 8)::INT AS round_no, body AS data
    FROM (SELECT DISTINCT * FROM outbox) WHERE body IS NOT NULL"""


def fan_out_to_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each topic to its subscriptions, starting from each subscription's creation time.

    Returns a delivery summary per subscription, with the remaining backlog in ``n_left``. Each
    topic is read once, regardless of how many subscriptions it has.
    """
    workspace = JobWorkspace.open(spark)
    broker = workspace.broker
    sink = AppendTable(workspace.path("received"))
    subscriptions, messages = load_tables(spark, data_dir, "subscriptions", "messages")
    stored = read_positioned(
        spark, broker, import_in_order(broker, messages, F.col("topic_name"))
    )

    def write_summary(delivered: DataFrame) -> None:
        summary = delivered.groupBy("subscription_name").agg(
            F.count("*").alias("n_messages"),
            F.min("publishTime").alias("first_publish_time"),
            F.max("publishTime").alias("last_publish_time"),
        )
        sink.write(summary, sink.n_batches)

    subscribe_all(broker, subscriptions, stored)
    drain_all(broker, subscriptions, lambda: stored, write_summary)
    names = subscriptions.select("subscription_name")
    totals = names.join(sink.read(spark), "subscription_name", "left").fillna(
        0, "n_messages"
    )
    return with_backlogs(broker, totals)


FAN_OUT_SQL = f"""
    SELECT subscription_name, count(message_id) AS n_messages,
           min({PUBLISH_SECONDS_SQL}) AS first_publish_time,
           max({PUBLISH_SECONDS_SQL}) AS last_publish_time, 0::BIGINT AS n_left
    FROM subscriptions s
    LEFT JOIN messages m ON s.topic_name = m.topic_name AND publish_time >= created_at
    GROUP BY subscription_name"""


def share_one_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox with two competing consumers, so that each message goes to one of them.

    Use this pattern to scale out a slow sink. ``consumer_no`` identifies the receiving query.
    """
    backlog = create_inbox_backlog(spark, data_dir)
    n_batches = 6
    consumers = {number: backlog.consumer(f"consumer-{number}") for number in (1, 2)}
    sinks = {
        number: AppendTable(backlog.path(f"received-{number}")) for number in consumers
    }
    # Pull once per consumer before starting either query, so the slower one is not starved.
    for consumer in consumers.values():
        backlog.subscription.pull(consumer.consumer_id, backlog.pull_size(n_batches))
    with ExitStack() as stack:
        queries = []
        for number, consumer in consumers.items():
            messages = backlog.stream(consumer, n_batches).withColumn(
                "consumer_no", F.lit(number)
            )
            writer = messages.writeStream.foreachBatch(sinks[number].write)
            queries.append(stack.enter_context(consumer.running(writer)))
        for query in queries:
            query.processAllAvailable()
    return reduce(DataFrame.union, [sink.read(spark) for sink in sinks.values()])


def count_texts_across_topics(
    workspace: JobWorkspace, pulls_by_topic: Mapping[str, int]
) -> DataFrame:
    """Drain several topics in one query and count messages by topic (``origin``) and payload.

    ``pulls_by_topic`` maps each topic to its target number of pulls. The sources share a checkpoint
    but track offsets independently, so the query continues after one of them is exhausted.
    """
    consumer = workspace.consumer()
    streams = [
        workspace.subscribe(topic)
        .stream(consumer, n_pulls, columns=["data"])
        .select(F.lit(topic).alias("origin"), "data")
        for topic, n_pulls in pulls_by_topic.items()
    ]
    payloads = consumer.drain_to_parquet(
        reduce(DataFrame.union, streams), workspace.path("received")
    )
    counts = payloads.groupBy("origin", "data").agg(F.count("*").alias("n_messages"))
    return counts.withColumn("n_bytes", F.octet_length("data").cast("bigint"))


def rewind_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind a fully acknowledged inbox subscription by three days and replay its messages.

    Use this to reprocess data after a consumer bug. Messages keep their ids and publish times.
    """
    backlog = create_inbox_backlog(spark, data_dir, start=None)
    inbox = load_table(spark, data_dir, "inbox")
    (max_publish_seconds,) = inbox.agg(F.unix_seconds(F.max("publish_time"))).first()
    if max_publish_seconds is not None:
        rewind(spark, backlog.subscription, max_publish_seconds - 3 * DAY_S)
    return backlog.received()


LAST_THREE_DAYS_SQL = f"""
    SELECT * FROM ({INBOX_ENVELOPES_SQL})
    QUALIFY publishTime >= max(publishTime) OVER () - 259200"""
