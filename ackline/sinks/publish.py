"""Publish DataFrames to topics.

Executors write the messages as Parquet, for any number of topics in one job. The files are then
committed atomically per topic, so readers see either all of a topic's new messages or none.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ackline.broker import Broker, Subscription, Topic
from ackline.broker.topic import MESSAGE_SCHEMA, SMALL_ROW_GROUP_OPTIONS
from ackline.session import read_parquet, write_parquet
from ackline.sinks.writers import BatchWriter, get_writer_id
from ackline.sources.segments import count_rows, topic_and_rows

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("topic_name", "message_id", "payload", "publish_time")

# Above this file count, Parquet footers are read on executors instead of the driver.
MAX_FOOTERS_WITHOUT_A_JOB = 128
PARALLEL_COMMITS = 16

# Maps each topic to the (uri, row count) of files that are written but not yet committed.
StagedFiles = dict[str, list[tuple[str, int]]]


def text_messages(df: DataFrame, text: Column, topic: Column | str) -> DataFrame:
    """Build one message per row with ``text`` as UTF-8. ``topic`` is a topic name or a column."""
    return df.select(
        F.lit(topic).alias("topic_name"), text.cast("binary").alias("payload")
    )


def publish(
    broker: Broker, messages: DataFrame, writer: str | None = None, batch_no: int = 0
) -> dict[str, int]:
    """Publish ``messages`` and return the number added to each topic.

    ``messages`` requires ``topic_name`` and ``payload`` columns; ``ordering_key`` and
    ``attributes`` are optional. Each message is assigned an ID and the current timestamp. With a
    ``writer``, retrying a ``batch_no`` is idempotent: topics that already committed it add nothing.
    """
    return commit_staged_files(
        broker, stage_messages(broker, messages), writer, batch_no
    )


def publisher(broker: Broker) -> BatchWriter:
    """Return a ``foreachBatch`` function that publishes each micro-batch exactly once."""
    return lambda batch_df, batch_no: publish(
        broker, batch_df, get_writer_id(batch_df), batch_no
    )


def stage_messages(broker: Broker, messages: DataFrame) -> StagedFiles:
    """Assign IDs and publish times, then write files that readers cannot see until committed."""
    message_id = F.concat(
        F.monotonically_increasing_id(), F.lit(f"-{uuid.uuid4().hex}")
    )
    metadata_columns = {"message_id": message_id, "publish_time": F.current_timestamp()}
    return _write(broker, _to_storage_schema(messages.withColumns(metadata_columns)))


def commit_staged_files(
    broker: Broker, staged: StagedFiles, writer: str | None = None, batch_no: int = 0
) -> dict[str, int]:
    """Append staged files to their topics and return the number of messages added to each."""

    def commit_topic(name: str) -> int:
        return broker.topic(name).append(staged[name], writer, batch_no)

    with ThreadPoolExecutor(PARALLEL_COMMITS) as pool:
        counts = dict(zip(staged, pool.map(commit_topic, staged), strict=True))
    log.info("published %d messages to %d topics", sum(counts.values()), len(counts))
    return counts


def import_messages(
    broker: Broker, messages: DataFrame, writer: str | None = None, batch_no: int = 0
) -> dict[str, int]:
    """Like ``publish``, but preserve the existing ``message_id`` and ``publish_time``.

    Rebalancing coalesces a low-volume topic into one file and splits a skewed one into several.
    """
    df = _to_storage_schema(messages).hint("rebalance", "folder")
    return commit_staged_files(broker, _write(broker, df), writer, batch_no)


def import_in_order(
    broker: Broker, messages: DataFrame, topic: Column | str
) -> dict[str, int]:
    """Import messages sorted by their existing ``publish_time``, then ``message_id``.

    ``topic`` is a topic name or a column. Range partitioning spreads the write for a high-volume
    topic across many tasks.
    """
    sort_keys = ("folder", "publish_time", "message_id")
    df = _to_storage_schema(messages.withColumn("topic_name", F.lit(topic)))
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return commit_staged_files(broker, _write(broker, df))


def attach_files(
    topic: Topic, table: DataFrame, writer: str | None = None, batch_no: int = 0
) -> int:
    """Register the Parquet files backing an unfiltered ``table`` of messages with a topic.

    No data is copied or scanned: the messages keep their IDs, timestamps and stored order, and the
    files must stay in place. ``writer`` and ``batch_no`` work as in ``publish``; without a
    writer, files already registered with the topic are skipped.
    """
    existing_uris = set() if writer else {segment.uri for segment in topic.segments()}
    uris = [uri for uri in _list_file_uris(table) if uri not in existing_uris]
    files = _describe_files(table.sparkSession, uris, count_rows, "long")
    return topic.append(
        [(uri, n_rows) for uri, n_rows in files if n_rows], writer, batch_no
    )


def write_requeue_files(
    subscription: Subscription, messages: DataFrame
) -> list[tuple[str, int]]:
    """Write stored messages for requeueing and return ``(uri, row count)`` per non-empty file."""
    spark = messages.sparkSession
    location = f"{subscription.root}/segments/{uuid.uuid4().hex}"
    columns = StructType.fromDDL(MESSAGE_SCHEMA).names
    write_parquet(messages.select(columns), location, **SMALL_ROW_GROUP_OPTIONS)
    uris = _list_file_uris(read_parquet(spark, MESSAGE_SCHEMA, location))
    return [
        file for file in _describe_files(spark, uris, count_rows, "long") if file[1]
    ]


def _to_storage_schema(messages: DataFrame) -> DataFrame:
    """Cast to the storage schema and add the partition column. Null required fields fail writes."""
    fields = [
        (F.col(field.name) if field.name in messages.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(MESSAGE_SCHEMA)
    ]
    null_column = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS]
    )
    validation_error = F.raise_error(
        F.concat(F.lit("every message needs a "), null_column)
    )
    folder = F.when(null_column.isNull(), F.md5("topic_name")).otherwise(
        validation_error
    )
    return messages.select(folder.alias("folder"), "topic_name", *fields)


def _write(broker: Broker, df: DataFrame) -> StagedFiles:
    spark = df.sparkSession
    location = broker.new_segment_folder()
    write_parquet(df, location, partitionBy="folder", **SMALL_ROW_GROUP_OPTIONS)
    uris = _list_file_uris(read_parquet(spark, df.schema, location))
    staged: StagedFiles = defaultdict(list)
    for uri, (name, n_rows) in _describe_files(
        spark, uris, topic_and_rows, "name string, n long"
    ):
        staged[name].append((uri, n_rows))
    return dict(staged)


def _list_file_uris(table: DataFrame) -> list[str]:
    """List file URIs in write order, normalized to match scans: file:/path without a host."""
    uris = [re.sub(r"^(\w+):///", r"\1:/", uri) for uri in table.inputFiles()]
    return sorted(uris, key=_natural_sort_key)


def _describe_files[Facts](
    spark: SparkSession,
    uris: list[str],
    describe: Callable[[str], Facts],
    facts_type: str,
) -> list[tuple[str, Facts]]:
    """Return each file URI paired with the metadata that ``describe`` reads from it."""
    if len(uris) <= MAX_FOOTERS_WITHOUT_A_JOB:
        return [(uri, describe(uri)) for uri in uris]
    metadata_col = F.udf(lambda uri: describe(uri), facts_type)("value")
    metadata = dict(
        spark.createDataFrame(uris, "string").select("value", metadata_col).collect()
    )
    return [(uri, metadata[uri]) for uri in uris]


def _natural_sort_key(uri: str) -> list[str | int]:
    """Return a key that sorts digits numerically, so part-99999 comes before part-100000."""
    return [
        int(part) if i % 2 else part
        for i, part in enumerate(re.split(r"([0-9]+)", uri))
    ]
