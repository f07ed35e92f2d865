"""Batch reads of topics using Spark's native Parquet scan. Reads never acknowledge messages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from hashlib import md5
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.broker import Broker, Segment, Subscription
from ackline.broker.topic import MESSAGE_SCHEMA
from ackline.session import read_parquet

# Maximum number of files per broadcast listing used to compute positions (about 10 MB).
FILES_PER_LIST = 50_000


def read_topics(spark: SparkSession, broker: Broker, names: Iterable[str]) -> DataFrame:
    """Read all messages of the given topics, including ``topic_name``, using only Parquet scans.

    Published files already contain the topic name; for attached files it is added as a literal.
    """
    published, attached_dfs = [], []
    for name in names:
        partition_dir = f"/folder={md5(name.encode()).hexdigest()}/"
        attached = []
        for segment in broker.topic(name).segments():
            (published if partition_dir in segment.uri else attached).append(
                unquote(segment.uri)
            )
        if attached:
            messages = read_parquet(spark, MESSAGE_SCHEMA, *attached)
            attached_dfs.append(messages.select(F.lit(name).alias("topic_name"), "*"))
    published_df = read_parquet(
        spark, f"topic_name string, {MESSAGE_SCHEMA}", *published
    )
    return reduce(DataFrame.union, attached_dfs, published_df)


def read_positioned(
    spark: SparkSession, broker: Broker, names: Iterable[str]
) -> DataFrame:
    """Like ``read_topics``, but include each message's ``position`` in its topic."""
    return _scan(
        spark,
        [(name, file) for name in names for file in broker.topic(name).segments()],
    )


def read_range(
    spark: SparkSession, subscription: Subscription, positions: range
) -> DataFrame:
    """Read a range of a subscription's messages with ``position``, opening only matching files."""
    messages = _scan(spark, [(None, file) for file in subscription.segments(positions)])
    in_range = F.col("position").between(positions.start, positions.stop - 1)
    return messages.filter(in_range).drop("topic_name")


def read_backlog(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Read a subscription's unacknowledged messages, including their ``position``."""
    ranges = subscription.unacknowledged() or [range(0)]
    return reduce(
        DataFrame.union, [read_range(spark, subscription, part) for part in ranges]
    )


def read_pulled_files(
    spark: SparkSession, pulls: Iterable[tuple[Subscription, range]]
) -> DataFrame:
    """Read all rows of the files that overlap ``pulls``, adding ``subscription_name``."""
    files = {
        (sub.name, file) for sub, positions in pulls for file in sub.segments(positions)
    }
    return _scan(spark, sorted(files)).withColumnRenamed(
        "topic_name", "subscription_name"
    )


def _scan(
    spark: SparkSession, files: Sequence[tuple[str | None, Segment]]
) -> DataFrame:
    groups = list(batched(files, FILES_PER_LIST)) or [()]
    return reduce(DataFrame.union, [_scan_file_group(spark, group) for group in groups])


def _scan_file_group(
    spark: SparkSession, files: Sequence[tuple[str | None, Segment]]
) -> DataFrame:
    file_listing = pa.table(
        {
            "topic_name": pa.array([name for name, _ in files], pa.string()),
            "uri": pa.array([file.uri for _, file in files], pa.string()),
            "start": pa.array([file.start for _, file in files], pa.int64()),
        }
    )
    df = read_parquet(
        spark, MESSAGE_SCHEMA, *sorted({unquote(file.uri) for _, file in files})
    )
    position = F.col("start") + F.col("row_index")
    return (
        df.select("*", F.col("_metadata.file_path").alias("uri"), "_metadata.row_index")
        .join(F.broadcast(spark.createDataFrame(file_listing)), "uri")
        .select("topic_name", position.alias("position"), *df.columns)
    )
