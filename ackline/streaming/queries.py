"""Helpers for configuring and starting streaming queries."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ackline.session import SHUFFLE_PARTITIONS_SETTING, using_defaults, using_settings

# Keep state off-heap in RocksDB. Changelog checkpointing uploads only each batch's changes, and
# disabling row count tracking avoids a key lookup before every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On mounted filesystems, the default checkpoint file manager spawns several processes per rename.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query, applying this module's defaults to any settings the session has not set.

    A query copies the session config at startup, so the config is restored afterwards. Spark
    commits one state store per shuffle partition in every batch; use ``state_partitions`` to give
    a query with little state fewer partitions than the session needs for large shuffles.
    """
    defaults = STATE_STORE_DEFAULTS | (
        MOUNTED_FOLDER_DEFAULTS if checkpoint.startswith("file:") else {}
    )
    overrides = (
        {SHUFFLE_PARTITIONS_SETTING: state_partitions} if state_partitions else {}
    )
    with _query_start_lock, using_defaults(spark, defaults), using_settings(
        spark, overrides
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Run a query over file streams until it has processed all currently available files."""
    query = start_query(
        spark, writer.trigger(availableNow=True), checkpoint, state_partitions
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
