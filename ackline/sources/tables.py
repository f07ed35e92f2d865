"""Readers for the exported message queue and consumer tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ackline.broker.topic import MESSAGE_SCHEMA, SMALL_ROW_GROUP_OPTIONS
from ackline.session import workspace, write_parquet

FILES_PER_CORE = 8

SCHEMAS = {
    "topics": "topic_name string, project_id string, team string, retention_s int",
    "subscriptions": (
        "subscription_name string, project_id string, topic_name string, created_at timestamp, "
        "ack_deadline_s int, max_attempts int, dead_letter_topic string"
    ),
    "inbox": MESSAGE_SCHEMA,
    "outbox": (
        "outbox_id bigint, topic_name string, body string, producer string, created_at timestamp"
    ),
    "messages": f"topic_name string, {MESSAGE_SCHEMA}",
    "deliveries": (
        "ack_id string, pull_id bigint, pull_index int, subscription_name string, "
        "message_id string, payload binary, publish_time timestamp, ordering_key string, "
        "received_at timestamp"
    ),
    "pulls": (
        "pull_id bigint, run_id bigint, batch_no bigint, subscription_name string, "
        "max_messages int, requested_at timestamp, status string"
    ),
    "ack_requests": (
        "request_id bigint, run_id bigint, subscription_name string, ack_ids array<string>, "
        "sent_at timestamp, status string"
    ),
    "consumer_runs": (
        "run_id bigint, source_name string, "
        "source_options array<struct<opt_key string, opt_value string>>, user_schema string, "
        "query_name string, checkpoint_dir string, trigger_ms int, started_at timestamp, "
        "ended_at timestamp"
    ),
    "offset_log": (
        "run_id bigint, batch_no bigint, checkpoint_dir string, offset_json string, "
        "planned_at timestamp, committed_at timestamp"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``, or infer the schema if it has no entry."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str, min_batches: int = 1
) -> DataFrame:
    """Read a table in place as a file stream, selecting ``columns`` (all by default).

    Each micro-batch reads a few files per core, or fewer if needed to reach ``min_batches``. A file
    cannot span batches, so a table with fewer files than that is first rewritten as smaller files.
    """
    df = load_table(spark, data_dir, name)
    df = df.select(*(columns or df.columns))
    # Use a glob: file streams require a directory or a pattern, and the table may be a single file.
    location = f"{data_dir}/{{{name}.parquet}}"
    n_files = len(df.inputFiles())
    if n_files < min_batches:
        location = workspace(spark, name)
        rows_per_file = ceil(df.count() / min_batches)
        write_parquet(
            df, location, maxRecordsPerFile=rows_per_file, **SMALL_ROW_GROUP_OPTIONS
        )
        n_files = len(spark.read.schema(df.schema).parquet(location).inputFiles())
    files_per_batch = min(
        n_files // min_batches, FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", max(files_per_batch, 1)).parquet(
        location
    )
