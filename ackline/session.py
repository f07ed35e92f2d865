"""SparkSession helpers and shared scratch storage for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Settings = Mapping[str, str | int]

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's default timestamp encoding is slower and lacks the statistics for row group skipping.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Thread-local property holding the path of the innermost ``temporary_workspace``.
WORKSPACE_PROPERTY = "ackline.workspace"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def prepare_for_events(spark: SparkSession) -> None:
    """Configure the session to allow duplicate keys in JSON objects, keeping the last value.

    Required for parsing payloads as events. Spark reads the setting at query execution time, so
    it must stay enabled. Jobs enable it themselves; operators never do.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one from the ``spark-submit`` configuration."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("ackline").getOrCreate()
    )


def create_local_session(
    cores: int = 8, memory: str = "4g", task_attempts: int = 1
) -> SparkSession:
    """Create a local-mode session sized for ``cores`` concurrent tasks."""
    return (
        SparkSession.builder.master(f"local[{cores},{task_attempts}]")
        .appName("ackline")
        .config("spark.driver.memory", memory)
        .config(SHUFFLE_PARTITIONS_SETTING, cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config(ALLOW_DUPLICATE_KEYS_SETTING, "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Settings, overrule: bool = True
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    previous = {
        key: value for key, value in current.items() if overrule or value is None
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def using_defaults(spark: SparkSession, defaults: Settings) -> AbstractContextManager:
    """Temporarily apply ``defaults`` for keys that are not already set on the session."""
    return using_settings(spark, defaults, overrule=False)


def require_unambiguous_path(spark: SparkSession, location: str) -> None:
    """Reject a schemeless path that Spark and the journals resolve to different file systems."""
    if not urlsplit(location).scheme:
        default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        if urlsplit(default_fs).scheme != "file":
            raise ValueError(
                f"give {location} as a full URI: Spark would look for it on {default_fs}"
            )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str, **options: str
) -> DataFrame:
    """Read Parquet files or directories, with one listing task per core instead of one per path."""
    with using_defaults(
        spark, {LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.schema(schema).options(**options).parquet(*locations)


def write_parquet(df: DataFrame, location: str, **options: object) -> None:
    """Write Parquet with ``DataFrameWriter.save`` options. By default the path must not exist."""
    require_unambiguous_path(df.sparkSession, location)
    with using_defaults(df.sparkSession, PARQUET_DEFAULTS):
        df.write.save(location, "parquet", **options)


def workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ackline-"))
    parent_dir = sc.getLocalProperty(WORKSPACE_PROPERTY) or sc.getCheckpointDir()
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Store this thread's scratch tables in a temporary directory that is deleted on exit.

    Results that depend on those tables must be written elsewhere before the block ends.
    """
    sc = spark.sparkContext
    temp_dir = workspace(spark, "temporary")
    previous_dir = sc.getLocalProperty(WORKSPACE_PROPERTY)
    sc.setLocalProperty(WORKSPACE_PROPERTY, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(WORKSPACE_PROPERTY, previous_dir)
        path = sc._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result has no lineage, survives executor loss and gives the optimizer its actual size.
    """
    spark = df.sparkSession
    location = workspace(spark, "rows")
    write_parquet(df, location)
    return read_parquet(spark, df.schema, location)
