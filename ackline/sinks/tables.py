"""Parquet table sinks for streaming queries. Pass a table's ``write`` to ``foreachBatch``.

Every write goes to a new folder that becomes visible only once committed to the table's journal.
Readers never see a partial write, and no file is overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ackline.journal import Journal, resolve_location
from ackline.session import read_parquet, write_parquet
from ackline.sinks.writers import (
    get_writer_id,
    is_duplicate_batch,
    get_updated_writer_batches,
)

# A merge compacts a layer if it is at most this size, or if the newer layers combined are at
# least LAYER_GROWTH_FACTOR times as large.
SMALL_LAYER_BYTES = 8 * 2**20
LAYER_GROWTH_FACTOR = 4
# Journal records also list preceding batch folders, so readers open one record per this many.
FOLDERS_PER_RECORD = 200
# Retention period for replaced files, so that in-flight reads can finish.
DEFAULT_GRACE_S = 3600


class JournaledTable:
    """Base class for journal-backed tables. Concurrent writers are not supported."""

    def __init__(self, location: str) -> None:
        self.location = location
        self._journal = Journal(f"{location}/journal")

    @property
    def n_batches(self) -> int:
        """The number of committed batches."""
        return len(self._journal)

    def write(
        self, batch_df: DataFrame, batch_no: int, writer: str | None = None
    ) -> None:
        """Write a batch unless ``writer`` (default: the running query) already committed it."""
        version, writer = self.n_batches, writer or get_writer_id(batch_df)
        previous = self._journal[version - 1] if version else None
        if is_duplicate_batch(previous, writer, batch_no):
            return
        output_df, metadata = self._prepare(batch_df, previous)
        folder = f"data-{version:06d}-{uuid.uuid4().hex}"
        write_parquet(output_df, f"{self.location}/{folder}")
        n_bytes = _get_folder_size(f"{self.location}/{folder}")

        def build_commit_record(latest: dict | None) -> dict:
            if latest != previous:
                raise RuntimeError(
                    f"another writer changed {self.location} during this write"
                )
            return {
                **metadata,
                "folder": folder,
                "n_bytes": n_bytes,
                "schema": output_df.schema.jsonValue(),
                "writers": get_updated_writer_batches(previous, writer, batch_no),
            }

        self._committed(self._journal.advance(build_commit_record))

    def _committed(self, record: dict) -> None:
        """Hook called after a write is committed."""

    def _prepare(
        self, batch_df: DataFrame, previous: dict | None
    ) -> tuple[DataFrame, dict]:
        """Return the DataFrame to write and extra metadata for its journal record."""
        return batch_df, {}

    def _latest(self) -> dict:
        latest = self._journal.latest()
        if latest is None:
            raise LookupError(f"nothing has been written to {self.location} yet")
        return latest

    def _scan(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._latest()["schema"])
        return read_parquet(
            spark, schema, *[f"{self.location}/{folder}" for folder in folders]
        )


class AppendTable(JournaledTable):
    """Append-only table that stores each batch exactly once."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        folders, n_batches = [], self.n_batches
        while len(folders) < n_batches:
            folders += _get_recent_batch_folders(
                self._journal[n_batches - len(folders) - 1]
            )
        return self._scan(spark, reversed(folders))

    def read_batch(self, spark: SparkSession, number: int) -> DataFrame:
        """Read one batch by its zero-based index in commit order."""
        return self._scan(spark, [self._journal[number]["folder"]])

    def read_last_batch(self, spark: SparkSession) -> DataFrame:
        """Read the most recently committed batch."""
        return self._scan(spark, [self._latest()["folder"]])

    def _prepare(
        self, batch_df: DataFrame, previous: dict | None
    ) -> tuple[DataFrame, dict]:
        prev_folders = _get_recent_batch_folders(previous) if previous else []
        return batch_df, {
            "earlier": prev_folders if len(prev_folders) < FOLDERS_PER_RECORD else []
        }


class MergeTable(JournaledTable):
    """Table that aggregates all written rows with ``combine``, regardless of batch boundaries.

    ``combine`` is a grouped aggregation that can be reapplied to its own output, such as a sum,
    minimum or top row per key. Rewriting a large table for every small batch would take
    quadratic time, so a large table is stored in layers, and a batch is merged only with those
    that are cheap to rewrite. This keeps both the layer count and write amplification
    logarithmic; ``read`` merges the remaining layers.

    Layers that this instance wrote and later compacted are deleted after ``grace_s`` seconds, so
    a long-running stream does not accumulate files. Layers from other runs are never deleted.
    """

    def __init__(
        self,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
        grace_s: float = DEFAULT_GRACE_S,
    ) -> None:
        super().__init__(location)
        self._combine = combine
        self._grace_s = grace_s
        self._own_layers: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        layers = self._layers(self._latest())
        df = self._scan(spark, [folder for folder, _ in layers])
        return df if len(layers) == 1 else self._combine(df)

    def _prepare(
        self, batch_df: DataFrame, previous: dict | None
    ) -> tuple[DataFrame, dict]:
        layers = self._layers(previous) if previous else []
        n_retained = count_layers_to_keep([n_bytes for _, n_bytes in layers])
        if folders_to_compact := [folder for folder, _ in layers[n_retained:]]:
            batch_df = batch_df.unionByName(
                self._scan(batch_df.sparkSession, folders_to_compact)
            )
        return self._combine(batch_df), {"below": layers[:n_retained]}

    def _committed(self, record: dict) -> None:
        now = time.monotonic()
        active_folders = {folder for folder, _ in self._layers(record)}
        self._replaced_at |= dict.fromkeys(self._own_layers - active_folders, now)
        self._own_layers = (self._own_layers & active_folders) | {record["folder"]}
        for folder, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= self._grace_s:
                del self._replaced_at[folder]
                fs, path = resolve_location(f"{self.location}/{folder}")
                fs.delete_dir(path)

    @staticmethod
    def _layers(record: dict) -> list[tuple[str, int]]:
        """Return ``(folder, size in bytes)`` for each active layer, oldest first."""
        return [*record["below"], (record["folder"], record["n_bytes"])]


class UpsertTable(MergeTable):
    """Table that keeps the latest row per key, for aggregations in update output mode."""

    def __init__(
        self, location: str, keys: Sequence[str], grace_s: float = DEFAULT_GRACE_S
    ) -> None:
        super().__init__(location, self._newest, grace_s)
        self._keys = keys

    def write(
        self, batch_df: DataFrame, batch_no: int, writer: str | None = None
    ) -> None:
        """Upsert a batch, inserting rows for new keys and replacing rows for existing keys."""
        super().write(
            batch_df.withColumn("_version", F.lit(self.n_batches)), batch_no, writer
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest row for each key."""
        return super().read(spark).drop("_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._keys]
        return df.groupBy(*self._keys).agg(
            *[F.max_by(c, "_version").alias(c) for c in value_cols]
        )


def count_layers_to_keep(sizes: Sequence[int]) -> int:
    """Return how many layers the next merge leaves unchanged, given their sizes oldest first."""
    for index, size in enumerate(sizes):
        if size <= max(
            SMALL_LAYER_BYTES, sum(sizes[index + 1 :]) / LAYER_GROWTH_FACTOR
        ):
            return index
    return len(sizes)


def _get_recent_batch_folders(record: dict) -> list[str]:
    """Return a record's batch folder and the preceding folders it lists, newest first."""
    return [record["folder"], *record.get("earlier", [])]


def _get_folder_size(location: str) -> int:
    fs, folder = resolve_location(location)
    return sum(file.size or 0 for file in fs.get_file_info(FileSelector(folder)))
