"""Date-partitioned long-term message storage with small-file compaction."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ackline.functions.clock import utc_date
from ackline.journal import Journal, resolve_location
from ackline.session import (
    materialize,
    read_parquet,
    get_shuffle_partitions,
    write_parquet,
)
from ackline.sinks.tables import DEFAULT_GRACE_S
from ackline.sinks.writers import (
    get_writer_id,
    is_duplicate_batch,
    get_updated_writer_batches,
)

PARTITION_BY_DAY = ("publish_date",)
PARTITION_BY_TOPIC_AND_DAY = ("topic", "publish_date")

DEFAULT_FILE_BYTES = 128 * 2**20
EMPTY_STATE = {"generations": 0, "unfinished": [], "compacted": {}, "writers": {}}
PARALLEL_LISTINGS = 32


class SupersededGeneration(NamedTuple):
    """A directory holding one ``generation`` of a day, and the generation that supersedes it."""

    folder: str
    generation: int
    successor: int


class Archive:
    """Stores messages, with all columns, under ``data/[topic=*/]publish_date=*/generation=*``.

    Each batch write or compaction creates one generation. The journal tracks the committed
    generations and the minimum live generation of each compacted day, so readers see either a
    day's old files or its new ones, never both. Superseded files are retained for in-flight
    readers; see ``expire`` and ``replaced_folders``. Concurrent writers are not supported.
    """

    def __init__(
        self, location: str, folders: Sequence[str] = PARTITION_BY_TOPIC_AND_DAY
    ) -> None:
        """Open an archive. ``folders`` sets the partition columns if the archive is new."""
        self._data = f"{location}/data"
        self._journal = Journal(f"{location}/journal")
        self._folders = (self._journal.latest() or {}).get("folders", list(folders))
        self._finished_at: dict[int, float] = {}

    def write(self, batch: DataFrame, batch_no: int) -> None:
        """Append a batch with about one file per partition, splitting large ones across tasks."""
        n_tasks = get_shuffle_partitions(batch.sparkSession)
        df = self._with_folders(batch).repartitionByRange(
            n_tasks, *self._folders, "message_id"
        )
        self.write_unshuffled(df, batch_no)

    def write_unshuffled(self, batch: DataFrame, batch_no: int) -> None:
        """Append a batch without a shuffle. Each task writes one file per partition it touches."""
        state = self._journal.latest()
        writer_id = get_writer_id(batch)
        if not is_duplicate_batch(state, writer_id, batch_no):
            writers = get_updated_writer_batches(state, writer_id, batch_no)
            self._write_generation(
                self._with_folders(batch), replaced_days=(), writers=writers
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all archived messages with their ``publish_date``, never listing superseded files."""
        state = self._journal.latest()
        if state is None or "schema" not in state:
            raise LookupError(f"nothing has been archived in {self._data} yet")
        live, superseded = self._sort_folders(state["compacted"])
        paths = [self._data + folder for folder in live] if superseded else [self._data]
        schema = StructType.fromJson(state["schema"])
        messages = read_parquet(spark, schema, *paths, basePath=self._data)
        return messages.filter(_is_current_generation(state)).drop("generation")

    def folder_sizes(self, spark: SparkSession) -> DataFrame:
        """Return ``n_files`` and ``stored_bytes`` for the live files in each partition."""
        return (
            self.read(spark)
            .select(*self._folders, "_metadata.file_path", "_metadata.file_size")
            .distinct()
            .groupBy(*self._folders)
            .agg(
                F.count("*").alias("n_files"), F.sum("file_size").alias("stored_bytes")
            )
        )

    def compact(
        self, spark: SparkSession, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> list[str]:
        """Compact and return the days with too many files for the target size ``file_bytes``."""
        n_target = F.least(F.ceil(F.col("stored_bytes") / file_bytes), "n_files")
        is_fragmented = F.max(F.col("n_files") > n_target).over(
            Window.partitionBy("publish_date")
        )
        targets = materialize(
            self.folder_sizes(spark)
            .select(
                *self._folders,
                n_target.alias("n_wanted"),
                is_fragmented.alias("fragmented"),
            )
            .filter("fragmented")
        )
        files_per_day = dict(targets.groupBy("publish_date").sum("n_wanted").collect())
        days = sorted(day.isoformat() for day in files_per_day)
        if days:
            # Give a partition's output files consecutive task IDs so none collide and get merged.
            task_id = F.hash(*self._folders) + F.pmod(
                F.xxhash64("message_id"), "n_wanted"
            )
            n_tasks = sum(files_per_day.values())
            messages = self.read(spark)
            df = (
                messages.filter(F.col("publish_date").isin(*files_per_day))
                .join(targets, self._folders)
                .repartitionById(n_tasks, F.pmod(task_id, F.lit(n_tasks)).cast("int"))
            )
            self._write_generation(df.select(*messages.columns), replaced_days=days)
        return days

    def expire(self, grace_s: float = DEFAULT_GRACE_S) -> int:
        """Delete directories this instance wrote and then superseded at least ``grace_s`` ago.

        Returns the count. Other runs' data is never deleted, only listed by ``replaced_folders``.
        """
        fs, data_path = resolve_location(self._data)
        cutoff = time.monotonic() - grace_s
        past_grace = {
            gen
            for gen, finished_at in self._finished_at.items()
            if finished_at <= cutoff
        }
        expired = [
            folder
            for folder, generation, successor in self._replaced()
            if generation in self._finished_at and successor in past_grace
        ]
        for folder in expired:
            fs.delete_dir(data_path + folder)
        return len(expired)

    def replaced_folders(self) -> list[str]:
        """List the superseded directories. Without them, the data can be read as plain Parquet."""
        return sorted(self._data + folder for folder, _, _ in self._replaced())

    def _replaced(self) -> list[SupersededGeneration]:
        return self._sort_folders((self._journal.latest() or EMPTY_STATE)["compacted"])[
            1
        ]

    def _sort_folders(
        self, compacted: Mapping[str, int]
    ) -> tuple[list[str], list[SupersededGeneration]]:
        """Split data directories into live and superseded, descending only into compacted days."""
        days = [""]
        for _ in self._folders if compacted else ():
            days = self._subfolders(days)
        is_compacted = {
            day: _parse_partition_value(day, "publish_date") in compacted
            for day in days
        }
        live = [day for day in days if not is_compacted[day]]
        superseded = []
        for folder in self._subfolders([day for day in days if is_compacted[day]]):
            generation = int(_parse_partition_value(folder, "generation"))
            successor = compacted[_parse_partition_value(folder, "publish_date")]
            if generation < successor:
                superseded.append(SupersededGeneration(folder, generation, successor))
            else:
                live.append(folder)
        return live, superseded

    def _subfolders(self, folders: Sequence[str]) -> list[str]:
        """List the direct ``column=value`` children of ``folders``, relative to the data root."""
        fs, data_path = resolve_location(self._data)

        def list_subdirs(folder: str) -> list[str]:
            entries = fs.get_file_info(
                FileSelector(data_path + folder, allow_not_found=True)
            )
            return [
                f"{folder}/{entry.base_name}"
                for entry in entries
                if "=" in entry.base_name
            ]

        with ThreadPoolExecutor(PARALLEL_LISTINGS) as pool:
            return [
                subdir
                for subdirs in pool.map(list_subdirs, folders)
                for subdir in subdirs
            ]

    def _with_folders(self, messages: DataFrame) -> DataFrame:
        """Add the partition columns. ``topic`` is path-safe; ``topic_name`` keeps the exact name."""
        encoded_topic = F.url_encode(F.substring_index("topic_name", "/", -1)).substr(
            1, 60
        )
        partition_values = {
            "topic": F.concat_ws("-", encoded_topic, F.crc32("topic_name")),
            "publish_date": utc_date(F.unix_seconds("publish_time")),
        }
        return messages.withColumns(
            {name: partition_values[name] for name in self._folders}
        )

    def _write_generation(
        self, df: DataFrame, replaced_days: Sequence[str], **metadata: object
    ) -> None:
        def begin_generation(state: dict | None) -> dict:
            state = state or EMPTY_STATE
            unfinished = [*state["unfinished"], state["generations"]]
            return {
                **state,
                "generations": state["generations"] + 1,
                "unfinished": unfinished,
            }

        def commit_generation(state: dict) -> dict:
            return {
                **state,
                **metadata,
                "folders": self._folders,
                "schema": df.schema.jsonValue(),
                "unfinished": [gen for gen in state["unfinished"] if gen != generation],
                "compacted": {
                    **state["compacted"],
                    **dict.fromkeys(replaced_days, generation),
                },
            }

        generation = self._journal.advance(begin_generation)["generations"] - 1
        df = df.withColumn("generation", F.lit(generation))
        write_parquet(
            df, self._data, mode="append", partitionBy=[*self._folders, "generation"]
        )
        self._journal.advance(commit_generation)
        self._finished_at[generation] = time.monotonic()


def _parse_partition_value(folder: str, column: str) -> str:
    """Extract a partition column's value from a path, or return an empty string if absent."""
    return folder.partition(f"/{column}=")[2].partition("/")[0]


def _is_current_generation(state: dict) -> Column:
    """Build a filter for live generations on partition columns only, enabling partition pruning."""
    generation = F.col("generation")
    is_committed = (generation < state["generations"]) & ~generation.isin(
        state["unfinished"]
    )
    if not state["compacted"]:
        return is_committed
    min_by_day = F.create_map(
        *[F.lit(item) for pair in state["compacted"].items() for item in pair]
    )
    min_generation = F.try_element_at(min_by_day, F.col("publish_date").cast("string"))
    return is_committed & (generation >= F.coalesce(min_generation, F.lit(0)))
