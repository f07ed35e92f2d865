"""Lookup tables from 64-bit hashes to integer rows, as sorted arrays in memory-mapped Arrow files.

A table has one file per shard. An offset index (``directory``) records where each hash bucket
starts in the sorted array, so lookups touch few pages and the bucket bits need not be stored.
Value rows have low cardinality, so they are dictionary-encoded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ackline.journal import resolve_location
from ackline.llm.words import lengths_to_bounds, combine_hashes, mix64, find_run_starts

# A bucket (hash range) holds 8 to 16 entries on average. With 32-bit keys, the false positive rate
# is therefore at most 1 in 250 million, regardless of table size.
ENTRIES_PER_RANGE_BITS = 4
# Operating systems limit the number of memory mappings per process.
MAX_MAPPED_SHARDS = 8192
# URI schemes of locations that a worker can memory-map directly.
MOUNTED_SCHEMES = ("", "file")


@dataclass(frozen=True)
class Shard:
    """One shard of a hash table, stored as a single file."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, values: Sequence[np.ndarray], key_type: type
    ) -> Shard:
        """Build a shard from ascending, distinct hashes. Missing hashes map to all-zero row 0."""
        bucket_bits = max(len(hashes).bit_length() - ENTRIES_PER_RANGE_BITS, 1)
        buckets, keys = _split(hashes, bucket_bits, key_type)
        row_hashes = combine_hashes(
            *[mix64(column.astype(np.uint64)) for column in values]
        )
        codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy() + 1
        code_counts = np.bincount(codes, minlength=1)
        index_by_code = np.zeros(len(code_counts), np.int64)
        index_by_code[codes] = np.arange(len(codes))
        rows = np.zeros((len(code_counts), len(values)), np.int64)
        rows[1:] = np.column_stack([column[index_by_code[1:]] for column in values])
        bucket_offsets = lengths_to_bounds(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(np.int32)
        return cls(
            bucket_offsets,
            keys,
            downcast_integers(codes),
            downcast_integers(rows.ravel()),
            downcast_integers(code_counts),
        )

    @classmethod
    def read(cls, location: str) -> Shard:
        """Memory-map a mounted shard file, or load a remote one."""
        filesystem, path = resolve_location(location)
        open_file = (
            pa.memory_map if _is_mounted(location) else filesystem.open_input_file
        )
        with open_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls(*[batch[field.name].values.to_numpy() for field in fields(cls)])

    def write(self, location: str) -> None:
        """Write the shard atomically, so duplicate task attempts are safe."""
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(a)], a) for a in vars(self).values()
        ]
        batch = pa.record_batch(list_arrays, list(vars(self)))
        filesystem, path = resolve_location(location)
        filesystem.create_dir(path.rpartition("/")[0])
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(staging_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(staging_path, path)

    @property
    def value_rows(self) -> np.ndarray:
        """The distinct value rows; ``uses`` holds the number of entries referencing each."""
        return self.rows.reshape(len(self.uses), -1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, using binary search within its bucket."""
        codes = np.zeros(len(hashes), np.int64)
        if len(self.keys):
            buckets, keys = _split(
                hashes, len(self.directory).bit_length() - 1, self.keys.dtype
            )
            first = self.directory[buckets]
            last = self.directory[buckets + 1] - 1
            positions = np.minimum(first, last).astype(np.int64)
            for power in reversed(range(int((last - positions).max()).bit_length())):
                probes = np.minimum(positions + (1 << power), last)
                positions = np.where(self.keys[probes] <= keys, probes, positions)
            codes = np.where(
                (first <= last) & (self.keys[positions] == keys),
                self.codes[positions],
                0,
            )
        return self.value_rows.take(codes, axis=0)


@dataclass(frozen=True)
class TableLocation:
    """A table's storage location. The basename of ``folder`` is unique within an application."""

    folder: str
    n_shards: int
    n_values: int

    def file(self, shard: int) -> str:
        """Return the location of a shard file."""
        return f"{self.folder}/{shard:07d}.arrow"

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the completed table to each executor once, unless its folder is mounted."""
        if not _is_mounted(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)

    def open(self) -> HashTable:
        """Open the table for lookups within a task. Call ``distribute`` first."""
        if _is_mounted(self.folder):
            return HashTable(self)
        return HashTable(
            replace(self, folder=SparkFiles.get(self.folder.rpartition("/")[2]))
        )


class HashTable:
    """A sharded hash table that memory-maps its shards lazily."""

    def __init__(self, location: TableLocation) -> None:
        self._stored = location
        self._shard = lru_cache(MAX_MAPPED_SHARDS)(
            lambda shard_id: Shard.read(location.file(shard_id))
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or zeros if the hash is missing."""
        values = np.zeros((len(hashes), self._stored.n_values), np.int64)
        for shard_id, positions in _group_by_shard(hashes, self._stored.n_shards):
            values[positions] = self._shard(shard_id).look_up(hashes[positions])
        return values


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each hash's shard ID, matching Spark's ``pmod`` on the same bits as a signed long."""
    return hashes.view(np.int64) % n_shards


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _is_mounted(location: str) -> bool:
    return urlsplit(location).scheme in MOUNTED_SCHEMES


def _group_by_shard(
    hashes: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = downcast_integers(get_shard_ids(hashes, n_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _split(
    hashes: np.ndarray, bucket_bits: int, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket ID (leading bits) and key (next bits that fit ``key_type``)."""
    keys = hashes << bucket_bits >> (64 - np.iinfo(key_type).bits)
    return (hashes >> (64 - bucket_bits)).view(np.int64), keys.astype(key_type)
