"""A commit log of numbered JSON records on shared storage for topics, subscriptions and sinks.

Spark writes all data files. A record only marks which of them are committed, so writes become
visible atomically and orphaned files from failed attempts are never read.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# URI schemes of stores without atomic rename. Journals on these support one writer at a time.
OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "gcs")

RECORD_FILE = "record.json"
# Streams append records indefinitely, and file systems limit the number of entries per directory.
RECORDS_PER_FOLDER = 10_000
RECORD_CACHE_SIZE = 64


def is_object_store(location: str) -> bool:
    """Return whether a location is on an object store, which has no atomic rename."""
    return urlsplit(location).scheme in OBJECT_STORES


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or a Hadoop URI to an Arrow file system and a path within it."""
    uri = urlsplit(location)
    if not uri.scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if uri.scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    scheme = ARROW_SCHEMES.get(uri.scheme, uri.scheme)
    return fs.FileSystem.from_uri(uri._replace(scheme=scheme).geturl())


class Journal:
    """An append-only log of immutable records that supports concurrent writer processes."""

    def __init__(self, location: str) -> None:
        self.location = location
        self._files, self._folder = resolve_location(location)
        self._known_length = 0
        self._cache: dict[int, dict] = {}

    def __reduce__(self) -> tuple:
        return Journal, (self.location,)

    def __len__(self) -> int:
        """Count records by exponential search from the last known end, avoiding file listing."""
        length, step = self._known_length, 1
        while self._holds(length + step - 1):
            length, step = length + step, step * 2
        while step > 1:
            step //= 2
            if self._holds(length + step - 1):
                length += step
        self._known_length = length
        return length

    def __getitem__(self, number: int) -> dict:
        record = self._cache.get(number)
        if record is None:
            with self._files.open_input_stream(
                f"{self._slot(number)}/{RECORD_FILE}"
            ) as stream:
                record = json.loads(stream.read())
            if len(self._cache) >= RECORD_CACHE_SIZE:
                self._cache.clear()
            self._cache[number] = record
        return record

    def __iter__(self) -> Iterator[dict]:
        return (self[number] for number in range(len(self)))

    @property
    def record_files(self) -> str:
        """A glob matching all record files, for use with ``spark.read.json``."""
        return f"{self.location}/[0-9]*/[0-9]*/{RECORD_FILE}"

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        length = len(self)
        return self[length - 1] if length else None

    def append(self, record: dict) -> None:
        """Append a record that does not depend on the previous one."""
        self.advance(lambda _: record)

    def advance(self, update_fn: Callable[[dict | None], dict | None]) -> dict | None:
        """Append and return ``update_fn(latest record)``; append nothing if it returns None.

        Uses optimistic concurrency: if another writer commits first, ``update_fn`` is retried with
        that writer's record, so concurrent updates are serialized.
        """
        while True:
            length = len(self)
            record = update_fn(self[length - 1] if length else None)
            if record is None or self._claim(length, record):
                return record

    def _claim(self, number: int, record: dict) -> bool:
        """Try to commit ``record`` at ``number``; return False if that number is taken.

        On POSIX and HDFS, renaming a directory never overwrites the contents of an existing one,
        so reading the record back shows which writer succeeded.
        """
        token = uuid.uuid4().hex
        content = json.dumps({**record, "token": token}).encode()
        if is_object_store(self.location):
            if not self._holds(number):
                self._write(self._slot(number), content)
        else:
            staging_dir = f"{self._shelf(number)}/_draft-{token}"
            self._write(staging_dir, content)
            try:
                self._files.move(staging_dir, self._slot(number))
            except OSError:
                self._files.delete_dir(staging_dir)
                if not self._holds(number):
                    raise
        return self[number]["token"] == token

    def _write(self, folder: str, content: bytes) -> None:
        self._files.create_dir(folder)
        with self._files.open_output_stream(f"{folder}/{RECORD_FILE}") as stream:
            stream.write(content)

    def _holds(self, number: int) -> bool:
        return self._files.get_file_info(f"{self._slot(number)}/{RECORD_FILE}").is_file

    def _shelf(self, number: int) -> str:
        return f"{self._folder}/{number // RECORDS_PER_FOLDER:08d}"

    def _slot(self, number: int) -> str:
        return f"{self._shelf(number)}/{number:012d}"
