"""Topic storage: a log of Parquet files in publish order."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from ackline.journal import Journal

# Schema of a topic's Parquet files.
MESSAGE_SCHEMA = (
    "message_id string, payload binary, publish_time timestamp, ordering_key string, "
    "attributes array<struct<attr_key string, attr_value string>>"
)
# Tasks decode whole row groups, so small row groups let many tasks split a small batch's file.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}
# Longer file lists are paginated into a separate journal to keep each record small.
FILES_PER_RECORD = 500


class Segment(NamedTuple):
    """One file of a topic, containing the positions ``[start, end)``."""

    uri: str
    start: int
    end: int

    def shifted(self, offset: int) -> Segment:
        """Return a copy of the segment with ``offset`` added to its positions."""
        return Segment(self.uri, self.start + offset, self.end + offset)


def find_overlapping_segments(
    segments: Sequence[Sequence], start: int, end: int
) -> list[Segment]:
    """Return the segments overlapping ``[start, end)`` from a sorted, contiguous sequence."""
    start_index = bisect_right(segments, start, key=lambda entry: Segment(*entry).end)
    end_index = bisect_left(segments, end, key=lambda entry: Segment(*entry).start)
    return [Segment(*entry) for entry in segments[start_index:end_index]]


class Topic:
    """An append-only log of messages, numbered from 0.

    A message's position is its file's start position plus its row index, so assigning positions
    requires no sort and a position range always identifies the same rows.
    """

    def __init__(self, name: str, journal: Journal) -> None:
        self.name = name
        self._journal = journal

    def head(self) -> int:
        """Return the position of the next message to be published."""
        latest = self._journal.latest()
        return latest["end"] if latest else 0

    def next_batch_no(self, writer: str) -> int:
        """Return the lowest batch number that ``writer`` can still append."""
        latest = self._journal.latest()
        return latest["writers"].get(writer, -1) + 1 if latest else 0

    def append(
        self,
        files: Sequence[tuple[str, int]],
        writer: str | None = None,
        batch_no: int = 0,
    ) -> int:
        """Atomically append ``(uri, row count)`` files and return the number of messages added.

        A named ``writer`` must use increasing batch numbers; replaying a batch is a no-op.
        """
        return len(self.place(files, writer, batch_no))

    def place(
        self,
        files: Sequence[tuple[str, int]],
        writer: str | None = None,
        batch_no: int = 0,
    ) -> range:
        """Like ``append``, but return the positions assigned to the messages."""
        n_messages, page_log_id = sum(n_rows for _, n_rows in files), None
        if len(files) > FILES_PER_RECORD:
            page_log_id = uuid.uuid4().hex
            page_log = self._paged(page_log_id)
            for page in batched(files, FILES_PER_RECORD):
                page_log.append(page)

        def build_append_record(latest: dict | None) -> dict | None:
            start, writers = (latest["end"], latest["writers"]) if latest else (0, {})
            if writer is not None:
                if batch_no <= writers.get(writer, -1):
                    return None
                writers = {**writers, writer: batch_no}
            record = {
                "topic_name": self.name,
                "end": start + n_messages,
                "writers": writers,
            }
            if page_log_id:
                return {**record, "start": start, "pages": page_log_id}
            segments = []
            for uri, n_rows in files:
                segments.append((uri, start, start + n_rows))
                start += n_rows
            return {**record, "segments": segments}

        record = self._journal.advance(build_append_record)
        return range(record["end"] - n_messages, record["end"]) if record else range(0)

    def segments(self, start: int = 0, end: int | None = None) -> list[Segment]:
        """Return the segments overlapping ``[start, end)``, in order."""
        end = self.head() if end is None else min(end, self.head())
        overlapping: list[Segment] = []
        record_index = bisect_right(
            self._journal, start, key=lambda record: record["end"]
        )
        while start < end:
            record = self._journal[record_index]
            if "pages" in record:
                offset = record["start"]
                page_segments = self._paged(record["pages"]).segments(
                    start - offset, end - offset
                )
                overlapping += [segment.shifted(offset) for segment in page_segments]
            else:
                overlapping += find_overlapping_segments(record["segments"], start, end)
            start = record["end"]
            record_index = record_index + 1
        return overlapping

    def _paged(self, page_log_id: str) -> Topic:
        """Return the separate log listing the files of one large append, numbered from 0."""
        return Topic(
            self.name, Journal(f"{self._journal.location}/pages-{page_log_id}")
        )
