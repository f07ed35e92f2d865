"""Partition a pull's positions into one slice per task. Empty slices are omitted."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from ackline.broker.topic import Segment, find_overlapping_segments


def split_fixed_width(
    positions: range, max_messages: int, num_partitions: int
) -> list[range]:
    """Split into slices of ``max_messages // num_partitions``, with the remainder in the last.

    The width is independent of the actual pull size, so a partial pull fills the first slices.
    """
    starts = positions[:: max_messages // num_partitions][:num_partitions]
    return [range(start, end) for start, end in pairwise([*starts, positions.stop])]


def split_evenly(positions: range, n_slices: int) -> list[range]:
    """Split into at most ``n_slices`` slices whose sizes differ by at most one."""
    boundaries = [
        positions.start + len(positions) * i // n_slices for i in range(n_slices + 1)
    ]
    return [range(start, end) for start, end in pairwise(boundaries) if start < end]


def get_file_ranges(
    segments: Sequence[Segment], positions: range
) -> list[tuple[str, int, int]]:
    """Return ``(uri, first row, end row)`` for each segment's overlap with ``positions``."""
    return [
        (uri, max(positions.start, start) - start, min(positions.stop, end) - start)
        for uri, start, end in find_overlapping_segments(
            segments, positions.start, positions.stop
        )
    ]
