"""Recompression (Jeż, 2013): a parse in which equal passages get equal interior symbols.

Each step applies run compression and then pair compression: every run of one symbol, then every
left symbol followed by a right symbol, is replaced by a new symbol. A symbol's name is a hash of
what it replaces, and one bit of that hash marks it as left or right. All tasks therefore compute
the same names without a shared dictionary.

A symbol depends only on a span of surrounding words, its *context*. Wherever those words recur,
so does the symbol; two parses of a passage can differ only near its ends.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np

from ackline.llm.words import lengths_to_bounds, combine_hashes, find_run_starts

RUN_MARKER = np.uint64(1 << 40)


@dataclass(frozen=True)
class Level:
    """One parse level: symbols, each with the word range ``low:high`` and hash of its context."""

    names: np.ndarray
    contexts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> Level:
        """Build the base level: the words between two sentinels whose contexts fit no window."""
        names = np.concatenate([np.uint64([1]), word_hashes, np.uint64([2])])
        positions = np.arange(len(names), dtype=np.int32)
        return cls(names, names, positions - 1, positions)

    def with_runs_named(self) -> Level:
        """Compress each run of equal symbols. A run's boundaries depend on both neighbours."""
        starts = find_run_starts(self.names)
        lengths = np.diff(starts, append=len(self.names))
        names = combine_hashes(self.names[starts], lengths.view(np.uint64) + RUN_MARKER)
        return self._above(names, starts - 1, starts + lengths)

    def with_pairs_named(self) -> Level:
        """Compress each left-right pair.

        An unpaired symbol depends on the neighbour it could have paired with.
        """
        is_left = self.names & np.uint64(1) == 0
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        names = self.names[starts]
        is_pair = is_pair_start[starts]
        depends_on_next = is_left[starts]
        names[is_pair] = combine_hashes(names[is_pair], self.names[starts[is_pair] + 1])
        return self._above(names, starts - ~depends_on_next, starts + depends_on_next)

    def _above(self, names: np.ndarray, first: np.ndarray, last: np.ndarray) -> Level:
        first = np.maximum(first, 0)
        last = np.minimum(last, len(self.names) - 1)
        contexts = combine_hashes(self.contexts[first], names, self.contexts[last])
        return Level(names, contexts, self.low[first], self.high[last])


def compute_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return an anchor key for each word window at ``starts``. Equal windows always share a key.

    The key is the context hash of one of the highest-level symbols whose context lies inside the
    window. Adjacent windows usually select the same symbol, so there are far fewer distinct keys
    than windows.
    """
    levels = [Level.of_words(word_hashes)]
    for _ in range(_n_steps(window_size)):
        levels.append(levels[-1].with_runs_named())
        levels.append(levels[-1].with_pairs_named())
    anchors = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    while len(pending):
        level = levels.pop()
        pending_starts = starts[pending]
        symbol_starts = _count_below(level.low, pending_starts)
        symbol_ends = _count_below(level.high, pending_starts + window_size + 1)
        has_symbol = symbol_starts < symbol_ends
        spans = np.column_stack(
            [symbol_starts[has_symbol], symbol_ends[has_symbol]]
        ).ravel()
        anchors[pending[has_symbol]] = np.minimum.reduceat(level.contexts, spans)[::2]
        pending = pending[~has_symbol]
    return anchors


def _n_steps(window_size: int) -> int:
    """Return the number of steps after which contexts span about two thirds of a window.

    Each step makes symbols a third longer and widens contexts by nearly four symbols.
    """
    return max(1, round(log(1 + window_size / 16, 4 / 3)))


def _count_below(sorted_values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Count the values strictly below each limit. Values must be at least -1."""
    return lengths_to_bounds(
        np.bincount(sorted_values + 1, minlength=limits.max() + 1)
    )[limits + 1]
