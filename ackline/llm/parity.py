"""Shingle sets and their parity sketches.

In a parity sketch each shingle flips the bit indexed by its hash. Shingles that two sets share
cancel out, so the Hamming distance between two sketches is at most the size of the sets'
symmetric difference. Two variants are used:

- The full sketch has 2**64 bits and is split into blocks, each identified by the XOR of the
  positions of its set bits. Sets that differ in ``d`` shingles differ in at most ``d`` blocks, so
  by the pigeonhole principle they match on at least one of any ``d + 1`` blocks.
- The folded sketch has a few bits per shingle and is small enough to compare directly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ackline.llm.words import (
    WordBatch,
    lengths_to_bounds,
    combine_hashes,
    mix64,
    concat_ranges,
    find_run_starts,
    hash_windows,
)

MIN_BLOCKS = 64
# Extra blocks beyond the required minimum let a join skip each set's most frequent blocks.
BLOCK_SURPLUS = 1.2
FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes; set ``i`` is ``values[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. Fewer than ``width`` words form a single shingle."""
        words = WordBatch.split(pc.ascii_lower(texts))
        word_counts = words.counts
        starts = words.bounds + np.arange(len(texts) + 1) * (width - 1)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        sizes = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        values = hash_windows(padded_hashes, width)[concat_ranges(starts[:-1], sizes)]
        bounds = lengths_to_bounds(sizes)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            values[start:end].sort()
        run_starts = find_run_starts(values, np.repeat(np.arange(len(sizes)), sizes))
        return cls(values[run_starts], np.searchsorted(run_starts, bounds))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> ShingleSets:
        """Build the sets from an Arrow list array; the inverse of ``to_lists``."""
        sizes = lists.value_lengths().to_numpy()
        return cls(lists.flatten().to_numpy().view(np.uint64), lengths_to_bounds(sizes))

    def to_lists(self) -> pa.Array:
        """Return the sets as a column of type ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_bounds(sizes),
        )

    def fingerprints(self) -> np.ndarray:
        """Return a signed 64-bit fingerprint per set. Equal sets have equal fingerprints."""
        hash_sums = np.diff(lengths_to_bounds(self.values.view(np.int64))[self.bounds])
        return mix64(hash_sums.view(np.uint64)).view(np.int64)

    def overlap(self, left_index: int, right_index: int) -> int:
        """Return the intersection size of the two sets at the given indices."""
        merged = np.concatenate([self[left_index], self[right_index]])
        merged.sort(kind="stable")
        return int(np.count_nonzero(merged[1:] == merged[:-1]))

    def folded_sketches(self) -> np.ndarray:
        """Return each set's folded sketch as a row of 64-bit words, sized for the largest set."""
        n_sets = len(self.sizes)
        n_words = -(-self.sizes.max() * FOLDED_BITS_PER_SHINGLE // 64)
        word_indices = np.repeat(
            np.arange(n_sets) * n_words, self.sizes
        ) + _get_hash_bucket(self.values, n_words)
        sketches = np.zeros(n_sets * n_words, np.uint64)
        np.bitwise_xor.at(
            sketches, word_indices, np.uint64(1) << (self.values & np.uint64(63))
        )
        return sketches.reshape(n_sets, n_words)


def max_symmetric_difference(total_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    return total_size * (100 - percent) // (100 + percent)


def sketch_blocks(
    sets: ShingleSets, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's join key, set index, and the minimum blocks shared with a similar set.

    Sets must be non-empty. Sizes fall into bands between powers of two, each with its own block
    count. A pair is compared in the band of its larger set, so each set is sketched for every
    band up to that of its largest possible match. Empty blocks would match everywhere and are
    dropped, unless a set has too few non-empty blocks. If two similar sets share no non-empty
    block, both fall under that exception.
    """
    min_band = _get_size_band(sets.sizes)
    max_band = _get_size_band(sets.sizes * 100 // percent)
    n_bands = max_band - min_band + 1
    set_indices = np.repeat(np.arange(len(n_bands)), n_bands)
    bands = concat_ranges(min_band, n_bands)
    banded_sets = sets.take(set_indices)
    # Near a 50% threshold almost all shingles may differ, and each needs its own block.
    blocks_per_shingle = (
        BLOCK_SURPLUS * (100 - percent) / (2 * percent - 100) * percent / 100
    )
    n_blocks = np.maximum(MIN_BLOCKS, (1 << bands) * blocks_per_shingle).astype(
        np.int64
    )

    sketch_ids = np.repeat(np.arange(len(set_indices)), banded_sets.sizes)
    block_ids = _get_hash_bucket(banded_sets.values, n_blocks[sketch_ids])
    run_starts = find_run_starts(sketch_ids, block_ids)
    sketch_ids = sketch_ids[run_starts]
    block_ids = block_ids[run_starts]
    parity = np.bitwise_xor.reduceat(banded_sets.values, run_starts)

    max_match_size = np.minimum(banded_sets.sizes * 100 // percent, (1 << bands) - 1)
    max_difference = max_symmetric_difference(
        banded_sets.sizes + max_match_size, percent
    )
    min_shared = np.bincount(sketch_ids, minlength=len(set_indices)) - max_difference
    for sparse_id in np.flatnonzero(min_shared < 1):
        empty_blocks = np.setdiff1d(
            np.arange(n_blocks[sparse_id]), block_ids[sketch_ids == sparse_id]
        )
        sketch_ids = np.append(sketch_ids, np.full_like(empty_blocks, sparse_id))
        block_ids = np.append(block_ids, empty_blocks)
        parity = np.append(parity, np.zeros(len(empty_blocks), np.uint64))

    keys = combine_hashes(parity, (block_ids * 64 + bands[sketch_ids]).view(np.uint64))
    return keys, set_indices[sketch_ids], np.maximum(min_shared, 1)[sketch_ids]


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _get_hash_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Assign each hash to one of ``n_buckets`` equal-width ranges."""
    return (hashes >> 33).view(np.int64) * n_buckets >> 31
