"""Vectorized word splitting and hashing utilities for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the text, so batches are chunked to this size.
CHUNK_BYTES = 4 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text``.

    Python workers are reused across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        chunk_bounds = [
            *find_run_starts(byte_offsets // target_bytes).tolist(),
            len(batch),
        ]
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Split on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""
        return cls.encode(*split_words(texts))

    @classmethod
    def cut(
        cls, texts: pa.Array, places: Callable[[np.ndarray], np.ndarray]
    ) -> WordBatch:
        """Split texts at the byte offsets returned by ``places``, preserving every byte.

        ``places`` is called with the concatenated bytes of all texts.
        """
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        text_bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = content[text_bounds[0] : text_bounds[-1]]
        text_bounds = text_bounds - text_bounds[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[places(np.frombuffer(content, np.uint8))] = is_boundary[
            text_bounds
        ] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), content
        )
        return cls.encode(words, np.searchsorted(word_bounds, text_bounds))

    @classmethod
    def encode(cls, words: pa.Array, bounds: np.ndarray) -> WordBatch:
        """Dictionary-encode ``words`` so that each distinct word is processed only once."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.distinct_hashes()[self.index]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return a flat word array and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = lengths_to_bounds(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, bounds
    return words.filter(is_word), lengths_to_bounds(is_word)[bounds]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: a prefix sum with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by ``bounds``."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    combined = first * GOLDEN_RATIO_64
    for column in others:
        combined += column
        combined *= GOLDEN_RATIO_64
    return mix64(combined)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        *[hashes[shift : shift + n_windows] for shift in range(width)]
    )


def argsort_uint64(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort``, optimized for unsigned 64-bit keys that mostly differ in the high bits.

    Indices are packed into the low bits before a plain sort, so the final stable argsort runs on
    nearly sorted input.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]
