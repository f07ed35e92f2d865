"""Exact substring deduplication across documents, using recompression to find candidates.

Each sliding window of words is assigned an anchor, a high-level recompression symbol inside it.
Only the anchors are shuffled for the whole corpus. Windows whose anchor occurs in several documents
are duplicate candidates, and only those are compared, using two hashes of their words (96 bits in
total). A 64-bit hash alone would produce about a million collisions among the trillions of windows
in a large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import row_key, sanitize_text
from ackline.llm.recompression import compute_window_anchors
from ackline.llm.shuffles import (
    OUTRANKED,
    compute_local_key_status,
    filter_non_min_owner_rows,
    settle,
    filter_shared_key_rows,
)
from ackline.llm.words import (
    WordBatch,
    lengths_to_bounds,
    combine_hashes,
    chunk_batches,
    mix64,
    concat_ranges,
    find_run_starts,
    split_words,
    hash_windows,
)

WINDOW_WORDS = 13
CHUNK_BYTES = 2 << 20
# A span of words or windows is packed into one integer: start in the high bits, length in the low.
LENGTH_BITS = 32
KEYED_SPAN_SCHEMA = "doc_id long, text_hash long, stretch long, again array<long>, key long, standing byte"
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the ``removed`` spans
    for each input row.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Text is split on ASCII whitespace and the remaining words are joined with a
    single space. Spans are zero-based, end-exclusive word offsets. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are excluded from matching. Null
    text is treated as empty.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    texts = docs.select(row_key(), sanitize_text())
    texts_with_id = texts.filter(F.col("row.doc_id").isNotNull())
    anchors = texts_with_id.mapInArrow(
        partial(_anchor_windows, window), KEYED_SPAN_SCHEMA
    )
    candidates = texts_with_id.join(
        _collect_spans(filter_shared_key_rows(anchors, "doc_id")), "row"
    )
    windows = candidates.mapInArrow(
        partial(_hash_windows, window), f"{KEYED_SPAN_SCHEMA}, seal int"
    )
    duplicates = _collect_spans(
        filter_non_min_owner_rows(windows, "doc_id", also_equal=["seal"])
    )
    return texts.join(duplicates, "row", "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def _collect_spans(keyed_spans: DataFrame) -> DataFrame:
    span = F.explode(F.array_append(F.coalesce("again", F.array()), F.col("stretch")))
    exploded = keyed_spans.select("doc_id", "text_hash", span.alias("stretch"))
    by_row = exploded.groupBy("doc_id", "text_hash").agg(
        F.collect_set("stretch").alias("stretches")
    )
    return settle(
        by_row.select(F.struct("doc_id", "text_hash").alias("row"), "stretches")
    )


def _anchor_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of consecutive windows that share an anchor, keyed by that anchor."""
    for chunk in chunk_batches(batches, CHUNK_BYTES):
        words = WordBatch.split(chunk["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        rows = np.repeat(np.arange(len(chunk)), n_windows)
        anchors = compute_window_anchors(words.hashes(), starts, window)
        run_starts = find_run_starts(anchors, rows)
        keys = anchors[run_starts]
        rows = rows[run_starts]
        lengths = np.diff(run_starts, append=len(starts))
        spans = _pack_spans(starts[run_starts] - words.bounds[rows], lengths)
        yield _build_keyed_batch(
            chunk, rows, spans, keys, standing=_compute_key_status(chunk, rows, keys)
        )


def _hash_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the candidate windows and yield the word spans they cover.

    Adjacent windows are merged into one span if their hashes are equal, or if they are already
    known to be duplicates from their own batch.
    """
    for chunk in chunk_batches(batches, CHUNK_BYTES):
        words = WordBatch.split(chunk["text"])
        rows, positions, lengths = _unpack_spans(chunk["stretches"])
        rows = np.repeat(rows, lengths)
        positions = concat_ranges(positions, lengths)
        hashes = words.hashes()
        starts = words.bounds[rows] + positions
        keys = hash_windows(hashes, window)[starts]
        secondary_hashes = hash_windows(mix64(hashes), window)[starts].astype(np.int32)
        key_status = _compute_key_status(chunk, rows, keys)
        unresolved_keys = np.where(key_status == OUTRANKED, 0, keys)
        run_starts = find_run_starts(
            unresolved_keys, key_status, rows, positions - np.arange(len(positions))
        )
        spans = _pack_spans(
            positions[run_starts],
            np.diff(run_starts, append=len(positions)) + window - 1,
        )
        extra_columns = {
            "standing": key_status[run_starts],
            "seal": secondary_hashes[run_starts],
        }
        yield _build_keyed_batch(
            chunk, rows[run_starts], spans, keys[run_starts], **extra_columns
        )


def _compute_key_status(
    chunk: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    return compute_local_key_status(keys, chunk["row"].field("doc_id").to_numpy()[rows])


def _build_keyed_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    spans: np.ndarray,
    keys: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per text and key, with the first span in ``stretch`` and the rest in ``again``.

    This limits skew: a highly repetitive text adds one row to its key's group, not thousands.
    """
    group_ids = (
        pa.array(combine_hashes(keys, rows.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    group_starts = find_run_starts(group_ids[order])
    first_indices = order[group_starts]
    n_repeats = np.diff(group_starts, append=len(order)) - 1
    bounds = lengths_to_bounds(n_repeats).astype(np.int32)
    repeat_spans = spans[np.delete(order, group_starts)]
    return pa.record_batch(
        {
            "doc_id": chunk["row"].field("doc_id").take(rows[first_indices]),
            "text_hash": chunk["row"].field("text_hash").take(rows[first_indices]),
            "stretch": spans[first_indices],
            "again": pa.ListArray.from_arrays(
                bounds, repeat_spans, mask=pa.array(n_repeats == 0)
            ),
            "key": keys[first_indices].view(np.int64),
            **{name: values[first_indices] for name, values in extra_columns.items()},
        }
    )


def _pack_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return starts << LENGTH_BITS | lengths


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each packed span in a list column."""
    packed = spans.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return rows, packed >> LENGTH_BITS, packed & (1 << LENGTH_BITS) - 1


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words, bounds = split_words(chunk["text"])
        rows, positions, lengths = _unpack_spans(chunk["stretches"])
        starts = bounds[rows] + positions
        start_counts = np.bincount(starts, minlength=len(words) + 1)
        end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
        is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_bounds = lengths_to_bounds(is_kept)[bounds]
        kept_words = pa.LargeListArray.from_arrays(kept_bounds, words.filter(is_kept))
        yield pa.record_batch(
            {
                "doc_id": chunk["row"].field("doc_id"),
                "n_words": np.diff(bounds),
                "n_removed": np.diff(bounds - kept_bounds),
                "text": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
                "removed": _mask_to_spans(~is_kept, bounds),
            }
        )


def _mask_to_spans(is_removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive removed words for each text."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = find_run_starts(is_removed, rows)
    ends = np.append(starts, len(rows))[1:][is_removed[starts]]
    starts = starts[is_removed[starts]]
    text_starts = bounds[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds).astype(np.int32), spans
    )
