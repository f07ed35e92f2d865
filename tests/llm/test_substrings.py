"""Compare passage deduplication with a reference that indexes every window in a dictionary."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from ackline.llm import jobs, substrings
from ackline.llm.expressions import row_key, sanitize_text
from ackline.llm.recompression import compute_window_anchors
from ackline.llm.substrings import remove_repeated_passages
from ackline.llm.words import mix64, find_run_starts
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    collect_tuples,
    split_on_whitespace,
)


def reference_substring_removal(rows, window=13):
    def enumerate_windows(text):
        words = split_on_whitespace(text)
        return enumerate(zip(*[words[offset:] for offset in range(window)]))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, words in enumerate_windows(text):
            min_doc_ids.setdefault(words, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, words in enumerate_windows(text)
            if doc_id is not None and min_doc_ids[words] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in removed_indices
        )
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(removed_indices)), lambda x: x[1] - x[0]
            )
        ]
        spans = tuple((run[0][1], run[-1][1] + 1) for run in runs)
        yield doc_id, len(split_on_whitespace(text)), len(
            removed_indices
        ), deduplicated_text, spans


def removed(spark, rows, window=13):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect()
    return [(*row[:4], tuple(map(tuple, row.removed))) for row in result]


@pytest.mark.parametrize(
    ("alphabet", "window"), [(1, 13), (2, 13), (3, 8), (5, 1), (50, 13), (3, 50)]
)
def test_equal_windows_have_equal_anchors_regardless_of_position(alphabet, window):
    rng = np.random.default_rng(alphabet)
    source = rng.integers(0, alphabet, 3000)
    words = np.concatenate(
        [source[offset : offset + 3 * window] for offset in rng.integers(0, 3000, 500)]
    )
    starts = np.arange(len(words) - window + 1)
    anchors = compute_window_anchors(mix64(words.astype(np.uint64) + 9), starts, window)
    anchor_by_window = {}
    for start, anchor in zip(starts, anchors):
        assert (
            anchor_by_window.setdefault(words[start : start + window].tobytes(), anchor)
            == anchor
        )


@pytest.mark.parametrize(("window", "density"), [(13, 0.45), (50, 0.15)])
def test_anchors_are_sparse_and_rarely_collide(window, density):
    words = np.random.default_rng(1).integers(1, 100, 100_000).astype(np.uint64)
    anchors = compute_window_anchors(
        mix64(words), np.arange(len(words) - window + 1), window
    )
    run_anchors = anchors[find_run_starts(anchors)]
    assert len(run_anchors) < density * len(words)
    assert len(np.unique(run_anchors)) > 0.99 * len(run_anchors)


@pytest.mark.parametrize("window", [13, 3, 50])
def test_matches_reference_on_overlaps_repeats_and_edge_cases(spark, window):
    rng = random.Random(window)
    passages = [generate_text(rng, n) for n in (12, 13, 14, 30, 120)] + [
        "echo " * 20,
        "tick tock " * 9,
    ]

    def generate_document():
        parts = [
            apply_random_edits(rng, p, rng.randrange(2))
            for p in rng.sample(passages, 2)
        ]
        return "\n".join(
            f"{generate_text(rng, rng.randrange(9))} {part}" for part in parts
        )

    rows = [
        (doc_id, generate_document()) for doc_id in rng.sample(range(-200, 200), 300)
    ] + make_edge_case_rows()
    assert_same_rows(
        removed(spark, rows, window), reference_substring_removal(rows, window)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_tables_without_windows(spark, rows):
    assert_same_rows(removed(spark, rows), reference_substring_removal(rows))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    reference_rows = reference_substring_removal(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    ]
    assert_same_rows(
        collect_tuples(jobs.repeated_passages(spark, sample_dir)), expected
    )


def test_periodic_text_emits_each_key_once(spark):
    rows = [(i, f"opening{i} " + "tick tock tack " * 2000) for i in range(3)]
    texts = (
        create_documents_df(spark, rows).select(row_key(), sanitize_text()).toArrow()
    )
    all_candidates = texts.append_column(
        "stretches", pa.array([[6001 - 12]] * len(rows))
    )
    (windows,) = substrings._hash_windows(
        13, all_candidates.combine_chunks().to_batches()
    )
    assert windows["doc_id"].to_pylist() == [0, 0, 0, 0, 1, 1, 2, 2]
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "n_removed")) == [
        (0, 0),
        (1, 6000),
        (2, 6000),
    ]
