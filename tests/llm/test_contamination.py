"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ackline.llm import contamination, jobs, shuffles
from ackline.llm.contamination import drop_contaminated, measure_contamination
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    ascii_lower,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    table,
    collect_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for start, length in (
            (s, n) for n in lengths for s in range(len(words) - n + 1)
        ):
            if words[start : start + length] in ngram_index:
                matched_positions.update(range(start, start + length))
                matched_ids |= ngram_index[words[start : start + length]] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids)
        ), is_contaminated


def collect_contamination(spark, rows, items):
    result_df = measure_contamination(
        create_documents_df(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    return [(*row[:3], tuple(row[3]), row[4]) for row in collect_tuples(result_df)]


@pytest.mark.parametrize("sieve_cell_bits", [20, 1])
def test_matches_reference_for_edge_cases_and_varied_item_lengths(
    spark, monkeypatch, sieve_cell_bits
):
    monkeypatch.setattr(shuffles, "SIEVE_CELL_BITS", sieve_cell_bits)
    rng = random.Random(9)
    items = [(n, generate_text(rng, n, vocabulary=40)) for n in range(45)]
    items += [
        (50, None),
        (51, "?!"),
        (None, "Two, words"),
        (52, "echo " * 20),
        (53, items[30][1]),
    ]
    items += [items[20], (54, "École"), (55, "ÉCOLE")]
    rows = make_edge_case_rows()
    for doc_id in range(200):
        passage = apply_random_edits(rng, rng.choice(items[1:45])[1], rng.randrange(3))
        passage = passage.upper().replace(" ", ", ") if doc_id % 3 == 0 else passage
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 7)} {passage} {generate_text(rng, doc_id % 5 * 90)}",
            )
        )
    assert_same_rows(
        collect_contamination(spark, rows, items), reference_contamination(rows, items)
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(f"b{i}" for i in range(13))
    rows = [
        (1, passage + " x" * 247),
        (2, passage + " x" * 248),
        (2, passage),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, table(spark, [(1, passage)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), [rows[1], rows[3]])


def test_items_sharing_an_instruction_are_not_aggregated_into_one_row(
    spark, monkeypatch
):
    plans = []

    def settle_spy(df):
        plans.append(get_physical_plan(df))
        return shuffles.settle(df)

    monkeypatch.setattr(contamination, "settle", settle_spy)
    instruction = " ".join(f"i{i}" for i in range(15))
    items = [(n, f"{instruction} q{n}") for n in range(3000)]
    rows = [(1, instruction), (2, items[7][1]), (3, instruction.replace("i7", "other"))]
    assert_same_rows(
        collect_contamination(spark, rows, items), reference_contamination(rows, items)
    )
    assert plans and not any("collect_" in plan for plan in plans)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    assert_same_rows(
        collect_contamination(spark, rows, items), reference_contamination(rows, items)
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), hash_item_ids(row[3]), row[4]) for row in reference_rows
    ]
    assert_same_rows(
        collect_tuples(jobs.benchmark_contamination(spark, sample_dir)), expected
    )
    assert any(row[-1] for row in expected)
