"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from ackline.llm import hash_arrays, jobs
from ackline.llm.hash_arrays import Shard
from ackline.llm.language_model import (
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from tests.llm.corpora import (
    create_documents_df,
    ascii_lower,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
    collect_tuples,
    split_on_whitespace,
)

START, END = " start", " end"


def tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.counts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            counts_of_counts, lower_order_counts = (
                Counter(ngram_counts.values()),
                Counter(),
            )
            discounts = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in ngram_counts.items():
                self.counts[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            ngram_counts = lower_order_counts

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*[padded[shift:] for shift in range(self.order)])

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        mass = self.counts.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob
        return mass / total if total else lower_order_prob

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        base_score = sum(log10((count + 0.1) / total) for count in counts)
        score = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def generate_markov_rows(seed, n_rows):
    """Generate documents from a first-order Markov chain with highly predictable transitions."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_rows):
        words = [rng.randrange(300)]
        for _ in range(rng.randrange(60)):
            words.append((words[-1] * 7 + int(rng.paretovariate(1))) % 300)
        rows.append((doc_id, " ".join(f"W{word}" for word in words)))
    return rows


def assert_scores(scores_df, reference_model, rows):
    actual = collect_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    sorted_results = [
        sorted(result, key=lambda row: (str(row[0]), row[1]))
        for result in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-9, abs=1e-9)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([10, 1, 50, 1])
        == [0.5, 1.0, 1.5]
    )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceModel(
        [text for _, text in generate_markov_rows(1, 100)], order=3
    )
    for context in [(START, START), (START, "w5"), ("w1", "w8"), ("never", "seen")]:
        total = sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("size", [0, 1, 5, 70_000])
def test_shard_lookup_is_exact_after_round_trip(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes, missing_hashes = (
        np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (size, 1000)
    )
    values = [rng.integers(1, 2**40, size), rng.integers(0, 3, size)]
    Shard.of(hashes, values, np.uint32).write(f"{tmp_path}/shard")
    shard = Shard.read(f"{tmp_path}/shard")
    assert np.array_equal(shard.look_up(hashes), np.column_stack(values))
    assert not shard.look_up(missing_hashes).any()


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_for_edge_cases_and_unseen_texts(spark, order):
    train_rows = generate_markov_rows(1, 200) + make_edge_case_rows()
    model = train_language_model(
        create_documents_df(spark, train_rows), order=order, tokens_per_shard=7000
    )
    rows = (
        generate_markov_rows(2, 30)
        + make_edge_case_rows()
        + [(99, "never seen W1 before")]
    )
    reference_model = ReferenceModel([text for _, text in train_rows], order)
    assert_scores(model.score(create_documents_df(spark, rows)), reference_model, rows)


def test_reloaded_model_outperforms_baseline_on_held_out_texts(spark, tmp_path):
    train_language_model(
        create_documents_df(spark, generate_markov_rows(1, 500)), str(tmp_path)
    )
    scores_df = LanguageModel.load(str(tmp_path)).score(
        create_documents_df(spark, generate_markov_rows(2, 50))
    )
    base_score, model_score = map(
        sum, zip(*collect_tuples(scores_df, "base_score", "score"))
    )
    assert model_score > 0.6 * base_score


def test_remote_model_scores_match_mounted_model(spark, tmp_path, monkeypatch):
    docs_df = create_documents_df(spark, generate_markov_rows(1, 100))
    mounted_scores = collect_tuples(
        train_language_model(docs_df, str(tmp_path / "mounted")).score(docs_df)
    )
    # Simulate a remote file system with local URIs so that executors must fetch the model.
    monkeypatch.setattr(hash_arrays, "MOUNTED_SCHEMES", ("",))
    model = train_language_model(docs_df, f"file:{tmp_path}/remote")
    assert collect_tuples(model.score(docs_df)) == mounted_scores
    assert Path(SparkFiles.get(Path(model.tables[-1].folder).name)).is_dir()


def test_handles_empty_training_corpus(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert collect_tuples(model.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert model.score(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order=3
    )
    result_df = jobs.language_model_scores(spark, sample_dir)
    assert_scores(result_df, reference_model, rows)
    expected = {
        (doc_id, is_held_out, reference_model.words.total())
        for doc_id, is_held_out in held_out.items()
    }
    assert (
        set(collect_tuples(result_df, "doc_id", "held_out", "train_tokens")) == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)
