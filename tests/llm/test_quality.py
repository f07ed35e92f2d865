"""Test quality counts against a pure-Python reference and filter decisions against sample labels."""

import random
import re
from collections import Counter

from ackline.llm import jobs
from ackline.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    table,
    collect_tuples,
    split_on_whitespace,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(6)
    parts = ["a ", "b ", "a\n", "#b\t"]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(parts, [9, 9, 2, 1], k=i))) for i in range(150)
    ]
    actual = collect_tuples(
        assess_quality(create_documents_df(spark, rows)), *COUNT_COLUMNS
    )
    assert_same_rows(actual, [reference_counts(*row) for row in rows])


def test_each_rule_rejects_violating_documents(spark):
    words = generate_text(random.Random(7), 200).split()
    valid_text = " ".join(words)
    cases = [
        (valid_text, "en", []),
        (" ".join(words[:20]), "en", []),
        (" ".join(words[:19]), "en", ["n_words"]),
        (None, "en", ["n_words"]),
        (f"{valid_text} {valid_text}", "en", ["repeated_word_share"]),
        (f"{valid_text} {'x' * 3000}", "en", ["mean_word_length"]),
        (" #tag ".join(words), "en", ["symbols_per_word"]),
        (f"{valid_text} {'X' * 1000}", "en", ["capital_share"]),
        ("x ".join(words), "en", ["stop_word_share"]),
        ("x ".join(words), "fi", []),
        ("x ".join(words), None, []),
        ("\nmore\nmore\n".join(words), "en", ["duplicate_line_share"]),
        (f"- {valid_text}", "en", ["bullet_line_share"]),
        (f"{valid_text}... ", "en", ["ellipsis_line_share"]),
    ]
    rows = [(i, text, lang) for i, (text, lang, _) in enumerate(cases)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    actual = sorted(
        collect_tuples(assess_quality(docs_df), "doc_id", "broken_rules", "kept")
    )
    assert actual == [
        (i, violations, not violations) for i, (_, _, violations) in enumerate(cases)
    ]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_tuples(filtered_df, "doc_id")) == [
        (i,) for i, _, passed in actual if passed
    ]


def test_handles_custom_rules_and_empty_table(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "a b c")])
    assert collect_tuples(
        filter_by_quality(docs_df, [QualityRule("n_words", most=2)]), "doc_id"
    ) == [(1,)]
    assert filter_by_quality(docs_df, []).count() == 2
    assert assess_quality(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference_and_labels_on_sample_data(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    actual = collect_tuples(result_df, *COUNT_COLUMNS, "base_failed", "kept")
    counts = [
        reference_counts(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(*c, c[1] < 20 or 100 * c[5] > 30 * c[1]) for c in counts]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert not any(base_failed and passed for *_, base_failed, passed in actual)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))

    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    labelled_predictions = [
        (labels[row[0]], row[-1]) for row in actual if row[0] in labels and not row[-2]
    ]
    assert sum(label == passed for label, passed in labelled_predictions) > 0.97 * len(
        labelled_predictions
    )
