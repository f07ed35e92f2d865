"""Compare secret spans with a regex reference implementation. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ackline.llm import jobs
from ackline.llm.secret_scan import ENCODINGS, find_secrets, randomness_p_value
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    collect_tuples,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
IDENTIFIER_PARTS = "get set user account manager factory request handler config item list view 2 v1".split()


def reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def collect_secret_spans(spark, rows, **settings):
    result = find_secrets(create_documents_df(spark, rows), **settings).collect()
    return [(doc_id, tuple(map(tuple, spans))) for doc_id, spans in result]


def generate_random_string(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def test_rule_spans_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(10)
    parts = ["token", "API_KEY", "ſecret", "toKen", "=", ": ", "'", " ", "😀", "\n"]
    parts += ["AKIA", "ABCDEFG", "0123abcd"]
    rows = [
        (i, "".join(rng.choices(parts, k=40))) for i in range(600)
    ] + make_edge_case_rows()
    rows += [(700, "token: token: abcdefghijkl"), (701, "é 0123456789abcdef" * 20_000)]
    actual = [
        (i, tuple(s for s in spans if s[0] != "random"))
        for i, spans in collect_secret_spans(spark, rows)
    ]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 40), ("base32", 20), ("base64", 32)]
)
def test_random_token_p_values_are_approximately_uniform(spark, encoding, length):
    rng = random.Random(11)
    docs_df = create_documents_df(
        spark, [(i, generate_random_string(rng, encoding, length)) for i in range(2000)]
    )
    p_values_df = docs_df.select(
        randomness_p_value(F.col("text"), F.lit(ENCODINGS[encoding]))
    )
    p_values = [p for (p,) in collect_tuples(p_values_df)]
    assert 0.45 < sum(p >= 0.5 for p in p_values) / 2000 < 0.62
    assert sum(p < 0.001 for p in p_values) / 2000 < 0.02


def test_detects_random_tokens_and_ignores_patterned_tokens(spark):
    rng = random.Random(12)
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    secrets = [
        generate_random_string(rng, encoding, rng.randrange(24, 70))
        for encoding in encodings * 50
    ]
    non_secrets = [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7",
        "--------------------------",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/local/share/applications/defaults",
        "AbstractSingletonProxyFactoryBeanInitializer",
    ]
    spans_by_doc = dict(
        collect_secret_spans(
            spark, [(i, f"é {t} end") for i, t in enumerate(non_secrets + secrets)]
        )
    )
    assert not any(spans_by_doc[i] for i in range(len(non_secrets)))
    exact_matches = [
        ("random", 2, 2 + len(s)) in spans_by_doc[i]
        for i, s in enumerate(secrets, len(non_secrets))
    ]
    assert sum(exact_matches) > 0.95 * len(secrets)


def test_limits_false_discovery_rate_on_identifiers(spark):
    rng = random.Random(13)
    identifiers = {
        "".join(map(str.title, rng.choices(IDENTIFIER_PARTS, k=12)))[:22]
        for _ in range(3000)
    }
    tokens = [generate_random_string(rng, "base62", 22) for _ in range(500)] + sorted(
        identifiers
    )

    def measure_recall_and_fdr(target_fdr):
        result = collect_secret_spans(
            spark, enumerate(tokens), false_discovery_rate=target_fdr
        )
        flagged = [i for i, spans in result if spans]
        return sum(i < 500 for i in flagged) / 500, sum(
            i >= 500 for i in flagged
        ) / len(flagged)

    (recall, observed_fdr), (_, uncontrolled_fdr) = measure_recall_and_fdr(
        0.1
    ), measure_recall_and_fdr(1)
    assert recall > 0.85 and observed_fdr < 0.25 < uncontrolled_fdr


def test_many_random_tokens_matching_a_rule_yield_no_duplicate_spans(spark):
    rng = random.Random(14)
    text = "\n".join(generate_random_string(rng, "hex", 32) for _ in range(20_000))
    assert collect_secret_spans(spark, [(1, text)]) == [(1, reference_spans(text))]


def test_empty_table(spark):
    assert collect_secret_spans(spark, []) == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    results_by_doc = {
        row[0]: row[1:] for row in collect_tuples(jobs.secret_spans(spark, sample_dir))
    }
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert len(results_by_doc) == len(rows)
    for doc_id, text in rows:
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in SECRET_RULES]
        assert results_by_doc[doc_id][:4] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                s for s in results_by_doc[doc_id][4].split(",") if "random" not in s
            )
            == serialized_spans
        )
    assert sum(row[-1] > 0 for row in results_by_doc.values()) < 0.01 * len(rows)
