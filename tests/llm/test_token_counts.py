"""Test that token counts match those from calling the tokenizer directly."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ackline.llm import jobs
from ackline.llm.token_counts import count_tokens, verify_vocabulary
from ackline.session import using_settings
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_whitespace_rows,
    read_sample_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def encoder():
    return SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.COUNTING_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return verify_vocabulary(jobs.resolve_tokenizer_path(jobs.COUNTING_MODEL))


def sizes(encoder, rows):
    return [
        (i, len((text or "").encode()), len(encoder.encode(text or "")))
        for i, text in rows
    ]


def test_verified_whole_token_encodes_as_one_token_after_word(encoder, vocabulary):
    assert len(vocabulary.whole_tokens) > 10_000
    encoded = encoder.encode([f"a{token}" for token in vocabulary.whole_tokens])
    assert set(map(len, encoded)) == {2}


def test_counts_match_tokenizer_on_edge_cases_and_random_texts(
    spark, encoder, vocabulary
):
    rng = random.Random(3)
    parts = [
        " ",
        "  ",
        "\n",
        "\r",
        "▁",
        "the",
        "ing",
        "é",
        "中",
        "😀",
        ";",
        "{",
        "7",
        "\t",
    ]
    random_rows = [
        (i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(1500)
    ]
    rows = make_edge_case_rows() + random_rows
    counts_df = count_tokens(create_documents_df(spark, rows), vocabulary)
    assert_same_rows(
        collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens"), sizes(encoder, rows)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_are_exact_and_use_fast_path(spark, name):
    path = jobs.resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (-1, "the house of zzyzxq"),
        *make_edge_case_rows(),
        *make_whitespace_rows(),
    ]
    counts = count_tokens(
        create_documents_df(spark, rows), verify_vocabulary(path)
    ).toArrow()
    expected = [
        (i, len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows
    ]
    assert_same_rows(collect_tuples(counts, "doc_id", "n_tokens"), expected)
    assert dict(collect_tuples(counts, "doc_id", "n_whole"))[-1] == 3


def test_supports_arrow_large_var_types(spark, encoder, vocabulary):
    rows = make_whitespace_rows()
    with using_settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}):
        counts_df = count_tokens(create_documents_df(spark, rows), vocabulary)
        assert_same_rows(
            collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens"),
            sizes(encoder, rows),
        )


def test_common_words_skip_bpe_merges(spark, vocabulary):
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "the house of zzyzxq")]), vocabulary
    )
    assert counts_df.first().n_whole == 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, encoder, vocabulary, rows):
    counts_df = count_tokens(create_documents_df(spark, rows), vocabulary)
    assert_same_rows(
        collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens"), sizes(encoder, rows)
    )


def test_job_matches_tokenizer_on_sample_data_without_shuffle(
    spark, encoder, sample_dir
):
    result_df = jobs.token_counts(spark, sample_dir)
    expected = sizes(
        encoder, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_tuples(result_df.drop("n_whole")),
        [(*row, row[2] > 4096) for row in expected],
    )
    assert "Exchange" not in get_physical_plan(result_df)
