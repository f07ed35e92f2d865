"""Test that every corpus pipeline stage takes effect and that clean documents are preserved."""

import random

import pytest

import corpus_pipeline
from ackline.llm.shuffles import SMALL_ARROW_BATCH_CONF, settle
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, items):
    doc_rows = [(doc_id, text, "en", "site", None) for doc_id, text in rows]
    table(spark, doc_rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = [generate_text(rng, 120) for _ in range(20)]
    benchmark_text = generate_text(rng, 30)
    rows = [
        (i, f"Subscribe to the letter\n{text}") for i, text in enumerate(clean_texts)
    ]
    rows += [
        (20, "### $$$ " * 50),
        (21, None),
        (22, f"{clean_texts[0]} again"),
        (23, clean_texts[1]),
    ]
    rows += [(24, f"{generate_text(rng, 100)} {benchmark_text}")]
    docs_df = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = settle(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            sorted(
                set(collect_tuples(docs_df, "doc_id"))
                - set(collect_tuples(output_df, "doc_id"))
            )
        )
        docs_df = output_df
    assert dropped_by_stage == [[(20,), (21,)], [], [(22,), (23,)], [(24,)]]
    expected = [(i, text, len(text)) for i, text in enumerate(clean_texts)]
    assert sorted(collect_tuples(docs_df, "doc_id", "text", "n_chars")) == expected

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for sequence in sequences for piece in sequence.pieces} == set(
        range(20)
    )


@pytest.mark.parametrize(
    ("rows", "packed"), [([], set()), (make_edge_case_rows(0), {13, 14})]
)
def test_runs_end_to_end_on_empty_and_edge_case_tables(spark, tmp_path, rows, packed):
    write_corpus(spark, tmp_path, rows, [(None, None)])
    for conf_key in SMALL_ARROW_BATCH_CONF:
        spark.conf.unset(conf_key)
    original_conf = spark.conf.getAll
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    } == packed
    assert spark.conf.getAll == original_conf
