"""Test that results are unchanged when every input task fails once after emitting its rows."""

import random

import pytest
from pyspark import TaskContext

from ackline.llm import jobs
from ackline.llm.language_model import train_language_model
from ackline.llm.packing import pack_sequences, build_piece_index
from ackline.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_tuples,
)

OPERATORS = {
    "packing": lambda docs_df: build_piece_index(
        pack_sequences(
            docs_df,
            jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
            2,
            capacity=512,
        )
    ),
    "scoring": lambda docs_df: train_language_model(docs_df).score(docs_df),
    "passages": lambda docs_df: remove_repeated_passages(docs_df).drop("removed"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_produce_same_rows(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    rng = random.Random(15)
    base_text = generate_text(rng, 200)
    docs_df = create_documents_df(
        spark,
        [(i, apply_random_edits(rng, base_text, i)) for i in range(30)],
        n_partitions=2,
    )
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert_same_rows(
        collect_tuples(OPERATORS[name](flaky_df)),
        collect_tuples(OPERATORS[name](docs_df)),
    )
