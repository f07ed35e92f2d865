"""Small synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc host salt key node words counts kept n_lines n_words recurring position width "
    "shingle standing root known start"
).split()
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words interspersed with English stop words."""
    stop_words = "the of and to with".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.2
            else f"w{rng.randrange(vocabulary)}"
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random edits, each deleting a word or replacing it with one or two words."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"x{rng.randrange(50)}"] * rng.randrange(
            len(words) < 2, 3
        )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[Row]:
    """Build rows with null, blank, unusual and very long texts, plus null and duplicate IDs."""
    rng = random.Random(1)
    dup_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " ",
        " \t\r\n\v\f ",
        "one",
        "  Two\tWords \n",
        "non breaking and\x85other\x1cspaces stay inside",
        "ÉCOLE İstanbul ΣΟΦΟΣ K é ́a 😀😀 中文字符 \x00 ﻿ �",
        "<s> </s> <unk> a<|endoftext|>b <|startoftext|> ▁marked▁▁space ▁",
        "it's 12345 they'll" + " " * 40 + "end. ",
        "echo " * 300,
        "tick tock " * 150,
        "same line\nsame line\n\n \nsame line\r\nlast",
        generate_text(rng, 60_000),
    ]
    rows: list[Row] = list(enumerate(texts, start=first_id))
    dup_id = first_id + len(rows)
    return [
        *rows,
        (dup_id, dup_text),
        (dup_id, dup_text),
        (dup_id, generate_text(rng, 30)),
        (None, dup_text),
    ]


def make_whitespace_rows(n_rows: int = 4000) -> list[Row]:
    """Build short texts that mix Unicode whitespace with letters, marks and special tokens."""
    rng = random.Random(4)
    spaces = [" ", " ", " ", "  ", *"\n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000"]
    parts = [*spaces, "the", "ing", "'s", "<|endoftext|>", *"é\u0301Σ中“😀<;7"]
    return [
        (i, "".join(rng.choices(parts, k=rng.randrange(16)))) for i in range(n_rows)
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose name collisions."""
    return table(spark, rows, "doc_id long, text string", n_partitions)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``schema`` plus extra columns that expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(n_partitions)
        .withColumns(extra_columns)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only ``columns``."""
    result = result.select(list(columns)) if columns else result
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
