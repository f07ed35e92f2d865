"""Corpus operators wrapped as ``(spark, data_dir)`` jobs with their production settings.

``data_dir`` contains the ``documents``, ``pages`` and ``benchmark`` Parquet tables. The jobs
output digests in place of long texts and lists; the underlying operators return the full text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.llm.boilerplate import strip_boilerplate
from ackline.llm.contamination import measure_contamination
from ackline.llm.extraction import extract_main_text
from ackline.llm.language_model import train_language_model
from ackline.llm.near_duplicates import find_near_duplicate_components
from ackline.llm.packing import SEQUENCE_LENGTH, pack_sequences, build_piece_index
from ackline.llm.quality import BASE_RULES, assess_quality
from ackline.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_TOKEN_PATTERN,
    find_secrets,
)
from ackline.llm.substrings import remove_repeated_passages
from ackline.llm.token_counts import count_tokens, verify_vocabulary
from ackline.sources.tables import load_table, load_tables

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
HOLDOUT_MODULUS = 10


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than one sequence."""
    vocabulary = verify_vocabulary(
        resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    counts = count_tokens(load_table(spark, data_dir, "documents"), vocabulary)
    over_limit = (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document piece."""
    docs = load_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return build_piece_index(pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT_ID))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules and which rules it violates."""
    base_rules = F.lit([rule.measure for rule in BASE_RULES])
    return assess_quality(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many documents from the same source."""
    stripped = strip_boilerplate(
        load_table(spark, data_dir, "documents"), host="source"
    )
    return stripped.withColumnRenamed("host", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the corpus with a 10% holdout, then score every document.

    Documents with a null id are in neither split, and their ``held_out`` is null.
    """
    docs = load_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, with a digest of the matched ids."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]
    return find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, known_kinds),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_TOKEN_PATTERN.kind),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicate_components(load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from an earlier one and hash the remaining text."""
    deduped = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
