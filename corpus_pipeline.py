"""Build training sequences from raw documents: filter, clean, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns. Null, empty and duplicate rows are handled as documented by
each operator; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.llm.boilerplate import with_boilerplate_removed
from ackline.llm.contamination import drop_contaminated
from ackline.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from ackline.llm.near_duplicates import keep_one_per_component
from ackline.llm.packing import pack_sequences
from ackline.llm.quality import filter_by_quality
from ackline.llm.shuffles import SHUFFLE_CLEANUP_CONF, SMALL_ARROW_BATCH_CONF
from ackline.session import (
    read_parquet,
    temporary_workspace,
    using_defaults,
    workspace,
    write_parquet,
)
from ackline.sources.tables import load_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many pages of the same source and recompute ``n_chars``."""
    cleaned_docs = with_boilerplate_removed(docs, host="source")
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return keep_one_per_component(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content matches the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per training sequence.

    Earlier stages grow the executor heaps, leaving little memory for Python workers. The result is
    evaluated lazily, so this sets a small Arrow batch size on the session unless one is already set.
    """
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    The outputs remain in scratch space. Each stage's temporary data is removed when it finishes,
    and the session config is restored.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = workspace(spark, name)
        with temporary_workspace(spark), using_defaults(
            spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
        ):
            result = stage(spark, docs, sf_dir)
            write_parquet(result, location)
        docs = read_parquet(spark, result.schema, location)
    return docs
