"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring texts.

Training uses Spark to write unpruned counts to sorted hash arrays on shared storage. Scoring
needs no shuffle: workers memory-map the arrays, so all tasks on a machine share one copy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackline.journal import resolve_location
from ackline.llm.expressions import doc_id, sanitize_text
from ackline.llm.hash_arrays import HashTable, Shard, TableLocation
from ackline.llm.ngram_counts import (
    N_STATISTICS,
    TokenBatch,
    count_ngrams,
    count_words,
    hash_ngrams,
)
from ackline.llm.words import chunk_batches, sum_segments
from ackline.session import get_shuffle_partitions, workspace

NGRAM_ORDER = 3
TOKENS_PER_SHARD = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDOCOUNT = 0.1
MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's table locations and corpus-level statistics."""

    vocabulary: TableLocation
    tables: list[TableLocation]
    n_words: int
    n_tokens: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def load(cls, folder: str) -> LanguageModel:
        """Load the model most recently saved to ``folder``."""
        filesystem, path = resolve_location(f"{folder}/{MANIFEST_FILE}")
        with filesystem.open_input_stream(path) as stream:
            manifest = json.loads(stream.read())
        tables = [TableLocation(**table) for table in manifest.pop("tables")]
        return cls(TableLocation(**manifest.pop("vocabulary")), tables, **manifest)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` per row.

        ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability
        under a smoothed unigram model. All out-of-vocabulary words are treated as one unknown
        word. A null or empty text consists of just the end-of-text token.
        """
        for table in (self.vocabulary, *self.tables):
            table.distribute(docs.sparkSession)
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = docs.select(doc_id(), sanitize_text()).mapInArrow(
            self._score_batches, schema
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocab_table = self.vocabulary.open()
        tables = [table.open() for table in self.tables]
        base_total = self.n_tokens + BASE_PSEUDOCOUNT * (self.n_words + 1)
        for chunk in chunk_batches(batches):
            tokens = TokenBatch.of(chunk["text"], vocab_table, padding=len(tables) - 1)
            base_log_probs = np.log10((tokens.counts + BASE_PSEUDOCOUNT) / base_total)
            log_probs = np.log10(self._probabilities(tokens, tables))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(tokens.bounds),
                    "n_known": sum_segments(tokens.counts > 0, tokens.bounds),
                    "base_score": np.add.reduceat(base_log_probs, tokens.bounds[:-1]),
                    "score": np.add.reduceat(log_probs, tokens.bounds[:-1]),
                }
            )

    def _probabilities(self, tokens: TokenBatch, tables: list[HashTable]) -> np.ndarray:
        """Interpolate from a uniform distribution up through each order, skipping unseen contexts."""
        probs = np.full(len(tokens.places), 1 / (self.n_words + 1))
        context = np.array([self.empty_context])
        for order, (table, discounts) in enumerate(
            zip(tables, self.discounts), start=1
        ):
            end_positions = np.arange(order - 1, len(tokens.ids))
            stats = _look_up(table, tokens.grams(order, end_positions))
            token_rows = tokens.places - (order - 1)
            counts = stats[:, 0][token_rows]
            totals = context[:, 0]
            discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            backoff_mass = sum(
                context[:, 1 + i] * discount for i, discount in enumerate(discounts)
            )
            np.divide(
                discounted + backoff_mass * probs, totals, out=probs, where=totals > 0
            )
            context = stats.take(token_rows - 1, axis=0)[:, 1:]
        return probs


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = NGRAM_ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train a model on ``docs`` and save it to a shared ``folder`` (scratch space by default).

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text
    token. Duplicate rows are counted each time. If ``docs`` is empty, every text has probability 1.
    ``tokens_per_shard`` bounds the memory of a counting task, at about 250 bytes per token.
    """
    if order < 1:
        raise ValueError(f"order must be positive, not {order}")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    folder = folder or workspace(spark, "language-model")
    prefix = f"{folder}/{uuid.uuid4().hex}"

    vocabulary = TableLocation(
        f"{prefix}-words", get_shuffle_partitions(spark), n_values=2
    )
    n_words, n_tokens = count_words(texts, vocabulary)
    vocabulary.distribute(spark)
    n_shards = max(
        spark.sparkContext.defaultParallelism, ceil(n_tokens / tokens_per_shard)
    )
    tables = [
        TableLocation(f"{prefix}-{n}-grams", n_shards, N_STATISTICS if n < order else 1)
        for n in range(1, order + 1)
    ]
    count_ngrams(texts, vocabulary, tables)

    counts_of_counts = _compute_counts_of_counts(spark, tables)
    total, n1, n2, *n3_plus = counts_of_counts[0]
    discounts = [
        estimate_discounts(order_counts[1:5]) for order_counts in counts_of_counts
    ]
    empty_context = [total, n1, n2, sum(n3_plus)]
    model = LanguageModel(
        vocabulary, tables, n_words, n_tokens, discounts, empty_context
    )
    filesystem, path = resolve_location(f"{folder}/{MANIFEST_FILE}")
    with filesystem.open_output_stream(path) as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def estimate_discounts(n: Sequence[int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from ``n``, the counts-of-counts for 1 to 4."""
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        discounts = [
            count - (count + 1) * y * n[count] / n[count - 1] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _look_up(table: HashTable, ngrams: list[np.ndarray]) -> np.ndarray:
    """Look up n-gram statistics. Unigrams repeat heavily, so they are deduplicated first."""
    if len(ngrams) > 1:
        return table.look_up(hash_ngrams(ngrams))
    encoded = pa.array(ngrams[0]).dictionary_encode()
    stats = table.look_up(hash_ngrams([encoded.dictionary.to_numpy()]))
    return stats.take(encoded.indices.to_numpy(), axis=0)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[TableLocation]
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with count 1, 2, 3, 4 and 5+."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for index, table in enumerate(tables):
                shard = Shard.read(table.file(shard_id))
                counts = shard.value_rows[:, 0].astype(np.int64)
                n = shard.uses.astype(np.int64)
                yield pa.record_batch(
                    {"table": np.full_like(n, index), "count": counts, "n": n}
                )

    count, n = F.col("count"), F.col("n")
    bin_totals = [
        F.sum(F.when(F.least(count, F.lit(5)) == c, n).otherwise(0))
        for c in range(1, 6)
    ]
    counts = spark.range(tables[0].n_shards).mapInArrow(
        read_shards, "table long, count long, n long"
    )
    rows = counts.groupBy("table").agg(F.sum(count * n), *bin_totals).collect()
    return [list(row[1:]) for row in sorted(rows)]
