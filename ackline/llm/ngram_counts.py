"""Compute the n-gram statistics for a Kneser-Ney model, with one shuffle per order.

Each shuffle aggregates rows by n-gram. Every distinct n-gram then emits two rows for the next
lower order: a continuation count for its suffix and successor statistics for its prefix. Rows are
pre-aggregated map-side and partitioned by the hash of the whole n-gram, so frequent words and
contexts do not cause skew. There is about one row per token, so rows are shuffled as compressed
blocks of word ids. Each order's totals are materialized before the next order starts, which
releases its shuffle data and truncates the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ackline.llm.hash_arrays import (
    HashTable,
    Shard,
    TableLocation,
    downcast_integers,
    get_shard_ids,
)
from ackline.llm.shuffles import settle
from ackline.llm.words import (
    WordBatch,
    lengths_to_bounds,
    combine_hashes,
    chunk_batches,
    mix64,
    concat_ranges,
    find_run_starts,
    argsort_uint64,
)

# Id 0 is the unknown word and id 1 is start-of-text padding. End-of-text counts as a regular word.
START_ID, FIRST_WORD_ID = 1, 2
END_TOKEN_HASH = np.uint64(0)
# Per n-gram: its count, then its context statistics (the total count of its successors and the
# number of successors with a count of 1, 2 and 3+).
N_STATISTICS = 5
BLOCK_SCHEMA = "shard int, widths binary, block binary"


@dataclass(frozen=True)
class TokenBatch:
    """Left-padded texts encoded as word ids. ``places`` holds the non-padding token positions."""

    ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashTable, padding: int) -> TokenBatch:
        """Tokenize ``texts`` and look up each token, including end-of-text, in ``vocabulary``."""
        hashes, index, bounds = _tokenize_texts(texts)
        entries = vocabulary.look_up(hashes)
        ids = np.full(len(index) + padding * len(texts), START_ID)
        positions = concat_ranges(
            bounds[:-1] + padding * np.arange(1, len(texts) + 1), np.diff(bounds)
        )
        ids[positions] = entries[:, 0][index]
        return cls(downcast_integers(ids), positions, entries[:, 1][index], bounds)

    def grams(self, order: int, places: np.ndarray) -> list[np.ndarray]:
        """Return the word id columns of the n-grams ending at the positions in ``places``."""
        return [self.ids[places - offset] for offset in reversed(range(order))]


@dataclass(frozen=True)
class NgramBatch:
    """A columnar batch of n-grams: word ids, statistics and hashes."""

    words: list[np.ndarray]
    statistics: list[np.ndarray]
    hashes: np.ndarray

    @classmethod
    def summed(
        cls, words: list[np.ndarray], statistics: list[np.ndarray]
    ) -> NgramBatch:
        """Sum the statistics by n-gram and sort the result by hash."""
        hashes = hash_ngrams(words)
        sort_idx = argsort_uint64(hashes)
        bounds = np.append(find_run_starts(hashes[sort_idx]), len(sort_idx))
        sums = [
            downcast_integers(np.diff(lengths_to_bounds(column[sort_idx])[bounds]))
            for column in statistics
        ]
        first_rows = sort_idx[bounds[:-1]]
        return cls([column[first_rows] for column in words], sums, hashes[first_rows])

    @classmethod
    def below(cls, words: list[np.ndarray], counts: np.ndarray) -> NgramBatch:
        """Compute the contributions of distinct n-grams to the next lower order's statistics."""
        is_observed = counts > 0
        words, counts = [column[is_observed] for column in words], counts[is_observed]
        # Nothing can precede the start of a text, so n-grams that begin there keep their raw counts.
        continuations = np.where(words[1] == START_ID, counts, 1)
        successor_stats = [counts, counts == 1, counts == 2, counts >= 3]
        zeros = np.zeros(len(counts), np.uint8)
        return cls.summed(
            [np.concatenate(pair) for pair in zip(words[1:], words)],
            [
                np.append(continuations, zeros),
                *[np.append(zeros, c) for c in successor_stats],
            ],
        )

    def to_blocks(self, n_shards: int) -> pa.Table:
        """Compress byte planes into one row per shard, sorting and delta-encoding first words."""
        shards = get_shard_ids(self.hashes, n_shards)
        spare_bits = 63 - n_shards.bit_length()
        leading_ids = self.words[0].astype(np.int64)
        shift = max(spare_bits - int(leading_ids.max(initial=0)).bit_length(), 0)
        sort_idx = argsort_uint64(
            (shards << spare_bits | leading_ids << shift).view(np.uint64)
        )
        starts = find_run_starts(shards[sort_idx])
        first_words, *rest = (
            column[sort_idx] for column in (*self.words, *self.statistics)
        )
        deltas = first_words - np.roll(first_words, 1)
        deltas[starts] = first_words[starts]
        columns = [deltas, *rest]
        column_planes = [
            column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
        ]
        planes = np.ascontiguousarray(np.vstack(column_planes))
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            _compress_planes(compressor, part)
            for part in np.split(planes, starts, axis=1)[1:]
        ]
        widths = bytes(column.itemsize for column in columns)
        return pa.table(
            {
                "shard": shards[sort_idx[starts]].astype(np.int32),
                "widths": pa.array([widths] * len(blocks), pa.binary()),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def hash_ngrams(words: list[np.ndarray]) -> np.ndarray:
    """Hash each n-gram from its word id columns."""
    return combine_hashes(
        *[mix64(column.astype(np.uint64) + np.uint64(1)) for column in words]
    )


def count_words(texts: DataFrame, vocabulary: TableLocation) -> tuple[int, int]:
    """Write each word's id and count, and return the vocabulary size and total token count.

    Each shard assigns ids in descending count order, so frequent words get small ids without a
    global sort.
    """
    n_shards = vocabulary.n_shards

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, index, _ = _tokenize_texts(chunk["text"])
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "count": np.bincount(index)}
            )

    def write_shard(words: pa.Table) -> pa.Table:
        shard_id = words["shard"][0].as_py()
        words = words.drop_null()
        hashes = words["hash"].to_numpy().view(np.uint64)
        sort_idx = argsort_uint64(hashes)
        counts = words["count"].to_numpy()[sort_idx]
        ranks = np.empty(len(sort_idx), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(sort_idx))
        ids = FIRST_WORD_ID + ranks * n_shards + shard_id
        Shard.of(hashes[sort_idx], [ids, counts], np.uint64).write(
            vocabulary.file(shard_id)
        )
        return pa.table({"n_words": [len(counts)], "n_tokens": [counts.sum()]})

    words = (
        texts.mapInArrow(count_partition, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .withColumn("shard", F.pmod("hash", F.lit(n_shards)).cast("int"))
    )
    totals = _group_with_all_shards(words, n_shards).applyInArrow(
        write_shard, "n_words long, n_tokens long"
    )
    return tuple(settle(totals).agg(F.sum("n_words"), F.sum("n_tokens")).first())


def count_ngrams(
    texts: DataFrame, vocabulary: TableLocation, tables: list[TableLocation]
) -> None:
    """Write each order's n-gram statistics to ``tables``, which are ordered from unigrams up."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = vocabulary.open()
        for chunk in chunk_batches(batches):
            tokens = TokenBatch.of(chunk["text"], vocab_table, padding=len(tables) - 1)
            ones = np.ones(len(tokens.places), np.uint8)
            ngrams = NgramBatch.summed(tokens.grams(len(tables), tokens.places), [ones])
            yield from ngrams.to_blocks(tables[-1].n_shards).to_batches()

    blocks = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    for order in range(len(tables), 1, -1):
        counts = _aggregate_and_store(blocks, order, tables[order - 1])
        blocks = _derive_lower_order_blocks(counts, order, tables[order - 2].n_shards)
    _aggregate_and_store(blocks, 1, tables[0])


def _aggregate_and_store(
    blocks: DataFrame, order: int, table: TableLocation
) -> DataFrame:
    """Aggregate blocks into ``table`` and return its n-grams and counts, one block per shard."""

    def write_shard(shard: pa.Table) -> pa.Table:
        columns = _unpack_blocks(shard, order + table.n_values)
        ngrams = NgramBatch.summed(columns[:order], columns[order:])
        path = table.file(shard["shard"][0].as_py())
        Shard.of(ngrams.hashes, ngrams.statistics, np.uint32).write(path)
        return replace(ngrams, statistics=ngrams.statistics[:1]).to_blocks(n_shards=1)

    return settle(
        _group_with_all_shards(blocks, table.n_shards).applyInArrow(
            write_shard, BLOCK_SCHEMA
        )
    )


def _derive_lower_order_blocks(
    counts: DataFrame, order: int, n_shards: int
) -> DataFrame:
    def emit_lower_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            *words, ngram_counts = _unpack_blocks(block, order + 1)
            yield from NgramBatch.below(words, ngram_counts).to_blocks(
                n_shards
            ).to_batches()

    return counts.mapInArrow(emit_lower_order, BLOCK_SCHEMA)


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's bounds."""
    words = WordBatch.split(pc.ascii_lower(texts))
    index = np.insert(words.index, words.bounds[1:], len(words.distinct))
    return (
        np.append(words.distinct_hashes(), END_TOKEN_HASH),
        index,
        lengths_to_bounds(words.counts + 1),
    )


def _group_with_all_shards(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by shard, one task each. A null placeholder row ensures empty shards are written."""
    shards = df.sparkSession.range(n_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    with_placeholders = df.unionByName(shards, allowMissingColumns=True)
    return with_placeholders.repartitionById(n_shards, F.col("shard")).groupBy("shard")


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress byte planes into one Zstandard frame, entropy-coding each plane separately."""
    stream = compressor.compressobj(planes.size)
    parts = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([*parts, stream.flush()])


def _unpack_blocks(
    blocks: pa.Table | pa.RecordBatch, n_columns: int
) -> list[np.ndarray]:
    """Decode the output of ``NgramBatch.to_blocks`` into word id and statistics columns."""
    columns = [[np.empty(0, np.uint8)] for _ in range(n_columns)]
    decompressor = zstandard.ZstdDecompressor()
    for widths, block in zip(blocks["widths"].to_pylist(), blocks["block"].to_pylist()):
        if block is not None:
            planes = np.frombuffer(decompressor.decompress(block), np.uint8)
            parts = np.split(
                planes.reshape(sum(widths), -1), np.cumsum(list(widths))[:-1]
            )
            deltas, *rest = (part.T.ravel().view(f"<u{len(part)}") for part in parts)
            for column, values in zip(
                columns, [deltas.cumsum(dtype=deltas.dtype), *rest]
            ):
                column.append(values)
    return [np.concatenate(column) for column in columns]
