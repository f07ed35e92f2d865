"""Harmonic bin packing of tokenized documents into training sequences.

A piece belongs to class ``k`` if ``k`` such pieces fit into a sequence but ``k + 1`` do not, and
a sequence of that class is emitted as soon as it holds ``k`` pieces. Pieces too small for any
class are concatenated. The algorithm is online and keeps only one open sequence per class, so
each task packs its own partition without a shuffle.

Unsplit documents could waste up to half of their slots. A document that would need too much
padding is split: the first piece exactly fills a slot of the next class, and the remainder is
reclassified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ackline.llm.expressions import doc_id, sanitize_text
from ackline.llm.word_encoder import WordEncoder
from ackline.llm.words import chunk_batches

SEQUENCE_LENGTH = 4096
N_CLASSES = 16
MAX_PADDING_FRACTION = 0.02

TOKEN_ID_BYTES = 4
SEQUENCES_PER_BATCH = 256
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = (
    "sequence_id long, harmonic_class long, n_tokens long, n_padding long, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in PIECE_FIELDS)}>>"
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` ids and the remainder, which may be empty."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class HarmonicPacker:
    """Packs a stream of documents into sequences, each a ``(harmonic_class, pieces)`` tuple."""

    def __init__(self, capacity: int, n_classes: int, max_waste: float) -> None:
        self._capacity = capacity
        self._last_class = n_classes
        self._max_waste = max_waste
        self._open: dict[int, list[Piece]] = {}
        self._small: list[Piece] = []
        self._room = capacity

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Pack all documents, then repack incomplete sequences together with the small pieces."""
        for document in documents:
            yield from self._place(document)
        for pieces in self._open.values():
            for piece in pieces:
                yield from self._lay_end_to_end(piece)
        if self._small:
            yield self._last_class, self._small

    def _place(self, remainder: Piece) -> Iterator[tuple[int, list[Piece]]]:
        while length := len(remainder.ids):
            harmonic_class = self._capacity // length
            padding = (
                self._capacity // harmonic_class - length if harmonic_class else np.inf
            )
            if padding > self._max_waste * min(remainder.doc_tokens, self._capacity):
                harmonic_class += 1
            if harmonic_class >= self._last_class:
                yield from self._lay_end_to_end(remainder)
                return
            piece, remainder = remainder.cut(self._capacity // harmonic_class)
            self._open.setdefault(harmonic_class, []).append(piece)
            if len(self._open[harmonic_class]) == harmonic_class:
                yield harmonic_class, self._open.pop(harmonic_class)

    def _lay_end_to_end(self, remainder: Piece) -> Iterator[tuple[int, list[Piece]]]:
        while len(remainder.ids):
            piece, remainder = remainder.cut(self._room)
            self._small.append(piece)
            self._room -= len(piece.ids)
            if not self._room:
                yield self._last_class, self._small
                self._small, self._room = [], self._capacity


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
    n_classes: int = N_CLASSES,
    max_waste: float = MAX_PADDING_FRACTION,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with ``token_ids`` and ``pieces``.

    ``eos_token_id`` is appended to each document, so a null or empty text yields only that id.
    Every row is packed, including duplicates. ``token_ids`` holds little-endian unsigned 32-bit
    ids without padding; ``n_padding`` is the padding needed to reach ``capacity``, or 0 if the
    sequence length is a power of two. A document leaves at most ``max_waste`` times its length
    unused in a slot; at 1, only documents longer than a sequence and small or leftover ones are
    split.

    Sequence ids are unique but not consecutive. Documents are sorted within each partition so
    that a retried task produces the same sequences.
    """
    if capacity < 1 or n_classes < 1 or max_waste < 0:
        raise ValueError(
            "capacity and n_classes must be positive, and max_waste not negative"
        )
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    # Validate the tokenizer on the driver to fail before any task starts.
    WordEncoder(tokenizer_bytes)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_bytes}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordEncoder(
                tokenizer_bc.value["definition"]
            )
        for chunk in chunk_batches(batches):
            ids, bounds = tokenizer_bc.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids.astype("<u4"), bounds[1:], eos_token_id)
            bounds = (bounds + np.arange(len(bounds))).tolist()
            for document_id, start, end in zip(
                chunk["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(document_id, 0, end - start, ids[start:end].copy())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = HarmonicPacker(capacity, n_classes, max_waste).pack(
            tokenize(batches)
        )
        sequences_with_ids = enumerate(
            sequences, start=TaskContext.get().partitionId() << 32
        )
        for batch in batched(sequences_with_ids, SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence_row(sequence_id, *sequence, capacity)
                for sequence_id, sequence in batch
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, _sequence_arrow_type())
            )

    sorted_docs = docs.select(doc_id(), sanitize_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and a CRC-32 of its ids."""

    def with_checksum(piece: Column) -> Column:
        ids = F.substring(
            "token_ids",
            piece["offset"] * TOKEN_ID_BYTES + 1,
            piece["length"] * TOKEN_ID_BYTES,
        )
        return piece.withField("ids_crc32", F.crc32(ids))

    pieces = sequences.select(
        "sequence_id", "harmonic_class", F.inline(F.transform("pieces", with_checksum))
    )
    doc_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return pieces.select(*doc_columns, "sequence_id", "offset", "harmonic_class")


def _build_sequence_row(
    sequence_id: int, harmonic_class: int, pieces: list[Piece], capacity: int
) -> tuple:
    piece_rows, n_tokens = [], 0
    for piece in pieces:
        piece_rows.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    n_padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    token_ids = b"".join(piece.ids.tobytes() for piece in pieces)
    return sequence_id, harmonic_class, n_tokens, n_padding, token_ids, piece_rows


def _sequence_arrow_type() -> pa.StructType:
    int_columns = ("sequence_id", "harmonic_class", "n_tokens", "n_padding")
    int_fields = [(name, pa.int64()) for name in int_columns]
    piece_type = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
    return pa.struct(
        [*int_fields, ("token_ids", pa.binary()), ("pieces", pa.list_(piece_type))]
    )
