"""Exact token counting that skips BPE merging for known single-token strings.

A text's token count is the sum over its pre-tokens, the segments that the tokenizer never merges
across. Many pre-tokens are vocabulary entries, but an entry does not always encode to a single
token, because the merge order may split it differently. Each entry is therefore encoded once up
front. Pre-tokens that match a verified entry count as one token, and only the rest are encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ackline.llm.expressions import doc_id, sanitize_text
from ackline.llm.word_encoder import WordEncoder
from ackline.llm.words import WordBatch, chunk_batches, sum_segments

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Test input that is altered by whitespace trimming, case folding or Unicode normalization.
NORMALIZER_TEST_TEXT = "  A\tﬁ é\n "
CHUNK_BYTES = 16 << 20
MERGE_BATCH_SIZE = 20_000


class SentencePieceEncoder:
    """SentencePiece BPE encoder. Each pre-token is a run of spaces plus the following word."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        expected = f" {NORMALIZER_TEST_TEXT}".replace(" ", SPACE_MARKER)
        if self._processor.normalize(NORMALIZER_TEST_TEXT) != expected:
            raise ValueError(
                "the model must only put a space before a text, not normalize it"
            )

    def vocabulary(self) -> list[str]:
        """Return the pieces that could be a pre-token.

        Raises ValueError if the model has no space token or a piece spans two pre-tokens.
        """
        raw_pieces = self._processor.id_to_piece(
            list(range(self._processor.piece_size()))
        )
        pieces = [piece.replace(SPACE_MARKER, " ") for piece in raw_pieces]
        if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "the model must have a space token and none that spans two words"
            )
        return [piece for piece in pieces if piece.startswith(" ")]

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Add the dummy prefix space to each non-empty text and split before each run of spaces."""

        def find_split_offsets(content: np.ndarray) -> np.ndarray:
            is_space = content == ord(" ")
            return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1

        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        return WordBatch.cut(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), find_split_offsets
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        # Strip the first space: the model adds it back, unless the input is empty.
        unprefixed = pc.utf8_slice_codeunits(pre_tokens, 1)
        lengths = []
        for start in range(0, len(unprefixed), MERGE_BATCH_SIZE):
            batch = (
                unprefixed.slice(start, MERGE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            lengths += map(len, self._processor.encode(batch, num_threads=1))
        return np.maximum(np.array(lengths, np.int32), 1)


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A serialized model, its encoder class, and the pre-tokens that encode to a single token."""

    encoder_type: type[SentencePieceEncoder | WordEncoder]
    model: bytes
    whole_tokens: tuple[str, ...]


def verify_vocabulary(model_path: str) -> VerifiedVocabulary:
    """Load a ``tokenizers`` .json file or SentencePiece model and find its single-token strings.

    Raises ValueError if the model does not encode pre-tokens independently.
    """
    path = Path(model_path)
    encoder_type = WordEncoder if path.suffix == ".json" else SentencePieceEncoder
    model = path.read_bytes()
    encoder = encoder_type(model)
    candidates = pa.array(encoder.vocabulary())
    verified_tokens = candidates.filter(encoder.lengths(candidates) == 1)
    return VerifiedVocabulary(encoder_type, model, tuple(verified_tokens.to_pylist()))


def count_tokens(docs: DataFrame, vocabulary: VerifiedVocabulary) -> DataFrame:
    """Count the tokens in each document, without a shuffle.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` for each input row. ``n_whole`` is
    the number of tokens counted by vocabulary lookup, without merging.

    No BOS or EOS token is added. Special-token strings follow each library's behavior: they are
    ordinary text for SentencePiece and a single token for ``tokenizers``. Null or empty text has
    no tokens.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.model, vocabulary.whole_tokens)
    )
    encoder_type = vocabulary.encoder_type

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model, whole_tokens = vocab_broadcast.value
        encoder = encoder_type(model)
        verified_tokens = pa.array(whole_tokens, pa.large_string())
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            words = encoder.pre_tokens(chunk["text"])
            is_single_token = pc.is_in(words.distinct, verified_tokens).to_numpy(
                zero_copy_only=False
            )
            lengths = np.ones(len(is_single_token), np.int32)
            lengths[~is_single_token] = encoder.lengths(
                words.distinct.filter(~is_single_token)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_tokens": sum_segments(lengths[words.index], words.bounds),
                    "n_whole": sum_segments(is_single_token[words.index], words.bounds),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole long"
    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        count_partition_tokens, schema
    )
