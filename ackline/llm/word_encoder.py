"""Token encoding with a per-word LRU cache, for tokenizers that encode words independently."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from ackline.llm.words import WordBatch, lengths_to_bounds

CACHED_WORDS = 1_000_000
# Longer words, such as whole paragraphs in a script without spaces, are evicted after one batch.
MAX_CACHED_WORD_BYTES = 64
WORDS_PER_CALL = 200
WORD_SPLIT_TEST_TEXT = " It's  a\ttest,\nÉté ́x 42 !?\r\n"
# UTF-8 lead bytes of whitespace characters, plus the control characters.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class WordEncoder:
    """Caching encoder for a ``tokenizers`` definition. Does not add special tokens.

    Raises ValueError unless the tokenizer discards whitespace or is a plain byte-level tokenizer.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split = _get_word_splitter(self._tokenizer)
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.string())
        self._ids = self._tokenize(self._words)
        expected_ids = self._tokenizer.encode(
            WORD_SPLIT_TEST_TEXT, add_special_tokens=False
        ).ids
        if self.encode(pa.array([WORD_SPLIT_TEST_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "the tokenizer does not encode words independently of each other"
            )

    @property
    def cached_bytes(self) -> int:
        """The size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._ids.nbytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, and each text's offsets in it."""
        words = self.pre_tokens(texts)
        distinct_word_ids = self._look_up(words.distinct.cast(pa.string()))
        ids_per_word = distinct_word_ids.take(words.index)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Split texts into pre-tokens that encode to the same ids in isolation as in context."""
        return self._split(texts)

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._tokenize(pre_tokens).value_lengths().to_numpy()

    def vocabulary(self) -> list[str]:
        """Return the possible surface forms of the vocabulary entries."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        entries = {entry.removesuffix(suffix) for entry in self._tokenizer.get_vocab()}
        decoder = decoders.ByteLevel()
        return sorted(entries | {decoder.decode([entry]) for entry in entries})

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of ``words``, which must be distinct, and update the LRU cache."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        is_miss = np.ones(len(words), bool)
        is_miss[word_indices[is_hit]] = False
        cached_ids = self._ids.filter(is_hit)
        new_ids = self._tokenize(words.filter(is_miss))
        order = np.argsort(np.append(word_indices[is_hit], np.flatnonzero(is_miss)))
        ids = pa.concat_arrays([cached_ids, new_ids]).take(order)
        keep_mask = ~is_hit & (
            pc.binary_length(self._words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        keep_mask &= np.cumsum(keep_mask, dtype=np.int32) <= CACHED_WORDS - len(words)
        self._words = self._words.filter(keep_mask)
        self._words = pa.concat_arrays([words, self._words])
        self._ids = self._ids.filter(keep_mask)
        self._ids = pa.concat_arrays([ids, self._ids])
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, self._id_type)]
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._id_type))
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return pa.ListArray.from_arrays(
            lengths_to_bounds(lengths).astype(np.int32), np.concatenate(ids)
        )


def _get_word_splitter(tokenizer: Tokenizer) -> Callable[[pa.Array], WordBatch]:
    """Return a function that splits texts into words without changing their token ids.

    The byte-level regex always starts a match at a space that is not followed by whitespace. Added
    tokens are extracted before the regex runs, so a space before one is not a safe split point.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.content.split() != [token.content] for token in added_tokens):
        raise ValueError(
            "an added token holds white space, so words do not encode independently"
        )
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or tokenizer.normalizer
        or any(token.rstrip for token in added_tokens)
    ):
        return WordBatch.split
    is_word_start = np.ones(256, bool)
    is_word_start[
        [*WHITESPACE_LEAD_BYTES, *(token.content.encode()[0] for token in added_tokens)]
    ] = False

    def find_split_offsets(content: np.ndarray) -> np.ndarray:
        space_offsets = np.flatnonzero(content[:-1] == ord(" "))
        return space_offsets[is_word_start[content[space_offsets + 1]]]

    return partial(WordBatch.cut, places=find_split_offsets)
