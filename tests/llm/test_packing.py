"""Test that sequence packing preserves tokenized documents exactly and adds little padding."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ackline.llm import jobs, word_encoder
from ackline.llm.packing import HarmonicPacker, Piece, pack_sequences
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    make_whitespace_rows,
    read_sample_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenize(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def pack_lengths(lengths, **packer_kwargs):
    pieces = [Piece(i, 0, length, np.zeros(length)) for i, length in enumerate(lengths)]
    sequences = HarmonicPacker(**packer_kwargs).pack(pieces)
    return [(k, [len(piece.ids) for piece in pieces]) for k, pieces in sequences]


def test_harmonic_classes_match_hand_computed_values():
    packed = pack_lengths(
        [60, 40, 30, 45, 26, 33, 5, 230], capacity=100, n_classes=5, max_waste=1
    )
    assert packed[:3] == [(1, [60]), (2, [40, 45]), (3, [30, 26, 33])]
    assert packed[3:] == [(1, [100]), (1, [100]), (5, [5, 30])]


def test_splits_documents_that_exceed_max_waste():
    packed = pack_lengths([75, 75, 75, 75], capacity=100, n_classes=5, max_waste=0.02)
    assert packed == [(2, [50, 50]), (2, [50, 50]), (4, [25, 25, 25, 25])]


def test_class_k_sequences_contain_k_pieces():
    rng = random.Random(5)
    lengths = [1 + int(rng.lognormvariate(6, 1.3)) for _ in range(5000)]
    packed = pack_lengths(lengths, capacity=4096, n_classes=16, max_waste=0.02)
    fixed_count_sequences = [(k, pieces) for k, pieces in packed if k < 16]
    assert len(fixed_count_sequences) > 0.8 * len(packed)
    assert all(
        len(pieces) == k and {4096 // n for n in pieces} == {k}
        for k, pieces in fixed_count_sequences
    )
    assert (
        sum(sum(pieces) for _, pieces in packed)
        == sum(lengths)
        > 0.98 * 4096 * len(packed)
    )


def test_encoder_matches_tokenizer_when_cache_overflows(path, tokenize, monkeypatch):
    monkeypatch.setattr(word_encoder, "CACHED_WORDS", 50)
    encoder = word_encoder.WordEncoder(Path(path).read_bytes())
    rng = random.Random(2)
    for text in [generate_text(rng, 40, vocabulary=80) for _ in range(20)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenize(text)[:-1]


def test_cache_size_is_bounded_for_texts_without_spaces(path, tokenize):
    encoder = word_encoder.WordEncoder(Path(path).read_bytes())
    cache_sizes = []
    for text in [f"{number}{'中文字符' * 200}" for number in range(10, 40)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenize(text)[:-1]
        cache_sizes.append(encoder.cached_bytes)
    assert max(cache_sizes) < 2 * cache_sizes[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_unicode_whitespace(name):
    tokenizer_json = Path(jobs.resolve_tokenizer_path(name)).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = word_encoder.WordEncoder(tokenizer_json)
    texts = pa.array([text for _, text in make_whitespace_rows()])
    for batch in (texts[:1000], texts[1000:], pa.array(["", ""])):
        token_ids, offsets = encoder.encode(batch)
        expected = [
            tokenizer.encode(t, add_special_tokens=False).ids for t in batch.to_pylist()
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_rejects_tokenizer_whose_tokens_can_span_words():
    no_split_tokenizer, multiword_tokenizer = (
        Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
        for _ in "ab"
    )
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    multiword_tokenizer.add_tokens(["two words"])
    for tokenizer in (no_split_tokenizer, multiword_tokenizer):
        with pytest.raises(ValueError, match="independently"):
            word_encoder.WordEncoder(tokenizer.to_str().encode())


def test_round_trips_edge_case_rows(spark, path, tokenize):
    rows = make_edge_case_rows()
    actual = []
    for sequence in pack_sequences(
        create_documents_df(spark, rows), path, 2, capacity=256
    ).collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(token_ids) == sequence.n_tokens <= 256
        assert sequence.n_padding == (
            0 if len(token_ids).bit_count() == 1 else 256 - len(token_ids)
        )
        for piece in sequence.pieces:
            piece_tokens = enumerate(
                token_ids[piece.offset : piece.offset + piece.length], start=piece.start
            )
            actual += [
                (str(piece.doc_id), piece.doc_tokens, position, token)
                for position, token in piece_tokens
            ]
    tokenized = [(str(doc_id), tokenize(text)) for doc_id, text in rows]
    expected = [
        (i, len(token_ids), *entry)
        for i, token_ids in tokenized
        for entry in enumerate(token_ids)
    ]
    assert sorted(actual) == sorted(expected)


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    rows = make_edge_case_rows()
    forward_df, reversed_df = (
        pack_sequences(create_documents_df(spark, r, 1), path, 2)
        for r in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_handles_empty_table(spark, path):
    assert pack_sequences(create_documents_df(spark, []), path, 2).count() == 0


def test_job_packs_all_tokens_in_sample_data(spark, tokenize, sample_dir):
    result_df = jobs.packed_pieces(spark, sample_dir)
    tokens_by_doc = {
        i: tokenize(text)
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    pieces = collect_tuples(result_df.drop("harmonic_class"))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.98 * 4096 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(result_df)
