"""Test sum-of-squares sequence packing and compare its token ids with the reference tokenizer."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing, reports
from tallyhouse.llm.byte_pairs import CachingEncoder
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    read_parquet_rows,
)

SPACES = " \n\t\r\x1c\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [*SPACES, *"\x7fazZé×ÿ1.'日€", "  ", "'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def path():
    return reports.resolve_tokenizer_path(reports.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def forgetful_encoder(path):
    return CachingEncoder(Path(path).read_text(encoding="utf-8"), memo_bytes=2000)


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, encode, texts):
    token_ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [[*ids, 0] for ids in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_each_placement_minimises_the_sum_of_squares():
    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(20)

    def compute_placement_cost(level, length):
        counts = Counter(
            sum(piece.length for piece in sequence) for sequence in packer.sequences()
        )
        counts.update({level: -1, level + length: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 20))

    for doc_index in range(200):
        length = rng.randint(1, 20)
        candidate_levels = [
            level for level in range(21 - length) if packer.levels[level] or not level
        ]
        min_cost = min(
            compute_placement_cost(level, length) for level in candidate_levels
        )
        packer.add(packing.Piece(doc_index, 0, length))
        assert (packer.levels**2).sum() == min_cost


def test_packing_limits_document_splits_and_padding():
    rng = random.Random(0)
    lengths = [rng.randint(1, 800) for _ in range(5000)]
    sequences = packing.pack_lengths(lengths, 1024)
    split_docs = {
        piece.document for sequence in sequences for piece in sequence if piece.start
    }
    assert len(split_docs) < 0.02 * len(lengths)
    assert sum(lengths) > 0.995 * 1024 * len(sequences)


def test_sample_corpus_packs_all_tokens_densely(spark, small_feeds, encode):
    pieces = sorted(reports.packed_pieces(spark, small_feeds).collect())
    rows = read_parquet_rows(small_feeds, "documents", "doc_id", "text")
    token_ids = {doc_id: np.array(encode(text), "<u4") for doc_id, text in rows}
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        max(sequence_lengths(pieces)) == 1024
        and np.mean(sequence_lengths(pieces)) > 1010
    )


def test_edge_case_packing_is_independent_of_row_order(spark, path, encode):
    rows = edge_case_documents()
    pieces, reordered_pieces = (
        packing.pack_documents(df, path, 64, stream_bytes=100_000).collect()
        for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(3))
    )
    assert (
        Counter(pieces) == Counter(reordered_pieces)
        and max(sequence_lengths(pieces)) == 64
    )
    actual = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert actual == Counter(
        (row[0], *token) for row in rows for token in enumerate(encode(row[1]))
    )


def test_assembled_sequences_are_padded(spark, path, encode):
    text = random_text(1, 5)
    pieces = packing.pack_documents(documents(spark, [(7, text), (8, None)]), path, 64)
    (sequence,) = packing.assemble_sequences(pieces, 64, pad_id=300).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([7, 8], [len(encode(text)), 1])
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*encode(text), 0, *[300] * 64][:64]
    )


def test_handles_empty_input_and_null_text(spark, path):
    assert packing.pack_documents(documents(spark, []), path).collect() == []
    eos_only_df = packing.pack_documents(documents(spark, [(1, None)]), path)
    assert eos_only_df.collect() == [(1, 0, 1, 1, 0, 0, bytes(4))]


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(
            documents(spark, []), reports.resolve_tokenizer_path("word_bpe_49k.json")
        )
