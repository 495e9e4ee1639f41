"""Tests for the token-counting automaton against a reference WordPiece tokenizer."""

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallyhouse.llm import reports
from tallyhouse.llm.word_pieces import PieceCounter, with_token_counts
from tests.llm.corpora import documents, edge_case_documents, read_parquet_rows, words
from tests.support import assert_same_rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=15)


def build_word_piece_model(tokens):
    token_to_id = {token: token_id for token_id, token in enumerate(["[UNK]", *tokens])}
    options = {"continuing_subword_prefix": " ", "max_input_chars_per_word": 10**6}
    return WordPiece(token_to_id, unk_token="[UNK]", **options)


def expected_counts(model, rows):
    for doc_id, text in rows:
        ids = [token.id for word in words(text) for token in model.tokenize(word)]
        yield doc_id, len(words(text)), len(ids), ids.count(0)


def test_greedy_longest_match_does_not_backtrack():
    counter = PieceCounter.from_word_pieces(
        "a ab abcdx ##b ##c ##cdy ##dz ##be".split()
    )
    assert list(map(counter.count, ["abcdz", "abcdx", "abcd", "abe", "b"])) == [
        3,
        1,
        0,
        0,
        0,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14), min_size=5))
def test_counts_match_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, input_words
):
    counter = PieceCounter(initial_pieces, continuation_pieces)
    model = build_word_piece_model(
        [*initial_pieces, *(f" {piece}" for piece in continuation_pieces)]
    )
    for word in input_words:
        assert counter.count(word) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_counts_tokens_in_million_character_word():
    assert (
        PieceCounter(["a"], ["a", "aa", "a" * 50 + "b"]).count("a" * 1_000_001)
        == 500_001
    )


def test_token_counts_on_sample_corpus(spark, small_feeds):
    path = reports.resolve_tokenizer_path(reports.WORD_PIECE_VOCABULARY)
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = vocabulary.id_to_piece(
        list(range(vocabulary.piece_to_id("<0xFF>") + 1, 32_000))
    )
    tokens = {piece[1:] if piece[0] == "▁" else f" {piece}" for piece in pieces}
    model = build_word_piece_model(
        (tokens | {piece for piece in pieces if len(piece) == 1}) - {""}
    )
    expected = expected_counts(
        model, read_parquet_rows(small_feeds, "documents", "doc_id", "text")
    )
    assert_same_rows(reports.token_counts(spark, small_feeds), expected)


def test_with_token_counts_handles_edge_cases_and_empty_input(spark):
    tokens = [
        *"abcdefgh",
        "ab",
        "x" * 4000,
        *(f" {piece}" for piece in [*"abcdefghé", "x" * 500]),
    ]
    counter = PieceCounter.from_word_pieces(tokens, prefix=" ")
    for rows in (edge_case_documents(), []):
        counts_df = with_token_counts(documents(spark, rows), counter)
        actual_df = counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")
        assert_same_rows(
            actual_df, expected_counts(build_word_piece_model(tokens), rows)
        )
