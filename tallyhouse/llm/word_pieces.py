"""Count greedy WordPiece tokens in linear time, without materialising the pieces.

Naive longest-match-first tokenisation rescans parts of a word many times. Instead, each node in the
vocabulary trie stores a failure link and the number of tokens emitted when that link is followed
(Song et al., "Fast WordPiece Tokenization", 2021). Each word then takes a single pass.
"""

from collections import deque
from collections.abc import Iterable
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.tables import with_text_metrics
from tallyhouse.llm.text import Texts, decode_strings

# Limits the size of the broadcast automaton. A vocabulary needs about two nodes per piece.
MAX_NODES = 2_000_000

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
# Bytes of text per batch. Each distinct word is tokenised only once per batch.
_SLICE_BYTES = 8 << 20


class PieceCounter:
    """Token-counting automaton built from a vocabulary's word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_WORD_INSIDE, piece) for piece in continuation_pieces
        }
        if len(self._edges) > MAX_NODES:
            raise ValueError(f"the vocabulary needs more than {MAX_NODES} trie nodes")
        self._links = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_word_pieces(cls, tokens: Iterable[str], prefix: str = "##") -> Self:
        """Build a counter from a vocabulary that marks continuation pieces with `prefix`."""
        tokens = list(tokens)
        continuation_pieces = [
            token.removeprefix(prefix) for token in tokens if token.startswith(prefix)
        ]
        return cls(
            (token for token in tokens if not token.startswith(prefix)),
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Build a counter from a SentencePiece model, excluding special pieces.

        Any single-character piece may start a word.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        marker = "▁"
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = model.id_to_piece(piece_ids)
        initial_pieces = [
            piece.removeprefix(marker)
            for piece in pieces
            if piece[0] == marker or len(piece) == 1
        ]
        return cls(initial_pieces, (piece for piece in pieces if piece[0] != marker))

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenise it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, token_count = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, token_count = links[node], token_count + pops[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][char]
        while node != _WORD_INSIDE:
            node, token_count = links[node], token_count + pops[node]
            if node == _DEAD_END:
                return 0
        return token_count

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts in breadth-first order."""
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _WORD_INSIDE, 1
                    continue
                fallback = self._links[parent]
                pop_count = self._pops[parent]
                while fallback != _DEAD_END and char not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._links[fallback],
                        pop_count + self._pops[fallback],
                    )
                if fallback != _DEAD_END:
                    self._links[node], self._pops[node] = (
                        self._edges[fallback][char],
                        pop_count,
                    )


def with_token_counts(documents: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised
    counts as one unknown token. Rows are processed independently; see the package docstring.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_text_metrics(
        documents,
        lambda batch: _count(broadcast_counter.value, batch),
        schema,
        _SLICE_BYTES,
    )


def _count(counter: PieceCounter, column: pa.Array) -> dict:
    texts = Texts.of(column)
    word_mask = ~texts.is_blank()
    starts, ends = arrays.find_true_runs(word_mask)
    words = arrays.to_binary(
        texts.data[word_mask], arrays.lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    counts_by_word = np.fromiter(
        map(counter.count, decode_strings(encoded.dictionary)), np.int64
    )
    piece_counts = counts_by_word[encoded.indices.to_numpy()]
    offsets = np.searchsorted(starts, texts.offsets)
    return {
        "n_words": np.diff(offsets),
        "n_tokens": arrays.sums(piece_counts.clip(min=1), offsets),
        "n_unknown": arrays.sums(piece_counts == 0, offsets),
    }
