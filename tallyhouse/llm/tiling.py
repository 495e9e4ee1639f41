"""Greedy string tiling with running Karp-Rabin matching, for one pair of token lists.

Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993. The
algorithm repeatedly takes the longest common run of unmarked tokens as a tile and marks it in both
sequences. Tiles may appear in any order, so reordered sentences are still detected.
"""

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_000_007


class Tile(NamedTuple):
    """A run of tokens shared by a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks marked tokens and computes Karp-Rabin hashes of its spans."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marks = bytearray(len(tokens))
        self._prefixes, self._powers = [0], [1]
        for token in tokens:
            self._prefixes.append((self._prefixes[-1] * _BASE + token) % _MODULUS)
            self._powers.append(self._powers[-1] * _BASE % _MODULUS)

    def hash(self, start: int, length: int) -> int:
        shifted = self._prefixes[start] * self._powers[length]
        return (self._prefixes[start + length] - shifted) % _MODULUS

    def free_length(self, start: int, limit: int) -> int:
        """Count the consecutive unmarked tokens from `start`, up to `limit`."""
        first_marked = self.marks.find(1, start, start + limit)
        return (
            min(limit, len(self.marks) - start)
            if first_marked < 0
            else first_marked - start
        )

    def windows(self, length: int) -> Iterator[tuple[int, int, int | None]]:
        """Yield each unmarked window's start, hash and previous token (None if marked or absent)."""
        unmarked_count = 0
        for end, is_marked in enumerate(self.marks, 1):
            unmarked_count = 0 if is_marked else unmarked_count + 1
            start = end - length
            if unmarked_count >= length:
                prev_token = self.tokens[start - 1] if unmarked_count > length else None
                yield start, self.hash(start, length), prev_token


def find_greedy_tiles(
    item_tokens: Sequence[int], doc_tokens: Sequence[int], min_length: int
) -> list[Tile]:
    """Return the tiles of at least `min_length` tokens, longest first.

    Ties are broken by earliest position in the item, then by earliest position in the document.
    """
    item = _TokenSequence(item_tokens)
    document = _TokenSequence(doc_tokens)
    tiles = []
    search_length = max(min(len(item_tokens), len(doc_tokens)), min_length)
    while True:
        search_length = max(search_length // 2, min_length)
        matches = list(_find_maximal_matches(item, document, search_length))
        tiles += _mark_tiles(item, document, matches, search_length)
        if search_length == min_length:
            return tiles


def _find_maximal_matches(
    item: _TokenSequence, document: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    """Yield the maximal unmarked matches of at least `min_length` tokens, compared by hash."""
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start, fingerprint, item_prev_token in item.windows(min_length):
        starts_by_hash[fingerprint][item_prev_token].append(start)

    for doc_start, fingerprint, doc_prev_token in document.windows(min_length):
        for item_prev_token, item_starts in starts_by_hash.get(fingerprint, {}).items():
            if item_prev_token is None or item_prev_token != doc_prev_token:
                yield from (
                    _extend_match(item, start, document, doc_start)
                    for start in item_starts
                )


def _extend_match(
    item: _TokenSequence, item_start: int, document: _TokenSequence, doc_start: int
) -> Tile:
    def hashes_differ(length: int) -> bool:
        return item.hash(item_start, length) != document.hash(doc_start, length)

    max_length = document.free_length(
        doc_start, item.free_length(item_start, len(item.tokens))
    )
    return Tile(
        item_start,
        doc_start,
        bisect_left(range(max_length + 1), True, key=hashes_differ) - 1,
    )


def _mark_tiles(
    item: _TokenSequence, document: _TokenSequence, matches: list[Tile], min_length: int
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    heap = sorted(
        (-length, item_start, doc_start) for item_start, doc_start, length in matches
    )
    while heap:
        neg_length, item_start, doc_start = heapq.heappop(heap)
        length = -neg_length
        item_slice = slice(item_start, item_start + length)
        doc_slice = slice(doc_start, doc_start + length)
        overlap_mask = int.from_bytes(item.marks[item_slice]) | int.from_bytes(
            document.marks[doc_slice]
        )
        if overlap_mask:
            offset = 0
            for unmarked_run in overlap_mask.to_bytes(length).split(b"\x01"):
                if len(unmarked_run) >= min_length:
                    heapq.heappush(
                        heap,
                        (-len(unmarked_run), item_start + offset, doc_start + offset),
                    )
                offset += len(unmarked_run) + 1
        elif item.tokens[item_slice] == document.tokens[doc_slice]:
            item.marks[item_slice] = document.marks[doc_slice] = b"\x01" * length
            yield Tile(item_start, doc_start, length)
