"""Store a batch of texts as a single byte array, and hash its words and n-grams."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

NEWLINE, SPACE = b"\n "
# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_FACTOR = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordHashes:
    """A list of 64-bit word hashes for each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.offsets)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return arrays.concat_ranges(0, self.counts)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using fewer words at the start of a text."""
        hashes = self.hashes
        text_starts = self.offsets[:-1][self.counts > 0]
        for _ in range(n - 1):
            hashes = np.roll(hashes, 1) * HASH_FACTOR
            hashes[text_starts] = 0
            hashes += self.hashes
        return arrays.mix64(hashes)

    def within(self, end_mask: np.ndarray, n: int) -> np.ndarray:
        """Return a mask of the words in complete n-grams whose last word is set in `end_mask`."""
        return arrays.window_coverage_mask(
            np.roll(end_mask & (self.places >= n - 1), 1 - n), n
        )


@dataclass(frozen=True)
class Texts:
    """Texts as UTF-8 bytes. Each is newline-terminated, so no word or line spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a string or binary column, treating nulls as empty."""
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = column.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(filled, empty, terminator)
        return cls(*arrays.from_binary(terminated, np.uint8))

    @property
    def ends(self) -> np.ndarray:
        """The position of each text's terminating newline."""
        return self.offsets[1:] - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def bytes_left(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its text."""
        return np.repeat(self.ends, np.diff(self.offsets)) - np.arange(len(self.data))

    def is_blank(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == SPACE) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )

    def words(self) -> WordHashes:
        """Split on ASCII whitespace and hash each word."""
        starts, ends = arrays.find_true_runs(~self.is_blank())
        return WordHashes(
            hash_ranges(self.data, starts, ends), np.searchsorted(starts, self.offsets)
        )

    def ascii_lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper * np.uint8(ord("a") - ord("A")), self.offsets)

    def tokens(self) -> WordHashes:
        """Hash each run of Unicode letters, marks and digits, ignoring case."""
        code_points = normalise_code_points(str(self.data, "utf-8", "replace"), "LMN")
        line_offsets = np.searchsorted(
            np.flatnonzero(self.data == NEWLINE), self.offsets
        )
        line_starts = np.append(0, np.flatnonzero(code_points == NEWLINE) + 1)
        starts, ends = arrays.find_true_runs(code_points > SPACE)
        hashes = hash_ranges(code_points.view(np.uint8), 4 * starts, 4 * ends)
        return WordHashes(hashes, np.searchsorted(starts, line_starts[line_offsets]))


def normalise_code_points(text: str, categories: str) -> np.ndarray:
    """Return lowercased code points, keeping only newlines and the given Unicode `categories`.

    All other characters are replaced with spaces.
    """
    return _build_normalisation_table(categories)[
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    ]


@cache
def _build_normalisation_table(categories: str) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    table[NEWLINE] = NEWLINE
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in categories:
            table[ord(character)] = ord(character.lower()[0])
    return table


def decode_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to Python strings, treating nulls as empty and invalid UTF-8 as U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, in eight-byte chunks."""
    chunk_counts = (ends - starts + 7) >> 3
    remaining = np.repeat(ends - starts, chunk_counts) - 8 * arrays.concat_ranges(
        0, chunk_counts
    )
    values = (
        uint64_windows(data)[np.repeat(ends, chunk_counts) - remaining]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    values += remaining.view(np.uint64) * HASH_FACTOR
    return arrays.sums(
        arrays.mix64(values), arrays.lengths_to_offsets(chunk_counts)
    ).view(np.uint64)
