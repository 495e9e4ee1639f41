"""A run-length encoded Burrows-Wheeler transform (BWT) with run-end samples, for one text block.

This is the r-index of Gagie, Navarro and Prezza ("Optimal-Time Text Indexing in BWT-runs Bounded
Space", 2018). Duplicate passages lengthen existing BWT runs instead of creating new ones, and the
suffix array is sampled only at run ends. Matching statistics use the two-pass algorithm of
Bannai, Gagie and I ("Refining the r-index", 2020): source positions first, then match lengths.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays
from tallyhouse.llm.text import Texts, uint64_windows

# Two ranks and a position must fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS

_SYMBOL_BITS, _FIRST_DEPTH = 9, 4


class MatchingStatistics(NamedTuple):
    """The source position and byte length of the match at each text position."""

    sources: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An r-index over a block of texts. Each text has a unique terminator that never matches."""

    def __init__(self, texts: Texts):
        if len(texts.data) > MAX_BYTES:
            raise ValueError(f"one index holds at most {MAX_BYTES} bytes")
        self._texts = texts
        symbols = texts.data.astype(np.uint16) + 1
        symbols[texts.ends] = 0
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_offsets = arrays.runs(bwt)
        self.run_count = len(run_offsets) - 1

        # The LF mapping sends each run to consecutive rows, in symbol order.
        order = np.argsort(bwt[run_offsets[:-1]], kind="stable")
        starts = run_offsets[order]
        ends = run_offsets[order + 1]
        self._shift = np.empty(self.run_count, np.int32)
        self._shift[order] = arrays.lengths_to_offsets(ends - starts)[:-1] - starts
        # Terminators sort by position instead, so the last one precedes all non-terminator rows.
        samples = np.where(bwt[starts] > 0, suffix_array[ends - 1], len(symbols))
        self._sample_before = np.empty(self.run_count, np.int32)
        self._sample_before[order] = np.roll(samples, 1)

        is_run_start = np.zeros(-(-len(symbols) // 64) * 64, bool)
        is_run_start[run_offsets[:-1]] = True
        self._run_bits = np.packbits(is_run_start).view(">u8").astype(np.uint64)
        self._runs_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._run_bits).astype(np.int64)
        )

    def matching_statistics(self) -> MatchingStatistics:
        """Return each position's longest match among the lexicographically smaller suffixes.

        This links all occurrences of any given substring into a single chain.
        """
        sources = self._stream_sources()
        return MatchingStatistics(sources, self._match_lengths(sources))

    def _stream_sources(self) -> np.ndarray:
        """Find match sources by traversing all texts backwards through the BWT in lockstep.

        Within a run, the match with the previous row extends by one symbol. At the start of a run,
        the match restarts from the sample at the end of that symbol's previous run.
        """
        ends = self._texts.ends
        lengths = np.diff(self._texts.offsets) - 1
        rows = np.argsort(-lengths)
        positions = ends[rows]
        current_sources = ends[rows - 1]
        sources = np.empty(len(self._texts.data), np.int64)
        sources[positions] = current_sources
        for active_count in np.searchsorted(
            -lengths[rows], -np.arange(lengths.max())
        ).tolist():
            rows = rows[:active_count]
            positions = positions[:active_count] - 1
            run_indices, is_run_start = self._locate(rows)
            current_sources = (
                np.where(
                    is_run_start,
                    self._sample_before[run_indices],
                    current_sources[:active_count],
                )
                - 1
            )
            sources[positions] = current_sources
            rows = rows + self._shift[run_indices]
        return sources

    def _locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's run index and whether the row starts that run."""
        word_indices = rows >> 6
        bits = self._run_bits[word_indices] >> (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(bits) - 1, bits & 1

    def _match_lengths(self, sources: np.ndarray) -> np.ndarray:
        """Compute match lengths, comparing text only where a new match starts (once per run)."""
        data = self._texts.data
        remaining = self._texts.bytes_left()
        max_lengths = np.minimum(remaining, remaining[sources])
        is_match = (data == data[sources]) & (max_lengths > 0)
        is_continuation = np.append(False, is_match[:-1] & (np.diff(sources) == 1))
        starts = np.flatnonzero(~is_continuation)
        ends = starts + _common_prefix_lengths(
            data, starts, sources[starts], max_lengths[starts]
        )
        return np.repeat(ends, np.diff(starts, append=len(data))) - np.arange(len(data))


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes whose rank is already final."""
    keys = symbols.astype(np.int64)
    next_symbols = symbols
    for _ in range(_FIRST_DEPTH - 1):
        next_symbols = np.where(symbols > 0, np.roll(next_symbols, -1), 0)
        keys = keys << _SYMBOL_BITS | next_symbols

    ranks = np.empty(len(symbols), np.int32)
    positions = slots = np.arange(len(symbols))
    depth = _FIRST_DEPTH
    while len(positions):
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        positions = keys & (MAX_BYTES - 1)
        keys >>= _POSITION_BITS
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        if depth == _FIRST_DEPTH:
            is_boundary[:-1] |= next_symbols[positions] == 0
        ranks[positions] = group_ranks = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions, slots = positions[tied], slots[tied]
        keys = group_ranks[tied] << _POSITION_BITS | ranks[positions + depth]
        depth *= 2

    suffix_array = np.empty(len(symbols), np.int32)
    suffix_array[ranks] = np.arange(len(symbols))
    return suffix_array


def _common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes of each position pair, capped at `max_lengths`."""
    words = uint64_windows(data)
    lengths = np.zeros(len(left_starts), np.int64)
    active, offset = np.arange(len(left_starts)), 0
    while len(active):
        diff_bits = (
            words[left_starts[active] + offset] ^ words[right_starts[active] + offset]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
