"""NumPy helpers for processing ragged arrays within a single task.

Lists are concatenated into a flat array. ``offsets`` holds each list's start and the total length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers, modulo 2**64."""
    return np.diff(lengths_to_offsets(values.astype(np.int64, copy=False))[offsets])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def window_coverage_mask(start_mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions covered by windows starting where `start_mask` is True."""
    covered = start_mask.copy()
    for shift in range(1, window_size):
        covered[shift:] |= start_mask[:-shift]
    return covered


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(runs(lengths_to_offsets(weights)[:-1] // limit).tolist())
    )


def find_chain_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    roots = parents.copy()
    unresolved = np.flatnonzero(roots[roots] != roots)
    while len(unresolved):
        roots[unresolved] = ancestors = roots[roots[unresolved]]
        unresolved = unresolved[roots[ancestors] != ancestors]
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


class HashGroups:
    """Array indices grouped by hash value.

    Attributes:
        keys: Distinct hashes in ascending order.
        places: Input indices grouped by key, ascending within each group.
        offsets: Group boundaries in ``places``.
        sizes: Number of elements in each group.
    """

    def __init__(self, hashes: np.ndarray):
        # Sorting values is several times faster than argsort, so pack each index into the low
        # bits of its hash. The second sort fixes the few pairs that this leaves out of order.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        packed = (hashes.astype(np.uint64) << (64 - 8 * hashes.itemsize)) & ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        self.places = (packed & index_mask).view(np.int64)
        sorted_hashes = hashes[self.places]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            sort_order = np.argsort(sorted_hashes, kind="stable")
            self.places = self.places[sort_order]
            sorted_hashes = sorted_hashes[sort_order]
        self.offsets = runs(sorted_hashes)
        self.keys = sorted_hashes[self.offsets[:-1]]
        self.sizes = np.diff(self.offsets)

    def first(self, values: np.ndarray) -> np.ndarray:
        """Return the first value for each key, given one value per input element."""
        return values[self.places[self.offsets[:-1]]]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each key, given one integer per input element."""
        return sums(values[self.places], self.offsets)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter per-key values back to the original input positions."""
        result = np.empty(len(self.places), values.dtype)
        result[self.places] = np.repeat(values, self.sizes)
        return result


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value so Spark can move it without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, ...]:
    """Decode a binary or string column into flat values and offsets. Nulls are not supported."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    values = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
