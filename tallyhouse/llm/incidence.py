"""Block multiplication for a sparse binary matrix whose columns are keyed by hashes."""

from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

PANEL_COLUMNS = 512
# Multiply a column in a dense panel if it contributes to more than this fraction of output cells.
DENSITY_THRESHOLD = 1 / 500


class IncidenceMatrix:
    """A block of matrix rows, stored in sparse column format."""

    def __init__(self, rows: pa.Array):
        """Build the block from binary values, each holding one row's distinct 64-bit column keys."""
        columns, offsets = arrays.from_binary(rows, np.uint64)
        self.height = len(rows)
        self._columns = arrays.HashGroups(columns)
        self._rows = arrays.owners(offsets)[self._columns.places]

    def overlaps(self, other: Self) -> np.ndarray:
        """Multiply by the transpose of `other` to count the columns each pair of rows shares."""
        keys = self._columns.keys
        other_keys = other._columns.keys
        right_cols = np.searchsorted(other_keys, keys)
        left_cols = np.flatnonzero(
            np.searchsorted(other_keys, keys, "right") > right_cols
        )
        right_cols = right_cols[left_cols]

        counts = np.zeros((self.height, other.height), np.int64)
        cell_counts = self._columns.sizes[left_cols] * other._columns.sizes[right_cols]
        is_dense = cell_counts > DENSITY_THRESHOLD * counts.size
        for mask, multiply in (
            (is_dense, self._dense_product),
            (~is_dense, self._outer_products),
        ):
            columns = np.flatnonzero(mask)
            for start in range(0, len(columns), PANEL_COLUMNS):
                panel = columns[start : start + PANEL_COLUMNS]
                counts += multiply(left_cols[panel], other, right_cols[panel])
        return counts

    def _entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the position in `columns` of their nonzero entries."""
        sizes = self._columns.sizes[columns]
        rows = self._rows[arrays.concat_ranges(self._columns.offsets[columns], sizes)]
        return rows, np.repeat(np.arange(len(columns)), sizes)

    def _panel(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[self._entries(columns)] = 1
        return panel

    def _dense_product(
        self, left_cols: np.ndarray, other: Self, right_cols: np.ndarray
    ) -> np.ndarray:
        return (self._panel(left_cols) @ other._panel(right_cols).T).astype(np.int64)

    def _outer_products(
        self, left_cols: np.ndarray, other: Self, right_cols: np.ndarray
    ) -> np.ndarray:
        left_rows, columns = self._entries(left_cols)
        right_rows, entry_indices = other._entries(right_cols[columns])
        cells = left_rows[entry_indices] * other.height + right_rows
        return np.bincount(cells, minlength=self.height * other.height).reshape(
            self.height, -1
        )
