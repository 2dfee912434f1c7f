"""The Burrows-Wheeler transform and LCP array of a string collection, built column by column.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). The strings are right-aligned, and each step inserts the next longer
suffix of every string at once. No suffixes are compared: their order follows from the BWT.
"""

from dataclasses import dataclass

import numpy as np

# Sentinel that precedes each string's first byte. UTF-8 never uses this value.
_START_SYMBOL = 0xFF
LCP_TYPE = np.dtype("<u2")
ROW_TYPE = np.dtype("<i8")


@dataclass
class CollectionBwt:
    """BWT over suffixes of up to `columns` bytes of the strings in `data`, delimited by `offsets`.

    For each suffix in sorted order, `symbols` holds the preceding byte and `lcp` holds the length
    of the longest common prefix with the previous suffix; `lcp` is padded with a trailing 0. String
    `i` has its empty suffix in row `i` and its longest inserted suffix in row `cursors[i]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    columns: int
    symbols: np.ndarray
    lcp: np.ndarray
    cursors: np.ndarray

    @classmethod
    def begin(cls, data: np.ndarray, offsets: np.ndarray) -> "CollectionBwt":
        """Initialize the BWT with the empty suffixes. All strings must be non-empty."""
        n_strings = len(offsets) - 1
        lcp = np.zeros(n_strings + 1, LCP_TYPE)
        cursors = np.arange(n_strings, dtype=ROW_TYPE)
        return cls(data, offsets, 0, data[offsets[1:] - 1], lcp, cursors)

    def insert_columns(self, count: int) -> None:
        """Insert up to `count` more suffixes of each string."""
        lengths = np.diff(self.offsets)
        ends = self.offsets[1:]
        string_ids = np.argsort(self.cursors)
        for column in range(
            self.columns + 1, min(self.columns + count, lengths.max()) + 1
        ):
            string_ids = string_ids[lengths[string_ids] >= column]
            preceding = self.data[ends[string_ids] - column - 1]
            new_symbols = np.where(
                lengths[string_ids] > column, preceding, _START_SYMBOL
            )
            string_ids = self._insert_column(string_ids, new_symbols)
        self.columns += count

    def _insert_column(
        self, string_ids: np.ndarray, new_symbols: np.ndarray
    ) -> np.ndarray:
        """Insert one suffix per string. Takes ids in cursor order and returns them re-sorted."""
        symbols = self.symbols
        rows = self.cursors[string_ids]
        # LF mapping: suffixes extended by the same symbol keep their relative order.
        rows_by_symbol = symbols.argsort(kind="stable")
        is_cursor = np.zeros(len(symbols), bool)
        is_cursor[rows] = True
        order = symbols[rows].argsort(kind="stable")
        ranks = np.empty_like(rows)
        ranks[order] = np.flatnonzero(is_cursor.take(rows_by_symbol))
        prev_rows, next_rows = (
            rows_by_symbol.take(ranks + step, mode="clip") for step in (-1, 1)
        )
        prev_lcp = self._extended_lcp(prev_rows, rows)
        next_lcp = self._extended_lcp(rows, next_rows)

        new_rows = len(self.cursors) + ranks
        is_existing = np.ones(len(self.lcp) + len(rows), bool)
        is_existing[new_rows] = False
        self.symbols, lcp = np.empty(len(is_existing) - 1, np.uint8), np.empty(
            len(is_existing), LCP_TYPE
        )
        self.symbols[is_existing[:-1]], self.symbols[new_rows] = symbols, new_symbols
        lcp[is_existing] = self.lcp
        lcp[new_rows + 1], lcp[new_rows] = next_lcp, prev_lcp
        self.lcp, self.cursors[string_ids] = lcp, new_rows
        return string_ids[order]

    def _extended_lcp(self, start_rows: np.ndarray, end_rows: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes after prepending their BWT symbols."""
        # Descending order lets `reduceat` skip the gaps between the queried ranges.
        bounds = np.column_stack((start_rows, end_rows))[::-1].ravel() + 1
        min_lcp = np.minimum.reduceat(self.lcp, np.append(bounds, len(self.symbols)))[
            -3::-2
        ]
        return (min_lcp + 1) * (
            (self.symbols[start_rows] == self.symbols[end_rows])
            & (start_rows < end_rows)
        )

    def suffix_rows(self) -> np.ndarray:
        """Return the inverse suffix array of a completed BWT: the row of each `data` position."""
        lengths = np.diff(self.offsets)
        n_strings = len(self.cursors)
        lf_mapping = np.empty(len(self.symbols), np.intp)
        lf_mapping[self.symbols.argsort(kind="stable")] = n_strings + np.arange(
            len(lf_mapping)
        )
        result = np.empty(len(self.data), np.intp)
        string_ids = np.arange(n_strings)
        rows = string_ids
        for column in range(1, lengths.max() + 1):
            is_active = lengths[string_ids] >= column
            string_ids = string_ids[is_active]
            rows = lf_mapping[rows[is_active]]
            result[self.offsets[string_ids + 1] - column] = rows
        return result

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each `data` position."""
        return np.maximum(self.lcp[:-1], self.lcp[1:])[self.suffix_rows()]
