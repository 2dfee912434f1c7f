"""Build a sequence packing plan from a histogram of piece lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
the patterns of up to three lengths that fill a sequence exactly, fit their repeat counts by
non-negative least squares, and round. Remaining pieces are packed with best-fit decreasing. Runtime
and plan size depend on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millspark.llm.arrays import lengths_to_offsets

_FIT_STEPS = 400
# Total fitting rounds. Each later round refits the residual histogram left by rounding.
_FIT_ROUNDS = 3


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, with `n` pieces for each `(length, n)` in `parts`."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths that sum to the capacity; 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.concatenate(([True], histogram[1:] > 0))
    lengths = np.flatnonzero(is_present).astype(np.int32)
    patterns = [np.zeros((0, 3), np.int32)]
    for longest in lengths[3 * lengths >= capacity]:
        remainder = capacity - longest
        middle = lengths[
            (2 * lengths >= remainder) & (lengths <= min(longest, remainder))
        ]
        middle = middle[is_present[remainder - middle]]
        patterns.append(
            np.column_stack([np.full_like(middle, longest), middle, remainder - middle])
        )
    return np.concatenate(patterns[::-1])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeats minimising the sum over lengths of (used - available)^2 / available.

    Uses multiplicative updates (Lee and Seung, 2001), which require only sparse products.
    """
    columns = np.ascontiguousarray(patterns.T, np.intp)
    n_parts = np.count_nonzero(columns, axis=0)
    weights = np.concatenate(([0], 1 / np.maximum(histogram[1:], 1)))
    # Initialise each pattern with the probability of sampling its lengths at random.
    frequencies = np.concatenate(([1], histogram[1:] / max(histogram.sum(), 1)))
    repeats = frequencies[columns].prod(axis=0)
    for _ in range(_FIT_STEPS):
        used = sum(np.bincount(column, repeats, len(histogram)) for column in columns)
        repeats *= n_parts / (weights * used)[columns].sum(axis=0)
    return repeats


def _round_and_allocate(
    patterns: np.ndarray, repeats: np.ndarray, available: list[int]
) -> list[PackingPattern]:
    """Round the repeats and allocate pieces up to the counts in `available`, updating it in place.

    Rounding error carries over to the next pattern, so small repeats do not all round to zero.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    allocated = []
    for lengths, requested in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        parts = tuple(Counter(filter(None, lengths)).items())
        if n_sequences := min(
            requested, *(available[length] // n for length, n in parts)
        ):
            allocated.append(PackingPattern(parts, n_sequences))
            for length, n in parts:
                available[length] -= n * n_sequences
    return allocated


def pack_best_fit(histogram: list[int]) -> list[PackingPattern]:
    """Pack a length histogram with best-fit decreasing, filling identical sequences together."""
    capacity = len(histogram) - 1
    patterns_by_gap, gaps = defaultdict(list), []

    def add_pattern(gap: int, pattern: PackingPattern) -> None:
        if pattern.repeats:
            if not patterns_by_gap[gap]:
                insort(gaps, gap)
            patterns_by_gap[gap].append(pattern)

    add_pattern(capacity, PackingPattern((), sum(histogram)))
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_idx = bisect_left(gaps, length)
            gap = gaps[best_fit_idx]
            parts, repeats = patterns_by_gap[gap].pop()
            if not patterns_by_gap[gap]:
                del gaps[best_fit_idx]
            n = min(gap // length, remaining)
            n_filled = min(repeats, remaining // n)
            add_pattern(gap, PackingPattern(parts, repeats - n_filled))
            add_pattern(
                gap - n * length, PackingPattern((*parts, (length, n)), n_filled)
            )
            remaining -= n * n_filled
    return [
        pattern
        for patterns in patterns_by_gap.values()
        for pattern in patterns
        if pattern.parts
    ]


def plan_patterns(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], list[PackingPattern]]:
    """Return the fitted and residual patterns. `histogram[n]` counts pieces of length `n`."""
    available, fitted = histogram.tolist(), []
    for _ in range(_FIT_ROUNDS):
        patterns = find_exact_patterns(np.array(available))
        fitted += _round_and_allocate(
            patterns, fit_repeats(patterns, np.array(available)), available
        )
    return fitted, pack_best_fit(available)


@dataclass(frozen=True)
class PackingPlan:
    """Maps each piece index (zero-based, ordered by length) to a sequence and offset.

    Each array has one entry per run: the slots for one length across all repeats of one pattern.
    """

    first_number: np.ndarray
    length: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def fit(cls, histogram: np.ndarray) -> "PackingPlan":
        fitted, residual = plan_patterns(histogram)
        runs, sequence_id = [], 0
        for parts, repeats in fitted + residual:
            offset = 0
            for length, n in parts:
                runs.append((length, n, sequence_id, offset, n * repeats))
                offset += n * length
            sequence_id += repeats
        *columns, n_slots = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(n_slots)[:-1], *columns)

    def place(self, piece_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and its offset within that sequence."""
        run = np.searchsorted(self.first_number, piece_indices, "right") - 1
        repeat, slot = np.divmod(
            piece_indices - self.first_number[run], self.per_sequence[run]
        )
        return (
            self.first_sequence[run] + repeat,
            self.first_offset[run] + slot * self.length[run],
        )
