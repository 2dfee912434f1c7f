"""Word shingles, encoded as hashes for signatures or as collision-free IDs for exact comparison.

Words are split on whitespace and compared in lowercase. A text shorter than the shingle size
produces one shingle, and a text with no words produces none.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millspark.llm.arrays import (
    Words,
    hash_strings,
    lengths_to_offsets,
    ranges,
    sorted_distinct,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 22


def _build_shingles(
    words: Words, values: np.ndarray, size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's text index and word values, padding short shingles with 0."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    n_shingles = np.maximum(padded_lengths - size + 1, 0)
    padded_values = np.zeros(offsets[-1], values.dtype)
    padded_values[ranges(offsets[:-1], words.counts)] = values[words.codes]
    starts = ranges(offsets[:-1], n_shingles)
    text_idx = np.repeat(np.arange(words.n_texts), n_shingles)
    return text_idx, [padded_values[position:][starts] for position in range(size)]


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and a 64-bit hash that is stable across calls."""
    words = Words.of(texts)
    text_idx, columns = _build_shingles(
        words, hash_strings(pc.utf8_lower(words.spellings)), size
    )
    hashes = np.zeros(len(text_idx), np.uint64)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return text_idx, hashes


def find_unique_shingle_owners(texts: pa.Array, size: int) -> tuple[pa.Array, pa.Array]:
    """Return each distinct shingle hash and its text index, or null if several texts contain it."""
    text_idx, hashes = _hash_shingles(texts, size)
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    hash_idx = encoded.indices.to_numpy()
    owners = np.empty(len(encoded.dictionary), np.int64)
    owners[hash_idx] = text_idx
    owners[hash_idx[owners[hash_idx] != text_idx]] = -1
    return encoded.dictionary, pa.array(owners, mask=owners < 0)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct (text index, 32-bit shingle ID) pairs, sorted by text index."""

    text: np.ndarray
    shingle: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build sets of hashed shingle IDs, which are stable across calls but may collide."""
        text_idx, hashes = _hash_shingles(texts, size)
        return cls._distinct(text_idx, (hashes >> 32).view(np.int64), len(texts))

    @classmethod
    def exact(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build sets of collision-free shingle IDs, which are only comparable within `texts`."""
        words = Words.of(texts)
        word_ids = (
            pc.utf8_lower(words.spellings).dictionary_encode().indices.to_numpy() + 1
        )
        text_idx, columns = _build_shingles(words, word_ids, size)
        buffers = [None, pa.py_buffer(np.column_stack(columns))]
        packed = pa.Array.from_buffers(
            pa.binary(word_ids.itemsize * size), len(text_idx), buffers
        )
        return cls._distinct(
            text_idx, packed.dictionary_encode().indices.to_numpy(), len(texts)
        )

    @classmethod
    def _distinct(
        cls, text_idx: np.ndarray, shingle_ids: np.ndarray, n_texts: int
    ) -> "ShingleSets":
        pairs = sorted_distinct(text_idx << 32 | shingle_ids)
        sizes = np.bincount(pairs >> 32, minlength=n_texts)
        return cls(pairs >> 32, pairs.astype(np.uint32), sizes)

    def overlap_with_majority(
        self, voter_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each text with the shingles found in a majority of the texts in `voter_mask`.

        Returns the intersection size and the sum of the two set sizes for each text.
        """
        in_majority = (
            2 * np.bincount(self.shingle, voter_mask[self.text]) > voter_mask.sum()
        )
        n_shared = np.bincount(
            self.text[in_majority[self.shingle]], minlength=len(self.sizes)
        )
        return n_shared, self.sizes + in_majority.sum()

    def shared_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count shared shingles per (left, right) pair of different texts using matrix products."""
        is_shared = np.bincount(self.shingle) > 1
        mask = is_shared[self.shingle]
        text_idx = self.text[mask]
        col_idx = (np.cumsum(is_shared) - 1)[self.shingle[mask]]
        n_columns = is_shared.sum()
        chunk_width = _MATRIX_CELLS // len(self.sizes)
        n_shared = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, chunk_width):
            in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
            incidence = np.zeros(
                (len(self.sizes), min(chunk_width, n_columns - start)), np.float32
            )
            incidence[text_idx[in_chunk], col_idx[in_chunk] - start] = 1
            n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
        return n_shared


def meets_jaccard_threshold(
    n_shared: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    return (
        n_shared * threshold.denominator
        >= (total_size - n_shared) * threshold.numerator
    )
