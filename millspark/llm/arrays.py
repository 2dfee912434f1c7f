"""NumPy and Arrow helpers for processing a task's texts in bounded memory."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than hash-based `np.unique` on large int arrays."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `limit` bytes of `column`, without splitting any text."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """Whitespace-tokenized texts, dictionary-encoded with `spellings` as the vocabulary.

    Word properties are computed once per vocabulary entry and mapped to occurrences via `codes`.
    """

    spellings: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokenized = pc.utf8_split_whitespace(texts)
        words = tokenized.flatten()
        text_indices = pc.list_parent_indices(tokenized)
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        return cls(
            encoded.dictionary,
            codes,
            text_indices.filter(is_nonempty).to_numpy(),
            len(texts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.text_of, minlength=self.n_texts)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the vocabulary entries containing a match of the RE2 pattern."""
        return pc.match_substring_regex(self.spellings, pattern).to_numpy(
            zero_copy_only=False
        )

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values` (one per vocabulary entry) over the words of each text."""
        return np.bincount(self.text_of, vocab_values[self.codes], self.n_texts)

    def mean(self, vocab_values: np.ndarray) -> np.ndarray:
        """Average `vocab_values` over the words of each text, returning 0 if it has no words."""
        return self.total(vocab_values) / np.maximum(self.counts, 1)
