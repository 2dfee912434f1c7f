"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Consecutive
windows with the same anchor at the same position form a segment. Each window therefore belongs to
exactly one segment, and all windows within a segment are distinct.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from millspark.llm.arrays import flatten_to_bytes, rebatch_by_size
from millspark.llm.workspace import Batches

SEGMENT_SCHEMA = (
    "doc_id long, text_hash long, origin int, start int, length int, lead int, anchor long, "
    "digest binary"
)
MAX_WINDOW_BYTES = 1 << 14
# A compressed anchor is a marker byte that never occurs in UTF-8, then an ID in three 7-bit digits.
CODE_LENGTH = 4
_CODE_MARKER = 0xFE

# Bytes are hashed in chunks that fit in the CPU cache; an offset in a chunk takes this many bits.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << _POSITION_BITS
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CHUNK_SIZE, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_positions(chunk: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on hash ties."""
    prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(chunk * _powers(_HASH_BASE)[: len(chunk)], out=prefix_sums[1:])
    keys = prefix_sums[anchor:] - prefix_sums[:-anchor]
    keys *= _powers(pow(_HASH_BASE, -1, 1 << 64))[: len(keys)]
    keys &= ~np.uint64(_CHUNK_SIZE - 1)
    keys |= np.arange(len(keys), dtype=np.uint64)
    return _sliding_minimum(keys, window - anchor + 1).astype(np.uint16)


def _anchor_changes(data: np.ndarray, window: int, anchor: int) -> Iterator[np.ndarray]:
    """Yield arrays of (window start, anchor start) rows, one row per change in anchor position."""
    previous = -1
    for offset in range(0, len(data) - window + 1, _CHUNK_SIZE - window + 1):
        positions = _anchor_positions(
            data[offset : offset + _CHUNK_SIZE], window, anchor
        )
        changed = np.concatenate(
            ([offset + int(positions[0]) != previous], np.diff(positions) != 0)
        )
        previous = offset + int(positions[-1])
        yield offset + np.column_stack((np.flatnonzero(changed), positions[changed]))


def segment_bounds(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index and its start, end and anchor offsets in `data`."""
    changes = np.concatenate(
        [np.zeros((0, 2), np.int64), *_anchor_changes(data, window, anchor)]
    )
    after_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate((changes[:, 0], offsets, after_last_window)))
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < after_last_window[text_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + window - 1
    anchor_starts = changes[np.searchsorted(changes[:, 0], starts, "right") - 1, 1]
    return text_idx[in_bounds], starts, ends, anchor_starts


def cut_segments(batches: Batches, window: int, anchor: int) -> Batches:
    """Yield segment metadata for each row's `data`, which starts at `origin` in its document.

    `lead` is the anchor's byte offset within the segment; `anchor` and `digest` are hashes.
    """
    for batch in rebatch_by_size(batches, "data"):
        data, offsets = flatten_to_bytes(batch["data"])
        text_idx, starts, ends, anchor_starts = segment_bounds(
            data, offsets, window, anchor
        )
        raw, origin = data.tobytes(), batch["origin"].to_numpy()[text_idx]
        hashes = [
            xxhash.xxh3_64_intdigest(raw[i : i + anchor])
            for i in anchor_starts.tolist()
        ]
        digests = [
            xxhash.xxh3_128_digest(raw[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "text_hash": batch["text_hash"].take(text_idx),
                "origin": origin,
                "start": (origin + starts - offsets[text_idx]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "lead": (anchor_starts - starts).astype(np.int32),
                "anchor": np.array(hashes, np.uint64).view(np.int64),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def compress_anchors(
    segments: pa.Array, anchor_offsets: pa.Array, anchor: int
) -> pa.Array:
    """Dictionary-encode each segment's anchor, replacing equal anchors with the same short code.

    Every window in a segment contains the whole anchor, so two windows are equal after encoding if
    and only if they were equal before, and their start offsets are unchanged.
    """
    anchor_ids, compressed = {}, []
    for data, offset in zip(
        segments.to_pylist(), anchor_offsets.to_pylist(), strict=True
    ):
        anchor_id = anchor_ids.setdefault(
            data[offset : offset + anchor], len(anchor_ids)
        )
        code = bytes(
            (_CODE_MARKER, anchor_id >> 14, anchor_id >> 7 & 127, anchor_id & 127)
        )
        compressed.append(data[:offset] + code + data[offset + anchor :])
    return pa.array(compressed, pa.binary())
