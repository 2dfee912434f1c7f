"""Build the BWT of each block of segments in multiple passes, persisting state between them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, struct

from millspark.llm.arrays import flatten_to_bytes
from millspark.llm.collection_bwt import LCP_TYPE, ROW_TYPE, CollectionBwt
from millspark.llm.corpus import DOCUMENT_KEY
from millspark.llm.segments import CODE_LENGTH, compress_anchors
from millspark.llm.workspace import Batches, map_batches, materialize
from millspark.sources.files import WorkFolder

# Sized so that a block's arrays fit in the CPU cache.
_BLOCK_SEGMENTS = 192
_BLOCKS_PER_TASK = 64
_STATE_TYPES = {"symbols": np.uint8, "lcp": LCP_TYPE, "cursors": ROW_TYPE}
_BLOCK_SCHEMA = (
    "segments array<struct<doc_id long, text_hash long, origin int, data binary, lead int>>, "
    "symbols binary, lcp binary, cursors binary"
)
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"


@dataclass(frozen=True)
class BlockIndex:
    """Block-wise BWT index for repeats of `window` bytes, with `window - slack` byte anchors."""

    window: int
    slack: int
    columns_per_pass: int

    def repeats(self, segments: DataFrame, scratch: WorkFolder) -> DataFrame:
        """Find the repeated spans in each block. Segments with the same anchor share a block.

        Each pass reads every block's BWT and LCP array, inserts the next columns, and writes the
        result to new files in the shared folder. At most two passes' files exist at a time.
        """
        spark = scratch.spark
        n_blocks = segments.count() // _BLOCK_SEGMENTS + 1
        # An explicit count stops Spark from coalescing these small but CPU-heavy partitions.
        n_tasks = max(
            n_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        blocks = (
            segments.withColumn("block", pmod("anchor", lit(n_blocks)))
            .repartition(min(n_blocks, n_tasks), "block")
            .groupBy("block")
            .agg(
                collect_list(struct(*DOCUMENT_KEY, "origin", "data", "lead")).alias(
                    "segments"
                )
            )
        )
        *pass_offsets, final_offset = range(
            0, 2 * self.slack + CODE_LENGTH, self.columns_per_pass
        )
        previous_folder = WorkFolder(spark, scratch.path)
        for offset in pass_offsets:
            updated_blocks = map_batches(
                blocks, partial(self._advance, done=offset), _BLOCK_SCHEMA
            )
            blocks = materialize(
                updated_blocks, folder := WorkFolder(spark, scratch.path)
            )
            previous_folder.remove()
            previous_folder = folder
        return materialize(
            map_batches(blocks, partial(self._finish, done=final_offset), _SPAN_SCHEMA),
            scratch,
        )

    def _resumed(
        self, batches: Batches, done: int
    ) -> Iterator[tuple[pa.Array, CollectionBwt]]:
        """Yield each block's segments and BWT, resumed at `done` columns and advanced one pass."""
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            segments = block["segments"].flatten()
            anchor_length = self.window - self.slack
            strings = flatten_to_bytes(
                compress_anchors(
                    segments.field("data"), segments.field("lead"), anchor_length
                )
            )
            if done:
                state = (
                    flatten_to_bytes(block[name])[0].view(dtype)
                    for name, dtype in _STATE_TYPES.items()
                )
                bwt = CollectionBwt(*strings, done, *map(np.array, state))
            else:
                bwt = CollectionBwt.begin(*strings)
            bwt.insert_columns(self.columns_per_pass)
            yield block["segments"], bwt

    def _advance(self, batches: Batches, done: int) -> Batches:
        for segments, bwt in self._resumed(batches, done):
            state = {name: [getattr(bwt, name).tobytes()] for name in _STATE_TYPES}
            yield pa.record_batch({"segments": segments, **state})

    def _finish(self, batches: Batches, done: int) -> Batches:
        """Complete each BWT and yield the spans covered by consecutive repeated windows."""
        for segments, bwt in self._resumed(batches, done):
            is_repeated = bwt.longest_repeats() >= self.slack + CODE_LENGTH
            boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
            starts, ends = boundaries[::2], boundaries[1::2]
            segment_indices = np.searchsorted(bwt.offsets, starts, "right") - 1
            matched_segments = segments.flatten().take(segment_indices)
            shift = (
                matched_segments.field("origin").to_numpy()
                - bwt.offsets[segment_indices]
            )
            yield pa.record_batch(
                {
                    **{name: matched_segments.field(name) for name in DOCUMENT_KEY},
                    "start": (shift + starts).astype(np.int32),
                    "end": (shift + ends + self.window - 1).astype(np.int32),
                }
            )
