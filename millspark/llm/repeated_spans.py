"""Exact substring deduplication: remove long repeated strings from a corpus by suffix sorting.

A single suffix array over the corpus would need one column step per byte of the longest text, each
rewriting all the data. Instead, texts are split into short overlapping segments and partitioned
into blocks by anchor, which co-locates all occurrences of a window (`segments.py`). Each block's
Burrows-Wheeler transform (BWT) and longest common prefixes (LCP) are then built column by column
(`collection_bwt.py`), in passes that stream all blocks from one set of files to the next
(`block_index.py`). Special cases are handled without missing any repeats:

- A segment whose anchor occurs only once cannot contain a repeat and is not indexed.
- Segments with the same 128-bit digest are indexed once and marked as repeated in full.
- If an anchor has too many distinct segments for a block, they are re-split with a longer anchor.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from millspark.llm.array_expressions import let
from millspark.llm.arrays import rebatch_by_size
from millspark.llm.block_index import BlockIndex
from millspark.llm.corpus import DOCUMENT_KEY, select_keyed_texts, read_table
from millspark.llm.segments import MAX_WINDOW_BYTES, SEGMENT_SCHEMA, cut_segments
from millspark.llm.workspace import Batches, map_batches, materialize
from millspark.operators.joins import lookup_join, null_safe_join
from millspark.sources.files import WorkFolder, scratch_folder

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _find_shared_segments(
    texts: DataFrame, window: int, anchor: int, scratch: WorkFolder
) -> DataFrame:
    """Return metadata (no bytes) for the segments whose anchor occurs more than once."""
    with scratch_folder(scratch.spark) as temp_folder:
        segment_fn = partial(cut_segments, window=window, anchor=anchor)
        segments = materialize(
            map_batches(texts, segment_fn, SEGMENT_SCHEMA), temp_folder
        )
        shared_anchors = (
            segments.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
        )
        return materialize(
            lookup_join(segments, shared_anchors, ["anchor"], "left_semi"), scratch
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, with its occurrence count in `n_copies`."""
    location = struct(*DOCUMENT_KEY, "origin", "start", "length", "lead")
    return (
        segments.groupBy("anchor", "digest")
        .agg(count("*").alias("n_copies"), F.min(location).alias("place"))
        .select("anchor", "digest", "n_copies", "place.*")
    )


def _with_segment_bytes(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return segments that share an anchor as text rows, with their bytes and `group_size`."""
    passthrough_cols = ("lead", "anchor", "group_size")
    group_sizes = distinct_segments.groupBy("anchor").agg(
        count("*").alias("group_size")
    )
    segments_by_text = (
        lookup_join(
            distinct_segments,
            group_sizes.filter(col("group_size") > 1),
            ["anchor"],
            "inner",
        )
        .groupBy(*DOCUMENT_KEY, "origin")
        .agg(collect_list(struct("start", "length", *passthrough_cols)).alias("wanted"))
    )

    def extract_segment(data: Column, segment: Column) -> Column:
        segment_bytes = substring(
            data, segment["start"] - col("origin") + 1, segment["length"]
        )
        metadata = (segment[name].alias(name) for name in passthrough_cols)
        return struct(
            segment["start"].alias("origin"), segment_bytes.alias("data"), *metadata
        )

    # Bind the bytes once to avoid copying the whole text for each segment.
    segments = let(
        col("data"),
        lambda data: transform("wanted", lambda x: extract_segment(data, x)),
    )
    joined = null_safe_join(texts, segments_by_text, [*DOCUMENT_KEY, "origin"], "inner")
    return joined.select(*DOCUMENT_KEY, inline(segments)).distinct()


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    max_group: int,
    columns_per_pass: int,
    scratch: WorkFolder,
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the repeated windows.

    `slack` is the window length minus the anchor length. At 0, each segment is a single window and
    its own anchor, so no group can be oversized.
    """
    slack = window // 2
    while True:
        segments = _find_shared_segments(texts, window, window - slack, scratch)
        distinct_segments = materialize(_deduplicate_segments(segments), scratch)
        duplicates = segments.join(
            distinct_segments.filter(col("n_copies") > 1), "digest", "left_semi"
        )
        yield duplicates.select(
            *DOCUMENT_KEY, "start", (col("start") + col("length")).alias("end")
        )

        candidates = materialize(_with_segment_bytes(distinct_segments, texts), scratch)
        is_oversized = (col("group_size") > max_group) & lit(slack > 0)
        yield BlockIndex(window, slack, columns_per_pass).repeats(
            candidates.filter(~is_oversized), scratch
        )
        texts = candidates.filter(is_oversized).select(*DOCUMENT_KEY, "origin", "data")
        slack = slack // 16
        if texts.isEmpty():
            return


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(data: bytes, spans: list[dict]) -> bytes:
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(data),
    ]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "data"):
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        retained = pa.array(
            map(_remove_spans, batch["data"].to_pylist(), spans), pa.binary()
        )
        removed = pa.array(spans, _SPANS_TYPE)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "removed": removed, "kept": retained}
        )


def remove_repeated_spans(
    documents: DataFrame,
    window: int = 400,
    max_group: int = 256,
    columns_per_pass: int = 256,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Returns `doc_id`, the maximal `removed` spans (`end` exclusive) and the `kept` bytes for every
    row. Texts are processed as UTF-8 bytes, so a span boundary may split a character; use
    `make_valid_utf8` to convert the remainder back to text. All occurrences are removed, within or
    across texts, including overlapping ones.

    Null texts are treated as empty, and texts shorter than the window are unchanged. IDs do not
    affect matching: duplicate rows count as repeats of each other, and null IDs pass through.
    `max_group` limits the segments per anchor in a block, and `columns_per_pass` limits the work
    recomputed after a task failure; neither affects the result.
    """
    if not 2 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"window must be between 2 and {MAX_WINDOW_BYTES}")
    texts = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, lit(0).alias("origin"), col("text").cast("binary").alias("data")
    )
    with scratch_folder(documents.sparkSession) as scratch:
        span_dfs = _find_repeated_spans(
            texts, window, max_group, columns_per_pass, scratch
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans = materialize(
            reduce(DataFrame.unionByName, span_dfs)
            .groupBy(*DOCUMENT_KEY)
            .agg(sorted_spans)
        )
    texts_with_spans = null_safe_join(texts, spans, DOCUMENT_KEY, "left").select(
        "doc_id", "data", "spans"
    )
    schema = "doc_id long, removed array<struct<start int, end int>>, kept binary"
    return map_batches(texts_with_spans, _remove_spans_from_batches, schema)


def run_repeated_spans(
    spark: SparkSession, source: str, window: int = 400
) -> DataFrame:
    """Return each document's repeated-span statistics and a digest of its retained bytes."""
    cleaned = remove_repeated_spans(read_table(spark, source, "documents"), window)
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
