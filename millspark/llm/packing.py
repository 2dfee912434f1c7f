"""Pack tokenised documents into as few fixed-length training sequences as possible.

`split_into_pieces` tokenises and splits documents, `pack_pieces` assigns each piece a sequence and
offset, and `assemble_sequences` concatenates the pieces' token ids. Token ids are stored as binary:
little-endian unsigned 32-bit integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from millspark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    rebatch_by_size,
)
from millspark.llm.corpus import select_keyed_texts, read_table
from millspark.llm.encoder import ENCODER_BATCH_BYTES, ID_TYPE, Encoder, Vocabulary
from millspark.llm.packing_plan import PackingPlan
from millspark.llm.workspace import Batches, map_batches, prepare_session, materialize

# Pieces of the same length are salted into buckets so that no length becomes a hot key. The target
# bucket size is `_BUCKET_FRACTION` of all pieces, capped at `_BUCKET_ROWS`.
_BUCKET_FRACTION = 0.001
_BUCKET_ROWS = 100_000
_MAX_BUCKETS = 1 << 16


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into pieces of up to `capacity` tokens, without a shuffle.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`. `end_id` is appended to
    each document's tokens, so a null or empty text yields one piece of length 1. Only documents
    longer than `capacity` are split: the first piece holds the remainder and the others are full.
    Null ids and duplicate rows are preserved, and each row is split independently.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Vocabulary.prove(tokenizer)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary.value)
        for batch in rebatch_by_size(batches, limit=ENCODER_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_idx = ranges(np.zeros_like(n_full), n_full + 1)
            length = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": remainder[row_idx] + 1 + piece_idx * capacity - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(length) * ID_TYPE.itemsize
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_keyed_texts(documents).select("doc_id", "text"),
        tokenize_and_split,
        schema,
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("row.length").between(1, capacity), col("row.length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _index_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based index `number`, ordered by length. Buckets are indexed in parallel."""
    bucket_rows = min(int(histogram.sum() * _BUCKET_FRACTION) + 1, _BUCKET_ROWS)
    n_buckets = get(
        lit(np.minimum(histogram // bucket_rows + 1, _MAX_BUCKETS)), col("length")
    )
    salted = pieces.withColumn("length", col("row.length").cast("int")).withColumn(
        "lot",
        col("length").cast("long") * _MAX_BUCKETS + pmod(F.hash("serial"), n_buckets),
    )
    # Each window partition has one row per bucket, so at most `_MAX_BUCKETS` rows.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    n_shorter = get(lit(lengths_to_offsets(histogram)), col("length"))
    bucket_starts = (
        salted.groupBy("length", "lot")
        .count()
        .select("lot", (n_shorter + bucket_offset).alias("first"))
    )
    index_in_bucket = row_number().over(Window.partitionBy("lot").orderBy("serial")) - 1
    indexed = salted.withColumn("place", index_in_bucket).join(bucket_starts, "lot")
    return indexed.select("row", (col("first") + col("place")).alias("number"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row. `length` must be between 1 and `capacity`.

    Sequences are filled contiguously from offset 0. Every row gets a unique position, including
    duplicates. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    Only the length histogram is collected to the driver, and the size of the broadcast plan is
    bounded by `capacity`.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(pieces.select(struct("*").alias("row"), row_id))
    histogram = _length_histogram(materialized, capacity)
    prepare_session(spark)
    plan = spark.sparkContext.broadcast(PackingPlan.fit(histogram))

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(piece_indices: pa.Array) -> pa.Array:
        positions = plan.value.place(piece_indices.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    packed = _index_by_length(materialized, histogram).withColumn(
        "place", assign_positions("number")
    )
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def run_packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return the training sequence position and checksum of every document piece."""
    pieces = split_into_pieces(
        read_table(spark, source, "documents"), capacity, tokenizer
    )
    return pack_pieces(with_checksums(pieces), capacity)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, so packing can be planned without shuffling the tokens."""
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
