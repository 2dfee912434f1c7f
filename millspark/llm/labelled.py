"""Select labelled training data for classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from millspark.llm.corpus import sanitize_text


def is_held_out(parts: int, part: int) -> Column:
    """Flag rows where `doc_id` is null or the CRC-32 of its string modulo `parts` is `part`."""
    return coalesce(crc32(col("doc_id").cast("string")) % parts == part, lit(True))


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    metadata: Sequence[Column] = (),
) -> DataFrame:
    """Sample up to `max_rows` rows with `doc_id`, `label`, `text` and the `metadata` columns.

    `labels` must have `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored. The ids with the smallest hashes are selected, so the sample is
    deterministic. Documents are deduplicated by `doc_id`.
    """
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    content = struct(sanitize_text().alias("text"), *metadata).alias("content")
    return (
        documents.select(col("doc_id").cast("long"), content)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )
