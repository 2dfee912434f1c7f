"""Exact token counts. Whole-token matches are counted directly; only the rest need BPE merges."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millspark.llm.arrays import rebatch_by_size
from millspark.llm.corpus import select_keyed_texts, read_table
from millspark.llm.encoder import ENCODER_BATCH_BYTES, Encoder, Vocabulary
from millspark.llm.workspace import Batches, map_batches


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, without a shuffle.

    `tokenizer` is the path to a byte-level BPE in the `tokenizers` library's JSON format, and only
    needs to be readable on the driver. No BOS or EOS tokens are added, special tokens in the text
    count as one token each, and nothing is truncated. Null texts have 0 bytes and 0 tokens. Null
    IDs and duplicate rows pass through unchanged.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Vocabulary.prove(tokenizer)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary.value)
        for batch in rebatch_by_size(batches, limit=ENCODER_BATCH_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = encoder.count(batch["text"])
            counts = {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
            }
            yield pa.record_batch(counts)

    texts = select_keyed_texts(documents).select("doc_id", "text")
    return map_batches(
        texts, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def run_token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return byte and token counts per document, flagging those with more than `limit` tokens."""
    counts = count_tokens(read_table(spark, source, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)
