"""Helpers for reading corpus tables, building document keys and filtering rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from millspark.functions.columns import ColumnOrName, as_column

# Ids may be null or reused, so documents have a composite key of id and text hash.
# Rows with the same key are duplicates of one document.
DOCUMENT_KEY = ("doc_id", "text_hash")

_REPEATS_PER_ARRAY = 65_536


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(column)), lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and sanitized `text` for every row."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).select("doc_id", xxhash64("text").alias("text_hash"), "text")


def dedup_order() -> Column:
    """Return the sort key that decides which duplicate to keep: smallest id first, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def explode_repeats(documents: DataFrame) -> DataFrame:
    """Repeat each document `n_rows` times, numbered from 0 in `repeat`."""
    last_index = col("n_rows") - 1
    batch_start = col("repeat")
    batch_starts = sequence(lit(0), last_index, lit(_REPEATS_PER_ARRAY))
    indices = sequence(
        batch_start, least(batch_start + _REPEATS_PER_ARRAY - 1, last_index)
    )
    return (
        documents.withColumn("repeat", explode(batch_starts))
        .withColumn("repeat", explode(indices))
        .drop("n_rows")
    )


def _join_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_text = xxhash64(sanitize_text("row.text")) == col("listed.text_hash")
    same_id = col("row.doc_id").cast("long").eqNullSafe(col("listed.doc_id"))
    join_keys = keys.select(*DOCUMENT_KEY).alias("listed")
    return documents.alias("row").join(join_keys, same_id & same_text, how)


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose `DOCUMENT_KEY` is not in `keys`, preserving all columns."""
    return _join_by_key(documents, keys, "left_anti")


def select_first_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the first row of each document in `keys`, ordering by the row cast to a string."""
    matched_rows = _join_by_key(documents, keys, "left_semi").select(
        struct("*").alias("whole")
    )
    window = Window.partitionBy("whole.doc_id", xxhash64(sanitize_text("whole.text")))
    row_number = F.row_number().over(window.orderBy(col("whole").cast("string")))
    return (
        matched_rows.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("whole.*")
    )
