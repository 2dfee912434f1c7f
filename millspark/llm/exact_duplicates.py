"""Exact deduplication by content-defined chunking, using Spark built-ins.

Each text is split at content-defined boundaries, each distinct chunk gets a collision-checked id,
and the ordered ids form the text's signature. Two texts are equal if and only if their signatures
are. Whole documents are never shuffled: chunks are shuffled once, after map-side deduplication, and
every later step handles only signatures, which are about 1% of the size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millspark.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    explode_repeats,
    read_table,
    dedup_order,
)
from millspark.llm.survivors import select_retained_rows
from millspark.llm.workspace import materialize
from millspark.operators.joins import lookup_join

# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"\s{2,}|[\t-\r]"
# Matches from one sentence terminator up to the next, capped at 256 characters.
_CLAUSE_PATTERN = r"(?s).[^.!?]{0,255}"


def chunk_texts(documents: DataFrame, chunk_clauses: int = 16) -> DataFrame:
    """Split each normalized text into `position` and `chunk` rows; an empty text yields one row.

    A chunk starts at each clause whose hash is divisible by `chunk_clauses`, so a shared passage
    yields the same chunks at any offset. Chunks are capped at `4 * chunk_clauses` clauses.
    """
    clauses = col("clauses")
    split_points = col("cuts")
    max_clauses = lit(4 * chunk_clauses)
    start = col("start")
    end = col("end")
    position = col("position")
    split_candidates = transform(
        clauses, lambda clause, i: when(xxhash64(clause) % chunk_clauses == 0, i)
    )
    clause_ranges = zip_with(
        array_prepend(split_points, 0),
        array_append(split_points, size(clauses)),
        lambda lower, upper: struct(lower.alias("start"), upper.alias("end")),
    )
    chunk = array_join(
        F.slice(clauses, position + 1, least(max_clauses, end - position)), ""
    )
    return (
        select_keyed_texts(documents)
        .withColumn("text", regexp_replace("text", _WHITESPACE_PATTERN, " "))
        .select(
            *DOCUMENT_KEY,
            sha2("text", 256).alias("text_sha256"),
            regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0).alias("clauses"),
        )
        .withColumn("cuts", F.filter(split_candidates, lambda i: i > 0))
        .withColumn("stretches", clause_ranges)
        .select("*", inline_outer("stretches"))
        .withColumn(
            "position", explode(sequence(start, greatest(start, end - 1), max_clauses))
        )
        .select(*DOCUMENT_KEY, "text_sha256", "position", chunk.alias("chunk"))
    )


def build_chunk_signatures(
    chunks: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Compute each document's signature of ordered chunk ids (`recipe`) and row count (`n_rows`).

    A fingerprint is used as an id only after comparing chunk contents confirms that no other chunk
    shares it. Chunks whose fingerprints collide are identified by their full text.
    """
    chunks = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    colliding_text = when(col("count").isNotNull(), col("chunk"))
    chunk_entry = struct(
        "position", struct("fingerprint", colliding_text.alias("chunk")).alias("id")
    )
    return (
        chunks.join(collisions, "fingerprint", "left")
        .groupBy(*DOCUMENT_KEY, "text_sha256")
        .agg(
            sort_array(collect_set(chunk_entry))["id"].alias("recipe"),
            count_if(col("position") == 0).alias("n_rows"),
        )
    )


def find_exact_duplicates(
    documents: DataFrame,
    chunk_clauses: int = 16,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns, for every row, `doc_id`, the id retained for its group (`keep_id`), the `group_size` in
    rows, `kept`, the normalized text's `text_sha256`, and `text_hash`.

    Exactly one row per group is kept, even among identical rows: the one with the smallest id, or a
    null id if the group has no other. Null texts are treated as empty. Rows with the same id but
    different texts are separate documents. `chunk_clauses` and `fingerprint` do not affect results.
    """
    signatures = materialize(
        build_chunk_signatures(chunk_texts(documents, chunk_clauses), fingerprint)
    )
    groups = signatures.groupBy("recipe").agg(
        F.min(dedup_order()).alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    return explode_repeats(lookup_join(signatures, groups, ["recipe"], "inner")).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((dedup_order() == col("keeper")) & (col("repeat") == 0)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns."""
    return select_retained_rows(documents, find_exact_duplicates(documents))


def run_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained for its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, source, "documents")).drop(
        "text_hash"
    )
