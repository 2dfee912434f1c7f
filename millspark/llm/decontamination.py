"""Detect benchmark contamination in training documents by winnowing, using Spark built-ins.

In each window of consecutive k-grams, only the one with the smallest hash is kept (Schleimer et
al., "Winnowing", 2003). The choice depends only on the words in that window, so a document and an
item that share a long enough passage select the same k-gram. These fingerprints are joined, and
each hit is extended word by word in both directions, so the result is exact even if hashes collide.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from millspark.llm.array_expressions import let
from millspark.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    explode_repeats,
    read_table,
    sanitize_text,
    exclude_documents,
)
from millspark.llm.workspace import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Scheme id of the one summary row per text, which carries its word count through the join.
_SUMMARY_SCHEME = 0
# A k-gram's hash and position are packed into one integer, so a single minimum yields both.
_POSITION_BITS = 31
# Estimated hash table size of a fingerprint row, excluding the text of its words.
_ROW_OVERHEAD_BYTES = 320


@dataclass(frozen=True)
class WinnowingScheme:
    """Selects k-grams so that any `guarantee` consecutive words contain at least one of them."""

    guarantee: int

    @property
    def gram(self) -> int:
        return math.ceil(2 * self.guarantee / 3)

    @property
    def choices(self) -> int:
        return self.guarantee - self.gram + 1

    def picks(self, words: Column) -> Column:
        """Return the positions of the selected k-grams, breaking hash ties by leftmost position."""

        def build_key(word: Column, position: Column) -> Column:
            next_words = (get(words, position + step) for step in range(1, self.gram))
            return shiftleft(xxhash64(word, *next_words), _POSITION_BITS) + position

        def select_positions(keys: Column) -> Column:
            def find_min_position(key: Column, position: Column) -> Column:
                next_keys = [
                    get(keys, position + step) for step in range(1, self.choices)
                ]
                min_key = least(key, *next_keys) if next_keys else key
                return min_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

            n_windows = greatest(size(keys) - self.guarantee + 1, lit(0))
            return array_distinct(
                transform(F.slice(keys, 1, n_windows), find_min_position)
            )

        return let(transform(words, build_key), select_positions)


def tokenize_words(text: Column) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def winnow(texts: DataFrame, schemes: list[WinnowingScheme], window: int) -> DataFrame:
    """Explode `words` into a row per k-gram each scheme selects, plus one `_SUMMARY_SCHEME` row.

    Each row has its `scheme` (the guarantee), `position` and `fingerprint`, plus enough context to
    extend a match: the words `before` the position (nearest first) and from the position `onward`.
    """
    passthrough_cols = texts.drop("words").columns
    words = col("words")
    position = col("position")

    def build_selection(scheme: int, gram_size: int, positions: Column) -> Column:
        fields = lit(scheme).alias("scheme"), lit(gram_size).alias("gram")
        return struct(*fields, positions.alias("positions"))

    selections = [build_selection(s.guarantee, s.gram, s.picks(words)) for s in schemes]
    # Summary rows match nothing; a well-distributed join key keeps them from skewing one task.
    fingerprint = when(
        col("scheme") == _SUMMARY_SCHEME, xxhash64(*passthrough_cols)
    ).otherwise(xxhash64(F.slice(words, position + 1, col("gram"))))
    lookback = least(position, lit(WinnowingScheme(window).choices - 1))
    return (
        texts.withColumn(
            "picks", array(build_selection(_SUMMARY_SCHEME, 0, lit([0])), *selections)
        )
        .select("*", inline_outer("picks"))
        .withColumn("position", explode("positions"))
        .select(
            *passthrough_cols,
            "scheme",
            "position",
            fingerprint.alias("fingerprint"),
            reverse(F.slice(words, position - lookback + 1, lookback)).alias("before"),
            F.slice(words, position + 1, window).alias("onward"),
        )
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[WinnowingScheme]]:
    """Return the benchmark's fingerprints and the winnowing schemes its items require.

    An item shorter than the window needs a smaller guarantee. Every scheme is applied to every
    document, so that guarantee is rounded down to a power of two to limit the number of schemes.
    """
    min_match_length = col("needed")
    rounded_down = F.pow(2, length(F.bin(min_match_length)) - 1).cast("int")
    items = (
        benchmark.select("item_id", tokenize_words(sanitize_text()).alias("words"))
        .withColumn("needed", least(size("words"), lit(window)))
        .filter(min_match_length > 0)
        .withColumn(
            "guarantee",
            when(min_match_length == window, window).otherwise(rounded_down),
        )
    )
    schemes = [
        WinnowingScheme(n)
        for (n,) in sorted(items.select("guarantee").distinct().collect())
    ]
    fingerprints = (
        winnow(items, schemes, window)
        .filter(col("scheme") == col("guarantee"))
        .drop("guarantee", "position")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    return materialize(fingerprints.distinct()), schemes


def _broadcast_if_small(fingerprints: DataFrame, max_bytes: int) -> DataFrame:
    row_text = concat_ws(
        "", "item_before", "item_onward", col("item_id").cast("string")
    )
    (estimated_bytes,) = fingerprints.agg(
        F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)
    ).first()
    return (
        broadcast(fingerprints) if (estimated_bytes or 0) <= max_bytes else fingerprints
    )


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal `start`-`end` ranges (end exclusive)."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Find every span where a document matches `window` consecutive words of a benchmark item.

    Returns, for every row, `doc_id`, `n_words`, the matched word count `n_hit`, the matched `spans`
    as word ranges, the sorted ids of the matched `items`, `contaminated` and `text_hash`.

    Items shorter than `window` must match in full, and items with no words never match. Null texts
    are treated as empty. Items that share an id count as one; items with a null id produce matches
    but are omitted from `items`. Duplicate rows each get the same result.

    The documents are scanned once and are not shuffled, unless the benchmark's fingerprints exceed
    `broadcast_bytes`, in which case the fingerprints on both sides are shuffled.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    item_fingerprints, schemes = _fingerprint_benchmark(benchmark, window)
    texts = (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, tokenize_words(col("text")).alias("words"))
        .withColumn("n_words", size("words").cast("long"))
    )
    is_summary = col("scheme") == _SUMMARY_SCHEME
    is_match = col("end") - col("start") >= col("needed")
    results = (
        winnow(texts, schemes, window)
        .join(
            _broadcast_if_small(item_fingerprints, broadcast_bytes),
            ["scheme", "fingerprint"],
            "left",
        )
        .filter(is_summary | col("needed").isNotNull())
        .withColumn(
            "start", col("position") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "end", col("position") + _common_prefix_length("onward", "item_onward")
        )
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            count_if(is_summary).alias("n_rows"),
            collect_set(when(is_match, struct("start", "end"))).alias("matches"),
            sort_array(collect_set(when(is_match, col("item_id")))).alias("items"),
        )
    )
    matched_positions = flatten(
        transform("matches", lambda m: sequence(m["start"], m["end"] - 1))
    )
    results = results.withColumn(
        "hit", sort_array(array_distinct(matched_positions))
    ).select(
        "doc_id",
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        _consecutive_ranges(col("hit")).alias("spans"),
        "items",
        (size("matches") > 0).alias("contaminated"),
        "text_hash",
        "n_rows",
    )
    return explode_repeats(results).drop("repeat")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, window).filter(
        "contaminated"
    )
    return exclude_documents(
        documents, materialize(contaminated.select(*DOCUMENT_KEY).distinct())
    )


def run_benchmark_contamination(
    spark: SparkSession, source: str, window: int = 10
) -> DataFrame:
    """Report the number of contaminated words and matched benchmark items for each document."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
