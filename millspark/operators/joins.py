"""Skew-tolerant equi-joins that let Spark split hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A regular join to an aggregate on the same keys reuses the aggregate's partitioning instead, which
sends all rows for a key to one task. The null-safe comparison used here forces a separate shuffle
on each side. Spark still broadcasts a side that turns out to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from millspark.functions.columns import all_of, is_true, not_null

# A hot key must account for at least this fraction of all rows, so there are at most 2,000.
_HOT_KEY_FRACTION = 0.0005
# Broadcasting this many narrow rows takes a few megabytes.
_SMALL_LOOKUP_MAX_KEYS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal, as `groupBy` does."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with one row per key. Null keys never match."""
    return null_safe_join(df, lookup_df.filter(not_null(*keys)), keys, how)


def hash_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `lookup_join` as a hash join, for a `df` much larger than the narrow `lookup_df`.

    Eagerly counts `lookup_df` to choose between a broadcast and a shuffle hash join. Each task
    holds only the lookup rows it needs and streams `df`, whereas Spark's default sort-merge join
    would buffer and sort both sides.
    """
    strategy = (
        "broadcast" if lookup_df.count() <= _SMALL_LOOKUP_MAX_KEYS else "shuffle_hash"
    )
    return lookup_join(df, lookup_df.hint(strategy), keys, how)


def matching(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys are in `right` (null-safe semi join)."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys are not in `right` (null-safe anti join)."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_rows: int = 4096, salts: int = 256
) -> DataFrame:
    """Perform a left join, salting keys that are skewed on the right side.

    Spark can split only the left side of a left join. The right rows of each hot key are therefore
    distributed over `salts` salt values, and its left rows are replicated once per salt. Other
    keys join as usual, and the result is the same as a regular left join.
    """
    key_counts = right.filter(not_null(key)).groupBy(key).count()
    threshold = greatest(
        right.agg(count("*")).scalar() * _HOT_KEY_FRACTION, lit(hot_rows)
    )
    hot_keys = key_counts.filter(col("count") >= threshold).agg(collect_set(key))
    is_hot = is_true(array_contains(hot_keys.scalar(), col(key)))

    # Including the partition ID also distributes duplicate rows, and is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *right.columns), lit(salts))
    salted_right = right.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(col("_hot"), salts - 1).otherwise(0)
    salted_left = left.withColumn("_hot", is_hot).withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    joined = salted_left.join(
        salted_right.withColumn("_matched", lit(True)), [key, "_salt"], "left"
    )
    # A hot key always matches on at least one salt, so drop its unmatched replicas.
    return joined.filter(~col("_hot") | col("_matched")).drop(
        "_hot", "_salt", "_matched"
    )
