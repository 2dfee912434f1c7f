"""Deduplication, upserts and diffs for maintaining the current state of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from millspark.operators.joins import anti_join


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the `order_by` columns in order with nulls lowest.

    Only the `keys` and `order_by` columns are returned. Partial aggregation means that each task
    shuffles one row per key, regardless of skew.
    """
    max_row = F.max(struct(*order_by)).alias("_greatest")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    delete: DataFrame | None = None,
) -> DataFrame:
    """Return `updates` plus the `target` rows whose keys are in neither `updates` nor `delete`."""
    return anti_join(target, get_changed_keys(keys, updates, delete), keys).unionByName(
        updates
    )


def upsert_range_partitioned(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert with a single shuffle, leaving the result range-partitioned by `keys`."""
    combined = target.withColumn("_new", lit(0)).unionByName(
        updates.withColumn("_new", lit(1))
    )
    latest_version = F.max("_new").over(Window.partitionBy(*keys))
    partitioned = combined.repartitionByRange(*keys).withColumn(
        "_newest", latest_version
    )
    return partitioned.filter(col("_new") == col("_newest")).select(*target.columns)


def get_changed_keys(
    keys: Sequence[str], updates: DataFrame, delete: DataFrame | None
) -> DataFrame:
    updated_keys = updates.select(*keys)
    return (
        updated_keys
        if delete is None
        else updated_keys.unionByName(delete.select(*keys))
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with the `new` minus `old` count as `surplus`."""
    signed = old.withColumn("surplus", lit(-1)).unionByName(
        new.withColumn("surplus", lit(1))
    )
    net_counts = signed.groupBy(*new.columns).agg(F.sum("surplus").alias("surplus"))
    return net_counts.filter(col("surplus") != 0)
