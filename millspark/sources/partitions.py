"""Partition layouts for large tables: `dt=YYYY-MM-DD[/hour=HH]`, hash buckets, or both."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    pmod,
    split,
    xxhash64,
)

from millspark.functions.columns import as_column

# Spark's directory name for null partition values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
NULL_DATE_PARTITION = f"dt={_NULL_PARTITION_VALUE}"

_HOURS = " ".join(f"{hour:02}" for hour in range(24))


class Layout(ABC):
    @property
    @abstractmethod
    def names(self) -> list[str]:
        """The partition column names, outermost first."""

    @property
    @abstractmethod
    def sources(self) -> set[str]:
        """The source columns from which partition values are derived."""

    @abstractmethod
    def values(self) -> dict[str, Column]:
        """Return the partition expressions, whose values are cast to string in directory names."""

    def folder_of(self) -> Column:
        """Return the relative path of each row's target partition."""
        return _folder(self.values())

    def stored_folder(self, depth: int | None = None) -> Column:
        """Return the relative partition path each row was read from, up to `depth` levels."""
        return _folder({name: col(name) for name in self.names[:depth]})

    def folders(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition paths for `df`.

        The result size is bounded by the date range and bucket count.
        """
        partition_cols = (value.alias(name) for name, value in self.values().items())
        partitions_df = df.select(*partition_cols).distinct()
        return {row[0] for row in partitions_df.select(self.stored_folder()).collect()}

    def counts(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of `df` per partition path."""
        counts_df = df.withColumns(self.values()).groupBy(*self.names).count()
        return dict(counts_df.select(self.stored_folder(), "count").collect())


@dataclass(frozen=True)
class TimeLayout(Layout):
    """Partitions a table by the date, and optionally the hour, of one column.

    `time_of` derives a date or timestamp when the column is not itself a timestamp.
    """

    column: str
    hourly: bool = False
    time_of: Callable[[str], Column] = as_column

    @property
    def names(self) -> list[str]:
        return ["dt", "hour"] if self.hourly else ["dt"]

    @property
    def sources(self) -> set[str]:
        return {self.column}

    def values(self) -> dict[str, Column]:
        timestamp = self.time_of(self.column)
        # Avoid per-row string formatting: the writer formats each date once per partition.
        hours = split(lit(_HOURS), " ")
        values = {"dt": timestamp.cast("date"), "hour": get(hours, F.hour(timestamp))}
        return {name: values[name] for name in self.names}

    def bucketed(self, key: str, num_buckets: int) -> Layout:
        """Hash-bucket each time partition so that updating a few keys rewrites only part of it."""
        return self if num_buckets == 1 else HashLayout(key, num_buckets, self)


@dataclass(frozen=True)
class HashLayout(Layout):
    """Partitions a table, or each time partition of `within`, by a hash of one column."""

    key: str
    buckets: int
    within: TimeLayout | None = None

    @property
    def names(self) -> list[str]:
        return [*(self.within.names if self.within else ()), "bucket"]

    @property
    def sources(self) -> set[str]:
        return {self.key, *(self.within.sources if self.within else ())}

    def values(self) -> dict[str, Column]:
        # Must differ from Spark's shuffle hash, or a bucket's rows would skew into a few tasks.
        bucket = pmod(xxhash64(self.key), lit(self.buckets)).cast("string")
        return {**(self.within.values() if self.within else {}), "bucket": bucket}


def estimate_task_count(
    spark: SparkSession, row_count: int, max_rows: int = 1_000_000
) -> int:
    """Return a task count that caps tasks at about `max_rows`, using all cores if worthwhile.

    Spark sizes tasks by compressed bytes, but readings and buckets expand tenfold in memory.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, 20 * row_count // max_rows)
    return max(1, parallelism, -(-row_count // max_rows))


def day_folders(partitions: Collection[str]) -> set[str]:
    return {path.partition("/")[0] for path in partitions}


def _folder(partition_values: dict[str, Column]) -> Column:
    segments = (
        concat(
            lit(f"{name}="), coalesce(value.cast("string"), lit(_NULL_PARTITION_VALUE))
        )
        for name, value in partition_values.items()
    )
    return concat_ws("/", *segments)
