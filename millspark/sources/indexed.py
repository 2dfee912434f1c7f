"""A time-partitioned table with a secondary index for upserts by a non-partition key."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millspark.operators.joins import matching
from millspark.operators.keyed import diff_rows, get_changed_keys, upsert
from millspark.sources.partitions import HashLayout, TimeLayout, day_folders
from millspark.sources.pruning import key_range_predicate
from millspark.sources.schemas import TEXT, schema_of
from millspark.sources.tables import StoredTable


@dataclass(frozen=True)
class ChangeSet:
    """The rows an upsert deletes or inserts, and the resulting contents of the affected days."""

    differing: DataFrame
    days_after: DataFrame


class IndexedTable(StoredTable):
    """A table partitioned by day and hash of `key`, with a key-to-partition index.

    The index, stored at `<path>.index`, is append-only and updated before the data is committed.
    It may contain stale entries, but never misses a partition, even if a job fails midway.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        days: TimeLayout,
        key: str,
        num_buckets: int,
    ):
        super().__init__(spark, path, schema, days.bucketed(key, num_buckets))
        self.key = key
        index_schema = StructType([schema[key], *schema_of(folder=TEXT)])
        self.index = StoredTable(
            spark, f"{self.path}.index", index_schema, HashLayout(key, num_buckets)
        )

    def rebuild_indexed(self, df: DataFrame) -> None:
        """Index `df` and overwrite the table with it. Reads `df` twice; rerun if interrupted."""
        self.index.append(self._entries(df))
        self.rebuild(df)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the given keys, using the index to prune partitions."""
        keys_df = keys_df.select(self.key)
        if not self.recover().exists():
            return self.read()
        index_df = self.index.recover().read(self.index.layout.folders(keys_df))
        matched_df = matching(
            index_df.filter(key_range_predicate(keys_df, self.key)), keys_df, [self.key]
        )
        partitions = {
            row.folder for row in matched_df.select("folder").distinct().collect()
        }
        return matching(self.read(partitions), keys_df, [self.key])

    @contextmanager
    def replacing(self, old_df: DataFrame, new_df: DataFrame) -> Iterator[ChangeSet]:
        """Replace `old_df`, a `rows_of` result, with `new_df` when the block exits successfully.

        Only partitions with changed rows are rewritten. Update downstream aggregates inside the
        block: if the job fails there, a rerun produces the same change set.
        """
        with self._staging() as staging:
            new_df = staging.keep(self._declared_columns(new_df))
            diff_df = staging.keep(diff_rows(old_df, new_df))
            partitions = self.layout.folders(diff_df)
            is_rewritten = self.layout.folder_of().isin(sorted(partitions))
            keys_df = get_changed_keys([self.key], new_df, diff_df)
            staged_df = upsert(
                self.read(partitions), new_df.filter(is_rewritten), [self.key], keys_df
            )
            staged_df = staging.keep(staged_df, "rows")
            unchanged_df = self.scan(day_folders(partitions)).filter(
                ~self.layout.stored_folder().isin(sorted(partitions))
            )
            yield ChangeSet(
                diff_df, unchanged_df.select(*self.schema.names).unionByName(staged_df)
            )
            if partitions:
                self.index.append(self._entries(diff_df.filter(col("surplus") > 0)))
                self._commit(staging, whole=False, vacated=partitions)

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(self.key, self.layout.folder_of().alias("folder")).distinct()
