"""Plain Parquet tables with crash-safe overwrite, upsert and append.

Any Parquet reader can open these tables. Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructField, StructType

from millspark.functions.timestamps import HOUR
from millspark.operators.joins import matching
from millspark.operators.keyed import get_changed_keys, upsert, upsert_range_partitioned
from millspark.sources.files import Folder, WorkFolder
from millspark.sources.partitions import Layout, TimeLayout, day_folders
from millspark.sources.pruning import TouchedMinutes, minute_number
from millspark.sources.schemas import LONG, TEXT, TIME, schema_of

_FILLED = "_FILLED"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"

# Timestamps and measurements compress better with the fastest Zstandard level than with Snappy.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Above this many paths, Spark launches a separate job for file listing.
_MAX_PATHS = 32
# An append compacts a partition that exceeds this file count with an average size below this limit.
_MOST_SMALL_FILES = 24
_SMALL_FILE_BYTES = 8 * 1024 * 1024


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


class ParquetTable:
    """A directory of Parquet files with an explicit schema, optionally partitioned.

    Writes shuffle by the partition columns unless `gathered` is set, meaning that each partition's
    rows are already clustered in a few tasks. Setting it incorrectly only affects the file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.layout = layout

    @property
    def partition_fields(self) -> list[StructField]:
        return (
            [StructField(name, TEXT) for name in self.layout.names]
            if self.layout
            else []
        )

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.partition_fields])

    def exists(self) -> bool:
        return self.folder.exists()

    def scan(
        self, partitions: Collection[str] | None = None, **options: object
    ) -> DataFrame:
        """Read the given same-depth partitions (default: all), including partition columns."""
        paths = self._paths(partitions)
        reader = self.spark.read.schema(self.stored_schema).options(**options)
        if not paths:
            return reader.parquet().limit(0)
        df = reader.option("basePath", self.path).parquet(*paths)
        if partitions is None:
            return df
        depth = min(partitions).count("/") + 1
        return df.filter(self.layout.stored_folder(depth).isin(sorted(partitions)))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(partitions).drop(
            *(field.name for field in self.partition_fields)
        )

    def row_counts(self, partitions: Collection[str]) -> dict[str, int]:
        """Count rows per given partition without decoding columns. Empty partitions are omitted."""
        counts = self.scan(partitions).groupBy(*self.layout.names).count()
        return dict(counts.select(self.layout.stored_folder(), "count").collect())

    def gather(self, df: DataFrame) -> DataFrame:
        """Shuffle `df` by partition so it can be written together with already clustered rows."""
        with_partitions = self._declared_columns(df).withColumns(self.layout.values())
        return self._distribute(with_partitions, self.layout.names).drop(
            *self.layout.names
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`. The table must not exist yet."""
        self._writer(df).save(self.path)

    def stored_folders(self) -> set[str]:
        """Return the existing partition paths, or just an empty string if unpartitioned."""
        partitions = {""}
        for name in self.layout.names if self.layout else ():
            partitions = {
                f"{parent}/{child}".lstrip("/")
                for parent in partitions
                for child in self.folder.names(parent)
                if child.startswith(f"{name}=")
            }
        return partitions

    def data_files(self, partition: str) -> list[str]:
        names = self.folder.names(partition)
        return [f"{partition}/{name}" for name in names if name.endswith(".parquet")]

    def _paths(self, partitions: Collection[str] | None) -> list[str]:
        """Return only the requested partition or day paths, to avoid listing the whole table."""
        if not self.exists():
            return []
        if partitions is None:
            return [self.path]
        selected = sorted(
            partitions if len(partitions) <= _MAX_PATHS else day_folders(partitions)
        )
        return [
            f"{self.path}/{folder}" for folder in selected if self.folder.exists(folder)
        ]

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        )
        return df.selectExpr(*casts)

    def _writer(self, df: DataFrame, gathered: bool = False) -> DataFrameWriter:
        df = self._declared_columns(df)
        if not self.layout:
            return df.write.format("parquet")
        df = df.withColumns(self.layout.values())
        if not gathered:
            df = self._distribute(df, self.layout.names)
        return (
            df.write.format("parquet")
            .options(**COMPRESSION_OPTIONS)
            .partitionBy(*self.layout.names)
        )

    def _distribute(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Rebalance so small partitions get one file and skewed ones are split across tasks."""
        return df.hint("rebalance", *partition_columns)


class StoredTable(ParquetTable):
    """A table whose writes are applied in full, even if the application crashes midway.

    Spark's overwrite is not atomic, so new rows are staged in `<path>.changes` and published from
    there. If publishing is interrupted, it is retried before the next write. A write that fails
    before staging completes leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout | None = None,
    ):
        super().__init__(spark, path, schema, layout)
        self._changes = Folder(spark, f"{self.path}.changes")

    def exists(self) -> bool:
        return self._changes.exists(_FILLED)

    def recover(self) -> Self:
        """Complete any interrupted commit. Only the table's writer may call this.

        Every write recovers automatically. A job that reads the table to decide what to write must
        call this before reading.
        """
        for name in self._changes.names():
            staged_marker = f"{name}/{_STAGED}"
            published_marker = f"{name}/{_PUBLISHED}"
            if name.startswith(_FILLED) or self._changes.exists(published_marker):
                continue
            if self._changes.exists(staged_marker):
                commit_info = json.loads(self._changes.read_marker(staged_marker))
                self._publish(f"{self._changes.path}/{name}", **commit_info)
                self._changes.write_marker(published_marker)
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        if not self.recover().exists():
            self._first_load(df)
            return
        with self._staging() as staging:
            staging.keep(self._declared_columns(df), "rows")
            self._commit(staging, whole=True)

    def rebuild(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions (default: all) with `df`, writing the data only once.

        If computing `df` fails, the table is unchanged. Nothing is staged, however, so after a
        crash the caller must be able to recompute these partitions without reading them.
        """
        if not self.layout:
            self.replace(df)
            return
        if not self.recover().exists():
            self._first_load(df, gathered)
            return
        partitions = self.stored_folders() if partitions is None else partitions
        old_files = {partition: self.data_files(partition) for partition in partitions}
        self._overwrite(df, whole=False, gathered=gathered)
        self._vacate(
            [
                p
                for p, files in old_files.items()
                if files and self.folder.exists(files[0])
            ]
        )

    def append(
        self, df: DataFrame, replacing: Column | None = None, gathered: bool = False
    ) -> None:
        """Append `df` as new files, all or nothing, then compact partitions with many small files.

        Existing rows in the affected partitions that match the `replacing` predicate are deleted.
        """
        with self._staging() as staging:
            added = ParquetTable(
                self.spark, f"{staging.path}/added", self.schema, self.layout
            )
            self._writer(df, gathered).save(added.path)
            partitions = added.stored_folders()
            existing_df = self.read(partitions if self.layout else None)
            if replacing is None or existing_df.filter(replacing).isEmpty():
                self._commit(staging, whole=False, added=True)
            else:
                staging.keep(
                    existing_df.filter(~replacing).unionByName(added.read()), "rows"
                )
                self._commit(staging, whole=self.layout is None)
        if partitions_to_compact := set(filter(self._is_crowded, partitions)):
            self.rewrite(partitions_to_compact, lambda existing_df: existing_df)

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions with `transform`, which must not leave any of them empty."""
        with self._staging() as staging:
            existing_df = self.read(partitions if self.layout else None)
            staging.keep(self._declared_columns(transform(existing_df)), "rows")
            self._commit(staging, whole=self.layout is None)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions affected by `df` with `merge_fn(existing_df, df)`.

        `validate` receives the staged rows before any data is overwritten and may raise to abort.
        """
        if not self.recover().exists():
            self._first_load(merge_fn(self.read(), df))
            return
        with self._staging() as staging:
            df = staging.keep(df)
            existing_df = self.read(self._folders(df))
            staged_df = staging.keep(
                self._declared_columns(merge_fn(existing_df, df)), "rows"
            )
            if validate:
                validate(staged_df)
            self._commit(staging, whole=self.layout is None)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], delete: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose keys appear in `df` or `delete`, and insert `df`.

        Key matching is null-safe. Only affected partitions are rewritten. If the keys do not
        determine the partition, finding them takes a full table scan, which `IndexedTable` avoids.
        """
        if not self.recover().exists():
            self._first_load(df)
            return
        with self._staging() as staging:
            df = staging.keep(self._declared_columns(df))
            if delete is not None:
                delete = staging.keep(delete.select(*keys))

            partitions, vacated = self._folders(df), set()
            if self.layout and not self.layout.sources <= set(keys):
                matched_df = matching(
                    self.read(), get_changed_keys(keys, df, delete), keys
                )
                vacated = self._folders(matched_df) - partitions
            elif self.layout and delete is not None:
                vacated = self._folders(delete) - partitions

            existing_df = self.read(partitions | vacated if self.layout else None)
            if delete is None and self._is_timed(keys):
                range_keys = sorted(keys, key=lambda key: key != self.layout.column)
                staging.keep(
                    upsert_range_partitioned(existing_df, df, range_keys), "rows"
                )
                self._commit(staging, whole=False, gathered=True)
                return
            staging.keep(upsert(existing_df, df, keys, delete), "rows")
            self._commit(staging, whole=self.layout is None, vacated=vacated)

    def _is_timed(self, keys: Sequence[str]) -> bool:
        """Return whether the table is time-partitioned on a timestamp column in `keys`."""
        if not isinstance(self.layout, TimeLayout) or self.layout.column not in keys:
            return False
        return self.schema[self.layout.column].dataType == TIME

    def _is_crowded(self, partition: str) -> bool:
        n_files, n_bytes = self.folder.usage(partition)
        return n_files > _MOST_SMALL_FILES and n_bytes < n_files * _SMALL_FILE_BYTES

    def _folders(self, df: DataFrame) -> set[str] | None:
        return self.layout.folders(df) if self.layout else None

    def _first_load(self, df: DataFrame, gathered: bool = False) -> None:
        """Write the initial load without staging, since there is no existing data to lose."""
        if not self._changes.exists() and self.folder.names():
            raise FileExistsError(
                f"{self.path} holds files that are not a table of this library"
            )
        self._changes.create()
        self._overwrite(df, whole=True, gathered=gathered)
        self._changes.write_marker(_FILLED)

    @contextmanager
    def _staging(self) -> Iterator[WorkFolder]:
        if not self.recover().exists():
            self._first_load(empty_dataframe(self.spark, self.schema))
        staging = WorkFolder(self.spark, self._changes.path)
        try:
            yield staging
        finally:
            if not staging.exists(_STAGED):
                staging.remove()

    def _commit(
        self,
        staging: WorkFolder,
        whole: bool,
        vacated: Collection[str] = (),
        added: bool = False,
        gathered: bool = False,
    ) -> None:
        commit_info = {
            "whole": whole,
            "vacated": sorted(vacated),
            "added": added,
            "gathered": gathered,
        }
        staging.write_marker(_STAGED, json.dumps(commit_info))
        self._publish(staging.path, **commit_info)
        staging.remove_marker(_STAGED)

    def _publish(
        self,
        staging: str,
        whole: bool,
        vacated: Collection[str],
        added: bool = False,
        gathered: bool = False,
    ) -> None:
        if added:
            self._move_in(
                ParquetTable(self.spark, f"{staging}/added", self.schema, self.layout)
            )
            return
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging}/rows")
        self._overwrite(staged_df, whole, gathered)
        if vacated:
            self._vacate(set(vacated) - self.layout.folders(staged_df))

    def _move_in(self, added: ParquetTable) -> None:
        for partition in added.stored_folders():
            for name in (
                added.data_files(partition)
                if self.folder.exists(partition)
                else [partition]
            ):
                self.folder.adopt(f"{added.path}/{name}", name)

    def _vacate(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions. Dynamic overwrite skips those that receive no rows."""
        for partition in sorted(partitions):
            empty_df = empty_dataframe(self.spark, self.schema)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _overwrite(self, df: DataFrame, whole: bool, gathered: bool = False) -> None:
        mode = "static" if whole else "dynamic"
        writer = self._writer(df, gathered).mode("overwrite")
        writer.option("partitionOverwriteMode", mode).save(self.path)


class LoadLog:
    """An append-only table that tags each row with its load ID.

    Writing the same load again replaces its rows, so replaying a micro-batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: TimeLayout | None = None,
    ):
        log_schema = StructType([*schema, *schema_of(load=LONG, minute_no=LONG)])
        self.table = StoredTable(spark, path, log_schema, layout)
        self._columns = schema.names
        self._time = layout.column if layout else None

    def append(self, df: DataFrame, load_id: int, gathered: bool = False) -> None:
        minute = minute_number(self._time) if self._time else lit(None)
        tagged_df = df.withColumns({"load": lit(load_id), "minute_no": minute})
        self.table.append(
            tagged_df, replacing=col("load") == load_id, gathered=gathered
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self._columns)

    def around(self, df: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
        """Read the logged rows, including `load`, for the minutes within `margin` of `df`.

        The result may contain extra rows. Other partitions are pruned, and files from unrelated
        loads are skipped using Parquet statistics.
        """
        time_col = col(self._time)
        layout = self.table.layout
        hours = -(-margin // HOUR)
        offsets = sorted(
            {max(-margin, min(margin, n * HOUR)) for n in range(-hours, hours + 1)}
        )
        nearby_times = df.select(
            explode(array(*(time_col + offset for offset in offsets))).alias(self._time)
        )
        minutes = TouchedMinutes.of(df, self._time, margin)
        log_df = self.table.read(layout.folders(nearby_times))
        return log_df.filter(minutes.overlap("minute_no", "minute_no"))
