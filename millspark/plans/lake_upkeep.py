"""Write readings to the lake and compact the small files created by frequent uploads."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    least,
    lit,
    pmod,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from millspark import defaults
from millspark.functions.columns import is_true
from millspark.operators.joins import lookup_join, matching
from millspark.plans.file_ingestion import manifest_table
from millspark.signals.manifest import LOADED, filter_by_status
from millspark.sources.files import scratch_folder, resolve_target
from millspark.sources.lake import (
    FILE_LAYOUT,
    LAKE_LAYOUT,
    SignalLake,
    file_partition_path,
    folders_of_files,
    read_signals,
)
from millspark.sources.plant import Plant
from millspark.sources.schemas import LONG, SIGNALS_SCHEMA, TEXT, TIME, schema_of
from millspark.sources.tables import ParquetTable, StoredTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

_UPLOAD_KEY = ["source_file", "file_size", "file_modified_at"]
_LEDGER_SCHEMA = schema_of(
    source_file=TEXT,
    file_size=LONG,
    file_modified_at=TIME,
    folder=TEXT,
    expected_rows=LONG,
)


class CompactionError(RuntimeError):
    """Raised when a compacted partition's row count does not match its input row count."""


class _CompactedLake(StoredTable):
    """Writes each hourly partition with the number of files set in `file_counts` (default 1)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SIGNALS_SCHEMA, LAKE_LAYOUT)
        self.file_counts: dict[str, int] = {}

    def _distribute(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        map_args = [
            lit(x) for item in self.file_counts.items() if item[1] > 1 for x in item
        ]
        if not map_args:
            return df.repartition(*partition_columns)
        num_files = try_element_at(create_map(*map_args), self.layout.stored_folder())
        # Salting with the partition ID also spreads duplicate rows and is stable across retries.
        salt = xxhash64("event_timestamp", spark_partition_id())
        return df.repartition(
            *partition_columns, pmod(salt, coalesce(num_files, lit(1)))
        )


def _with_file_key(files: DataFrame) -> DataFrame:
    """Add `file_key`, a 64-bit hash of the file metadata used as the grouping key for row counts."""
    return files.select(*_UPLOAD_KEY, xxhash64(*_UPLOAD_KEY).alias("file_key"))


def _with_scan_file_key(scan: DataFrame) -> DataFrame:
    """Add each row's source `file_key`. Zoned timestamps hash the same as their plant time."""
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    return scan.withColumn("file_key", xxhash64(*metadata_columns))


def _read_file_row_counts(table: ParquetTable) -> DataFrame:
    """Return each non-empty file with its `folder` and the `row_count` from its Parquet footer."""
    counts = (
        _with_scan_file_key(table.scan())
        .groupBy("file_key")
        .agg(count("*").alias("row_count"))
    )
    files = _with_file_key(SignalLake(table.spark, table.path).list_files()).join(
        counts, "file_key"
    )
    return files.drop("file_key").withColumn("folder", file_partition_path())


def _count_by_hour(readings: DataFrame, *keys: str) -> DataFrame:
    """Count readings by `keys` and event-hour partition (`folder`)."""
    grouped = readings.withColumns(LAKE_LAYOUT.values()).groupBy(
        *keys, *LAKE_LAYOUT.names
    )
    counts = grouped.agg(count("*").alias("row_count"))
    return counts.select(
        *keys, LAKE_LAYOUT.stored_folder().alias("folder"), "row_count"
    )


class LakeCompaction:
    """Compacts uploaded readings into a few large files under `<target>/lake/signals`.

    Uploads are owned by their producers and may still be in progress, so they are never deleted
    here. `releasable_files` lists those whose rows are verified to be in the compacted lake. A file
    overwritten at the same path is treated as a new upload.

    Before an hourly partition is rewritten, a write-ahead ledger records its expected row count
    for each new upload. An upload is considered compacted once all its partitions reach those
    counts. This check remains valid after a crash, so each upload is compacted exactly once.
    """

    def __init__(self, spark: SparkSession, lake: str, target: str):
        self.spark = spark
        self.uploads = SignalLake(spark, lake)
        self.compacted = _CompactedLake(spark, f"{target}/lake/signals")
        self.ledger = StoredTable(
            spark, f"{target}/lake/compacted_uploads", _LEDGER_SCHEMA, FILE_LAYOUT
        )
        self.manifest = manifest_table(spark, target)

    def releasable_files(self) -> DataFrame:
        """Return the uploads that can be deleted without data loss.

        If `target` has an ingestion manifest, the uploads must also be marked as loaded there.
        """
        files = self.uploads.list_files().select(*_UPLOAD_KEY)
        if self.manifest.exists():
            files = files.join(
                filter_by_status(self.manifest.read(), LOADED), _UPLOAD_KEY, "left_semi"
            )
        return files.join(self._taken_in(), _UPLOAD_KEY, "left_semi")

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite each hourly partition with new uploads, targeting a file size of `file_bytes`."""
        self.ledger.recover()
        self.compacted.recover()
        with scratch_folder(self.spark) as scratch:
            pending = self.uploads.list_files().join(
                self._taken_in(), _UPLOAD_KEY, "left_anti"
            )
            new_files = scratch.keep(_with_file_key(pending))
            scanned = _with_scan_file_key(
                self.uploads.scan(folders_of_files(new_files))
            )
            readings = scanned.join(new_files, "file_key", "left_semi")
            counts = _count_by_hour(readings, "file_key")
            upload_counts = scratch.keep(
                new_files.join(counts, "file_key").drop("file_key")
            )
            plan = scratch.keep(self._plan_hours(upload_counts, file_bytes))
            self.compacted.file_counts = {
                row.folder: row.files for row in plan.collect()
            }
            if not self.compacted.file_counts:
                return

            self.ledger.upsert(upload_counts.join(plan, "folder"), _UPLOAD_KEY)
            verify = partial(self._verify, plan)
            self.compacted.merge(
                readings.select(*SIGNALS_SCHEMA.names), DataFrame.unionByName, verify
            )
            verify(self.compacted.read(self.compacted.file_counts))

    def report(self) -> DataFrame:
        """Return row, device, batch and before/after file counts for each compacted hour.

        `files_before` counts all uploads compacted into the hour, including those since released.
        """
        partition_columns = ["dt", "hour"]
        summary = (
            self.compacted.scan()
            .groupBy(*partition_columns, "device_id", "batch_id")
            .agg(count("*").alias("row_count"))
            .groupBy(*partition_columns)
            .agg(
                F.sum("row_count").alias("row_count"),
                count_distinct("device_id").alias("device_count"),
                count_distinct("batch_id").alias("batch_count"),
            )
        )
        summary = summary.withColumn("folder", LAKE_LAYOUT.stored_folder())
        before = self.ledger.read()
        after = _read_file_row_counts(self.compacted)
        for name, files in (("files_before", before), ("files_after", after)):
            summary = summary.join(
                files.groupBy("folder").agg(count("*").alias(name)), "folder"
            )
        return summary.drop("folder").withColumns(
            {"dt": col("dt").cast("date"), "hour": col("hour").cast("int")}
        )

    def _taken_in(self) -> DataFrame:
        row_counts = (
            _read_file_row_counts(self.compacted)
            .groupBy("folder")
            .agg(F.sum("row_count").alias("held_rows"))
        )
        is_compacted = bool_and(is_true(col("held_rows") >= col("expected_rows")))
        uploads = lookup_join(self.ledger.read(), row_counts, ["folder"]).groupBy(
            *_UPLOAD_KEY
        )
        return uploads.agg(is_compacted.alias("reached")).filter("reached")

    def _plan_hours(self, upload_counts: DataFrame, file_bytes: int) -> DataFrame:
        """Compute the expected row count and output file count for each partition with new rows."""
        row_fraction = col("row_count") / F.sum("row_count").over(
            Window.partitionBy("source_file")
        )
        incoming = upload_counts.withColumn(
            "file_size", col("file_size") * row_fraction
        )
        existing = matching(
            _read_file_row_counts(self.compacted), upload_counts, ["folder"]
        )
        num_files = least(ceil(F.sum("file_size") / file_bytes), count("*"))
        return (
            incoming.unionByName(existing)
            .groupBy("folder")
            .agg(F.sum("row_count").alias("expected_rows"), num_files.alias("files"))
        )

    def _verify(self, plan: DataFrame, readings: DataFrame) -> None:
        actual_counts = _count_by_hour(readings).withColumnRenamed(
            "row_count", "expected_rows"
        )
        mismatches = plan.join(
            actual_counts, ["folder", "expected_rows"], "left_anti"
        ).collect()
        if mismatches:
            raise CompactionError(
                f"wrong row count in {', '.join(row.folder for row in mismatches)}"
            )


def compact_signal_lake(
    spark: SparkSession, lake: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in `lake` into `target` and return an hourly summary."""
    compaction = LakeCompaction(spark, lake, target)
    compaction.compact(file_bytes)
    return compaction.report()


def run_read_signal_lake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = defaults.LAKE_RANGE_START,
    end: datetime = defaults.LAKE_RANGE_END,
) -> DataFrame:
    """Write all readings to a lake partitioned by event hour, then read back a time range."""
    path = f"{resolve_target(spark, target)}/lake/landed_signals"
    StoredTable(spark, path, SIGNALS_SCHEMA, LAKE_LAYOUT).replace(
        Plant(spark, source).signals
    )
    return read_signals(spark, path, start, end)
