"""Load signal files into the minute table, tracking each file's status in a manifest.

A file is registered before it is read and marked loaded only after its buckets are written. An
interrupted run leaves the file pending, and reloading it is idempotent.
"""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, when, xxhash64

from millspark import defaults
from millspark.functions.columns import is_true, not_null
from millspark.functions.timestamps import (
    MINUTE,
    in_time_range,
    floor_time,
    instant,
    utc_now,
)
from millspark.operators.joins import lookup_join
from millspark.operators.keyed import upsert
from millspark.plans.minute_parts import MinutePartialStore, aggregate_file_partials
from millspark.plans.minute_tables import (
    LOOKBACK_MINUTES,
    lookback_range,
    read_statistics,
    prune_readings,
)
from millspark.signals.manifest import (
    FAILED,
    STORED_MANIFEST_SCHEMA,
    mark_files_processing,
    detect_files,
    mark_files_finished,
    is_retry_due,
    register_files,
    filter_by_status,
)
from millspark.signals.minutes import affected_buckets, minute_statistics
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    filter_by_batches,
)
from millspark.sources import schemas
from millspark.sources.files import WorkFolder, scratch_folder, resolve_target
from millspark.sources.lake import FILE_LAYOUT, SignalLake, diagnose_read_error
from millspark.sources.plant import Plant
from millspark.sources.pruning import key_range_predicate
from millspark.sources.tables import COMPRESSION_OPTIONS, StoredTable

# Lower bound on Parquet file size: two magic numbers plus the footer length field.
_MIN_PARQUET_FILE_BYTES = 12


def manifest_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark, f"{target}/ingestion/file_manifest", STORED_MANIFEST_SCHEMA, FILE_LAYOUT
    )


class SignalIngestion:
    """Maintain the minute table and file manifest under `target`, using `clock` for timestamps.

    Files are keyed by path, so overwriting a file replaces its previously loaded data. A backlog
    is processed in batches of `files_per_load`, which limits the paths collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        clock: Callable[[], datetime] = utc_now,
        files_per_load: int = 10_000,
    ):
        self.spark = spark
        self.clock = clock
        self.files_per_load = files_per_load
        self.parts = MinutePartialStore(spark, target)
        self.minutes = self.parts.minutes
        self.manifest = manifest_table(spark, target)

    def load_lake(
        self,
        lake: SignalLake,
        with_hash: bool = False,
        folders: Collection[str] | None = None,
    ) -> None:
        """Load new, changed and failed files from the whole lake or selected hourly partitions.

        A corrupt file does not block other files. Deleting a file does not remove its loaded data.
        """
        self._load_pending(
            lake, lake.list_files(with_hash, folders), lit(True), lit(True)
        )

    def load_known(self, lake: SignalLake) -> None:
        """Load files already in the manifest that are unfinished, failed or changed."""
        if self.manifest.exists():
            self._load_pending(
                lake, lake.list_files(), col("reason") != "new", lit(True)
            )

    def load_arrived(self, lake: SignalLake, until: datetime | None) -> None:
        """Register pending files and load those modified at or before `until`.

        Changed files are loaded regardless of the cutoff. Failed files wait until a retry is due.
        """
        is_after_cutoff = (
            lit(False) if until is None else col("file_modified_at") > instant(until)
        )
        should_load = ~is_true(is_after_cutoff) | (col("reason") == "changed")
        self._load_pending(
            lake, lake.list_files(), is_retry_due(self.clock()), should_load
        )

    def load_listed(self, listing: DataFrame, signals: DataFrame) -> None:
        """Load the pending files in `listing`, looking up their readings in `signals` by `batch_id`.

        Buckets are recomputed from `signals`, so do not also load a lake into the same target.
        """
        with scratch_folder(self.spark) as scratch:
            detected = detect_files(listing, self.manifest.recover().read())
            registered = register_files(detected, self.clock())
            pending = scratch.keep(mark_files_processing(registered, self.clock()))
            days = FILE_LAYOUT.folders(pending)
            self._record(pending, days)

            pending_readings = filter_by_batches(
                signals.filter(key_range_predicate(pending, "batch_id")), pending
            )
            minute = floor_time(EVENT_TIME, MINUTE).alias(EVENT_MINUTE)
            bucket_counts = scratch.keep(
                pending_readings.groupBy("batch_id", *SERIES_KEY, minute).count()
            )
            bucket_keys = bucket_counts.filter(not_null(*BUCKET_KEY)).select(
                *BUCKET_KEY
            )
            buckets = minute_statistics(
                prune_readings(signals, bucket_keys), self.clock()
            )
            self.minutes.upsert(affected_buckets(buckets, bucket_keys), BUCKET_KEY)

            batch_counts = bucket_counts.groupBy("batch_id").agg(
                F.sum("count").alias("row_count")
            )
            is_unreadable = col("row_count").isNull() & (
                col("file_size") < _MIN_PARQUET_FILE_BYTES
            )
            files_with_counts = lookup_join(
                pending.drop("row_count"), batch_counts, ["batch_id"]
            )
            load_results = files_with_counts.withColumn(
                "error_message", when(is_unreadable, "unreadable")
            )
            self._record(mark_files_finished(load_results, self.clock()), days)

    def failed_files(self) -> DataFrame:
        """Return the manifest rows for files that could not be read, including their errors."""
        return filter_by_status(self.manifest.read(), FAILED)

    def _record(self, files: DataFrame, days: Collection[str]) -> None:
        if not self.manifest.exists():
            self.manifest.replace(files)
        elif days:
            self.manifest.rewrite(
                days, lambda existing: upsert(existing, files, ["source_file"])
            )

    def _load_pending(
        self,
        lake: SignalLake,
        listing: DataFrame,
        should_register: Column,
        should_load: Column,
    ) -> None:
        """Register detected files matching `should_register`, then load those matching `should_load`."""
        self.parts.recover()
        with scratch_folder(self.spark) as scratch:
            manifest = self.manifest.recover().read(lake.file_days())
            pending = scratch.keep(
                detect_files(listing, manifest).filter(should_register)
            )
            if not (days := FILE_LAYOUT.folders(pending)):
                return
            detected_at, path_col, last_path = self.clock(), col("source_file"), ""
            self._record(register_files(pending, detected_at), days)
            files_to_load = pending.filter(should_load)
            queue = files_to_load.select(
                path_col, FILE_LAYOUT.folder_of(), "reason"
            ).orderBy(path_col)
            while batch := queue.filter(path_col > last_path).take(self.files_per_load):
                paths, days, reasons = zip(*batch, strict=True)
                files, last_path = (
                    files_to_load.filter(path_col.between(paths[0], paths[-1])),
                    paths[-1],
                )
                reloaded_files = (
                    files.filter(col("reason") != "new")
                    if set(reasons) - {"new"}
                    else None
                )
                self._load(
                    lake,
                    paths,
                    register_files(files, detected_at),
                    reloaded_files,
                    set(days),
                )
                if len(batch) < self.files_per_load:
                    break

    def _load(
        self,
        lake: SignalLake,
        paths: Collection[str],
        files: DataFrame,
        reloaded_files: DataFrame | None,
        days: Collection[str],
    ) -> None:
        files = mark_files_processing(files, self.clock())
        self._record(files, days)
        with scratch_folder(self.spark) as scratch:
            readings = _with_file_key(lake.read_files(paths))
            partials = scratch.keep(
                aggregate_file_partials(readings), **COMPRESSION_OPTIONS
            )
            load_results = _with_load_results(
                _with_file_key(files), readings, partials, scratch
            )
            valid_files = load_results.filter(isnull("error_message")).select(
                "file_key", "source_file"
            )
            valid_partials = partials.join(broadcast(valid_files), "file_key").drop(
                "file_key"
            )
            self.parts.load(valid_partials, reloaded_files, self.clock(), scratch)
            self._record(mark_files_finished(load_results, self.clock()), days)


def _with_file_key(df: DataFrame) -> DataFrame:
    """Add a 64-bit path hash as a compact per-load key, since a path is much larger than a reading."""
    return df.withColumn("file_key", xxhash64("source_file"))


def _with_load_results(
    files: DataFrame, readings: DataFrame, partials: DataFrame, scratch: WorkFolder
) -> DataFrame:
    """Return `files` with each file's `row_count`, maximum `batch_id` and `error_message`.

    A file is valid if it is non-empty and its decoded row count matches its Parquet footer.
    """
    # A plain count uses only footer metadata, so the files are not decoded again.
    footer_counts = readings.groupBy("file_key").count()
    decoded_stats = partials.groupBy("file_key").agg(
        F.sum("record_count").alias("row_count"),
        F.max("latest_batch_id").alias("batch_id"),
    )
    files_with_counts = scratch.keep(
        files.drop("row_count", "batch_id")
        .join(decoded_stats, "file_key", "left")
        .join(footer_counts, "file_key", "left")
    )
    is_valid = is_true(col("row_count") == col("count"))
    suspect_files = files_with_counts.filter(~is_valid)
    if suspect_files.isEmpty():
        return files_with_counts
    diagnosed_files = suspect_files.repartition("source_file").withColumn(
        "error_message", diagnose_read_error(col("source_file"))
    )
    return files_with_counts.filter(is_valid).unionByName(scratch.keep(diagnosed_files))


def load_signal_lake(
    spark: SparkSession, lake: str, target: str, with_hash: bool = False
) -> DataFrame:
    """Load new, changed and failed files from a signal lake and return the manifest."""
    ingestion = SignalIngestion(spark, target)
    ingestion.load_lake(SignalLake(spark, lake), with_hash)
    return ingestion.manifest.read()


def refresh_lake_lookback(
    spark: SparkSession,
    lake: str,
    target: str,
    now: datetime | None = None,
    minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Refresh and return a signal lake's minute statistics for the lookback window.

    Runs a regular ingestion restricted to the window's hourly partitions, so corrupt files do not
    block other files, and readings previously loaded from other partitions are still included.
    """
    start, end = lookback_range(now or utc_now(), minutes)
    ingestion = SignalIngestion(spark, target, clock=lambda: now or utc_now())
    signal_lake = SignalLake(spark, lake)
    hour_partitions = signal_lake.folders_between(start, end)
    ingestion.load_lake(signal_lake, folders=hour_partitions)
    return read_statistics(ingestion.minutes, hour_partitions).filter(
        in_time_range(EVENT_MINUTE, start, end)
    )


def run_ingest_pending_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Resume an interrupted ingestion: load all pending files and return the updated manifest.

    If `target` has no manifest, it is initialized from the one in `source`.
    """
    plant = Plant(spark, source)
    ingestion = SignalIngestion(spark, resolve_target(spark, target), clock=lambda: now)
    if not ingestion.manifest.exists():
        ingestion.manifest.replace(
            plant.manifest.withColumn("finished_at", col("loaded_at"))
        )
    ingestion.load_listed(plant.lake_files, plant.signals)
    return ingestion.manifest.read().select(*schemas.MANIFEST_SCHEMA.names)
