"""Ingestion manifest: tracks the load status of each signal file, one row per file."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from millspark.functions.columns import is_true
from millspark.functions.timestamps import instant
from millspark.sources import schemas
from millspark.sources.plant import Plant

DETECTED = "detected"
PROCESSING = "processing"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Extends the plant's manifest schema with `finished_at`, since `loaded_at` is null for failures.
STORED_MANIFEST_SCHEMA = StructType(
    [*schemas.MANIFEST_SCHEMA, *schemas.schema_of(finished_at=schemas.TIME)]
)


def filter_by_status(manifest: DataFrame, status: str) -> DataFrame:
    return manifest.filter(col("status") == status)


def detect_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files that need loading, with a `reason` of 'new', 'changed' or 'retry'.

    Also adds `previous_status` and the file's full manifest row as the `logged` struct.
    """
    manifest_entries = manifest.select("source_file", struct("*").alias("logged"))
    is_changed = (
        ~col("file_size").eqNullSafe(col("logged.file_size"))
        | ~col("file_modified_at").eqNullSafe(col("logged.file_modified_at"))
        | (col("file_hash") != col("logged.file_hash"))
    )
    reason = (
        when(col("logged.source_file").isNull(), "new")
        .when(is_changed, "changed")
        .when(~is_true(col("logged.status").isin(LOADED, SKIPPED)), "retry")
    )
    classified_files = files.join(manifest_entries, "source_file", "left").select(
        *files.columns,
        reason.alias("reason"),
        col("logged.status").alias("previous_status"),
        "logged",
    )
    return classified_files.filter(col("reason").isNotNull())


def is_retry_due(now: datetime) -> Column:
    """Return a predicate that applies retry backoff to the output of `detect_files`.

    An unchanged failed file waits for the time between its first detection and its last failure.
    Transient errors are retried quickly, while corrupt files are retried less and less often.
    """
    failed_at = col("logged.finished_at")
    detected_at = col("logged.detected_at")
    is_unchanged_failure = (col("reason") == "retry") & (
        col("previous_status") == FAILED
    )
    return ~is_true(
        is_unchanged_failure & (instant(now) - failed_at < failed_at - detected_at)
    )


def register_files(files: DataFrame, now: datetime) -> DataFrame:
    """Build manifest rows from `detect_files` output, preserving the first detection time."""
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in STORED_MANIFEST_SCHEMA
        if field.name not in schemas.LAKE_FILES_SCHEMA.names
    }
    detected_at = coalesce("logged.detected_at", instant(now))
    registered = files.withColumns(
        null_columns | {"detected_at": detected_at, "status": lit(DETECTED)}
    )
    return registered.select(*STORED_MANIFEST_SCHEMA.names)


def mark_files_processing(files: DataFrame, now: datetime) -> DataFrame:
    """Mark registered files as processing and set `started_at` to `now`."""
    return files.withColumns({"started_at": instant(now), "status": lit(PROCESSING)})


def mark_files_finished(files: DataFrame, now: datetime) -> DataFrame:
    """Mark processed files as failed, loaded or skipped based on `error_message` and `row_count`."""
    is_readable = col("error_message").isNull()
    row_count = coalesce("row_count", lit(0))
    outcome_columns = {
        "loaded_at": when(is_readable, instant(now)),
        "finished_at": instant(now),
        "status": when(~is_readable, FAILED)
        .when(row_count > 0, LOADED)
        .otherwise(SKIPPED),
        "row_count": when(is_readable, row_count),
    }
    return files.withColumns(outcome_columns).select(*STORED_MANIFEST_SCHEMA.names)


def file_progress(manifest: DataFrame, group_expr: Column) -> DataFrame:
    """Return file counts, row counts and the earliest time per `file_group`, step and status."""

    def build_step(
        step_no: int,
        status: Column | str,
        time_col: str,
        row_count: Column | None = None,
    ) -> Column:
        return struct(
            lit(step_no).alias("step_no"),
            lit(status).alias("status"),
            col(time_col).alias("reached_at"),
            lit(row_count).cast("long").alias("row_count"),
        )

    steps = array(
        build_step(1, DETECTED, "detected_at"),
        build_step(2, PROCESSING, "started_at"),
        build_step(3, col("status"), "finished_at", col("row_count")),
    )
    return (
        manifest.select(group_expr.alias("file_group"), inline(steps))
        .filter(col("reached_at").isNotNull())
        .groupBy("file_group", "step_no", "status")
        .agg(
            count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min("reached_at").alias("first_reached_at"),
        )
    )


def run_detect_files(spark: SparkSession, source: str) -> DataFrame:
    """List the uploaded files pending ingestion, with the reason for each."""
    plant = Plant(spark, source)
    return detect_files(plant.lake_files, plant.manifest).drop("file_hash", "logged")
