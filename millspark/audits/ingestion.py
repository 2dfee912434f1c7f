"""Signal ingestion audits: late-arriving data, unmapped series and manifest health."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from millspark.functions.cleaning import normalize_id
from millspark.functions.timestamps import (
    DAY,
    HOUR,
    MINUTE,
    SECONDS_TYPE,
    floor_time,
    seconds_between,
)
from millspark.operators.joins import lookup_join, null_safe_join
from millspark.operators.percentiles import nearest_rank_percentile, rank_values
from millspark.signals.manifest import (
    DETECTED,
    FAILED,
    LOADED,
    PROCESSING,
    filter_by_status,
)
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    age_when_first_seen,
    with_event_minute,
    is_complete,
    with_arrival_time,
)
from millspark.sources.plant import Plant


def audit_late_arrivals(
    signals: DataFrame,
    lake_files: DataFrame,
    late_threshold: timedelta = 3 * MINUTE,
    lookback: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Count the readings per series whose arrival delay exceeds `late_threshold` or `lookback`."""
    delay = col("delay")
    return (
        with_arrival_time(signals.filter(is_complete()), lake_files, "left")
        .withColumn("delay", col("arrived_at") - col(EVENT_TIME))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("reading_count"),
            count_if(delay.isNull()).alias("unknown_count"),
            count_if(delay > late_threshold).alias("late_count"),
            count_if(delay > lookback).alias("beyond_lookback_count"),
            F.max(delay).cast(SECONDS_TYPE).alias("max_delay_seconds"),
        )
    )


def find_device_clock_faults(
    signals: DataFrame,
    lake_files: DataFrame,
    ahead_threshold: timedelta = 5 * MINUTE,
    behind_threshold: timedelta = 7 * DAY,
) -> DataFrame:
    """Find devices with clock skew, returning one row per device and `fault`.

    A clock is 'ahead' if event times are well after arrival times, and 'behind' if they are earlier
    than any upload delay could explain. `offset_seconds` estimates the skew from the reading with
    the smallest delay.
    """
    offset = col(EVENT_TIME) - col("arrived_at")
    fault = when(offset > ahead_threshold, "ahead").when(
        offset < -behind_threshold, "behind"
    )
    return (
        with_arrival_time(signals.filter(is_complete()), lake_files)
        .filter(fault.isNotNull())
        .groupBy("device_id", fault.alias("fault"))
        .agg(
            count("*").alias("reading_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.max(offset).cast(SECONDS_TYPE).alias("offset_seconds"),
        )
    )


def evaluate_lookback_windows(
    signals: DataFrame,
    lake_files: DataFrame,
    lookback_minutes: Sequence[int] = (5, 15, 60, 240),
) -> DataFrame:
    """For each lookback window, count the readings and buckets a job run every minute would miss.

    Run times and lookbacks are whole minutes, so readings in the same bucket and batch are either
    all included or all missed. They are therefore pre-aggregated before joining to arrival times.
    """

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    batch_counts = (
        with_event_minute(signals)
        .groupBy(*BUCKET_KEY, "batch_id")
        .agg(count("*").alias("readings"))
    )
    lookback_by_column = {f"missed_{minutes}": minutes for minutes in lookback_minutes}
    buckets = (
        with_arrival_time(batch_counts, lake_files)
        .withColumn("age", age_when_first_seen())
        .groupBy(*BUCKET_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.sum(when(col("age") > minutes * MINUTE, col("readings"))).alias(name)
                for name, minutes in lookback_by_column.items()
            ),
        )
    )
    lookback_metrics = (
        struct(
            lit(minutes).alias("lookback_minutes"),
            sum_or_zero("readings").alias("reading_count"),
            sum_or_zero(name).alias("missed_readings"),
            count(name).alias("incomplete_buckets"),
            count_if(col(name) == col("readings")).alias("lost_buckets"),
        )
        for name, minutes in lookback_by_column.items()
    )
    return buckets.agg(array(*lookback_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def find_unmapped_signals(minute_buckets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find series in a minute table that are missing from the catalog, with the likely `reason`.

    The reason is 'spelling' if the series differs from a catalog entry only in case or padding,
    'unknown_signal' if its device is in the catalog, and 'unknown_device' otherwise.
    """
    series = minute_buckets.groupBy(*SERIES_KEY).agg(
        F.sum("record_count").alias("record_count"),
        count("*").alias("minute_count"),
        F.min(EVENT_MINUTE).alias("first_minute"),
        F.max(EVENT_MINUTE).alias("last_minute"),
    )
    normalized_ids = {f"plain_{name}": normalize_id(name) for name in SERIES_KEY}
    normalized_catalog = catalog.withColumns(normalized_ids).select(
        *normalized_ids, lit("spelling").alias("misspelt")
    )
    devices = catalog.select(
        "device_id", lit("unknown_signal").alias("on_listed_device")
    )
    reason = coalesce("misspelt", "on_listed_device", lit("unknown_device"))
    unmapped = series.join(catalog, SERIES_KEY, "left_anti").withColumns(normalized_ids)
    unmapped = lookup_join(
        unmapped, normalized_catalog.distinct(), list(normalized_ids)
    )
    unmapped = lookup_join(unmapped, devices.distinct(), ["device_id"])
    return unmapped.select(*series.columns, reason.alias("reason"))


def reconcile_manifest(
    manifest: DataFrame, lake_files: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return loaded files flagged as 'count_mismatch', 'missing_file' or 'duplicate_content'.

    Among files with the same content hash, the one whose path sorts first counts as the original.
    """
    loaded = filter_by_status(manifest, LOADED)
    actual_counts = signals.groupBy("batch_id").agg(count("*").alias("actual_rows"))
    originals = loaded.groupBy("file_hash").agg(F.min("source_file").alias("original"))
    findings = array(
        when(~col("row_count").eqNullSafe(col("actual_rows")), "count_mismatch"),
        when(col("listed").isNull(), "missing_file"),
        when(col("original") < col("source_file"), "duplicate_content"),
    )
    listed_files = lake_files.select("source_file", lit(True).alias("listed"))
    with_counts = lookup_join(loaded, actual_counts, ["batch_id"]).fillna(
        0, "actual_rows"
    )
    joined = lookup_join(with_counts, originals, ["file_hash"]).join(
        listed_files, "source_file", "left"
    )
    return joined.select(
        "source_file",
        explode(array_compact(findings)).alias("finding"),
        col("row_count").alias("recorded_rows"),
        "actual_rows",
    )


def compute_ingestion_metrics(
    manifest: DataFrame, run_interval: timedelta = MINUTE
) -> DataFrame:
    """Compute status counts, rows loaded, schedule overruns and p95 latency per detection hour."""
    status = col("status")
    is_loaded = status == LOADED
    is_overrun = col("loaded_at") - col("started_at") > run_interval
    files = manifest.withColumn("hour", floor_time("detected_at", HOUR))
    volumes = files.groupBy("hour").agg(
        count("*").alias("file_count"),
        count_if(is_loaded).alias("loaded_count"),
        count_if(status == FAILED).alias("failed_count"),
        count_if(status.isin(DETECTED, PROCESSING)).alias("unfinished_count"),
        coalesce(F.sum(when(is_loaded, col("row_count"))), lit(0)).alias("rows_loaded"),
        count_if(is_loaded & is_overrun).alias("overrun_count"),
    )
    with_latency = files.filter(is_loaded).withColumn(
        "latency", seconds_between("detected_at", "loaded_at")
    )
    latencies = (
        rank_values(with_latency, ["hour"], "latency")
        .groupBy("hour")
        .agg(nearest_rank_percentile(95).alias("p95_latency_seconds"))
    )
    return null_safe_join(volumes, latencies, ["hour"], "left")


def run_late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of late readings and the maximum delay for each series."""
    plant = Plant(spark, source)
    return audit_late_arrivals(plant.signals, plant.lake_files)


def run_device_clock_faults(spark: SparkSession, source: str) -> DataFrame:
    """List devices with clock skew, which puts their readings in the wrong minute buckets."""
    plant = Plant(spark, source)
    return find_device_clock_faults(plant.signals, plant.lake_files)


def run_lookback_tuning(spark: SparkSession, source: str) -> DataFrame:
    """Report how much late data each candidate lookback window would miss, to help choose one."""
    plant = Plant(spark, source)
    return evaluate_lookback_windows(plant.signals, plant.lake_files)


def run_unmapped_signals(spark: SparkSession, source: str) -> DataFrame:
    """List the series that have readings but are not in the catalog."""
    plant = Plant(spark, source)
    minute_buckets = (
        with_event_minute(plant.signals)
        .groupBy(*BUCKET_KEY)
        .agg(count("*").alias("record_count"))
    )
    return find_unmapped_signals(minute_buckets, plant.catalog)


def run_manifest_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile files marked as loaded in the manifest against the lake and the readings."""
    plant = Plant(spark, source)
    return reconcile_manifest(plant.manifest, plant.lake_files, plant.signals)


def run_ingestion_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report the hourly volume, failures and latency of signal ingestion."""
    return compute_ingestion_metrics(Plant(spark, source).manifest)
