"""Jobs that populate and refresh the one-minute aggregate tables.

Each bucket is recomputed from all of its readings and overwrites the stored row. Aggregates are
never incremented in place, so late readings and reruns cannot cause double counting.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millspark import defaults
from millspark.functions.timestamps import MINUTE, in_time_range, utc_now
from millspark.operators.checks import validate_primary_key
from millspark.signals.manifest import FAILED, LOADED, filter_by_status
from millspark.signals.minutes import (
    Batches,
    affected_buckets,
    affected_keys,
    corrected_minutes,
    hour_day_rollup,
    map_signals,
    minute_extremes,
    minute_statistics,
)
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    age_when_first_seen,
    filter_arrived_by,
    nullify_non_finite,
    with_event_minute,
    filter_by_batches,
    with_arrival_time,
)
from millspark.sources.files import materialize, resolve_target
from millspark.sources.journal import get_bucket_count
from millspark.sources.partitions import Layout, TimeLayout
from millspark.sources.plant import Plant
from millspark.sources.pruning import TouchedMinutes
from millspark.sources.publishing import publish_table
from millspark.sources.schemas import INT, LONG, NUMBER, TEXT, TIME, schema_of
from millspark.sources.tables import StoredTable

MINUTE_LAYOUT = TimeLayout(EVENT_MINUTE, hourly=True)
LOOKBACK_MINUTES = 15

MINUTE_EXTREMES_SCHEMA = schema_of(
    device_id=TEXT,
    signal_id=TEXT,
    event_time_minute=TIME,
    max_value=NUMBER,
    min_value=NUMBER,
    batch_id=LONG,
)

MINUTE_STATISTICS_SCHEMA = schema_of(
    device_id=TEXT,
    signal_id=TEXT,
    event_time_minute=TIME,
    max_value=NUMBER,
    min_value=NUMBER,
    avg_value=NUMBER,
    record_count=INT,
    first_event_timestamp=TIME,
    last_event_timestamp=TIME,
    latest_batch_id=LONG,
    updated_at=TIME,
    value_count=LONG,
)


def device_bucket_layout(
    spark: SparkSession, target: str, time_layout: TimeLayout = MINUTE_LAYOUT
) -> Layout:
    """Periods divided into `spark.millspark.deviceBuckets`, so a late sender rewrites its share."""
    return time_layout.bucketed(
        "device_id", get_bucket_count(spark, target, "deviceBuckets", 1)
    )


def extremes_table(spark: SparkSession, target: str) -> StoredTable:
    path = f"{target}/staging/signal_minute_extremes"
    return StoredTable(
        spark, path, MINUTE_EXTREMES_SCHEMA, device_bucket_layout(spark, target)
    )


def statistics_table(
    spark: SparkSession, target: str, name: str = "signal_minutes"
) -> StoredTable:
    path = f"{target}/staging/{name}"
    return StoredTable(
        spark, path, MINUTE_STATISTICS_SCHEMA, device_bucket_layout(spark, target)
    )


def read_statistics(
    table: StoredTable, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the stored statistics without `value_count`, which is only needed for rollups."""
    return table.read(partitions).drop("value_count")


def prune_readings(signals: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter readings to the time ranges of the buckets in `keys`, using predicate pushdown."""
    return signals.filter(TouchedMinutes.of(keys, EVENT_MINUTE).hold(EVENT_TIME))


def refresh_minutes(
    table: StoredTable, signals: DataFrame, keys: DataFrame | None = None
) -> None:
    """Recompute and upsert min/max values for the buckets in `keys` (default: all with readings)."""
    if keys is None:
        table.upsert(minute_extremes(signals), BUCKET_KEY)
    else:
        table.upsert(
            affected_buckets(minute_extremes(prune_readings(signals, keys)), keys),
            BUCKET_KEY,
        )


def lookback_range(
    now: datetime, minutes: int = LOOKBACK_MINUTES
) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the lookback window for a run at `now`.

    Both bounds are minute-aligned so that an incomplete bucket cannot overwrite a complete one.
    """
    current_minute = now.replace(second=0, microsecond=0)
    return current_minute - minutes * MINUTE, current_minute + MINUTE


def refresh_lookback(
    table: StoredTable,
    signals: DataFrame,
    now: datetime,
    minutes: int = LOOKBACK_MINUTES,
) -> None:
    """Recompute and upsert statistics for the lookback window, ignoring older readings."""
    recent = signals.filter(in_time_range(EVENT_TIME, *lookback_range(now, minutes)))
    table.upsert(minute_statistics(recent, now), BUCKET_KEY)


def repair_minutes(table: StoredTable, signals: DataFrame, now: datetime) -> DataFrame:
    """Upsert the buckets that are missing or whose stored record count differs from the source.

    Returns the repaired buckets with their previous `stored_count` and `stored_avg`. Other buckets
    keep their `updated_at`, and hourly partitions without a mismatch are not rewritten.
    """
    table.recover()
    stored = table.read().select(
        *BUCKET_KEY,
        col("record_count").alias("stored_count"),
        col("avg_value").alias("stored_avg"),
    )
    recomputed = minute_statistics(signals, now)
    joined = recomputed.join(stored, BUCKET_KEY, "left").fillna(0, "stored_count")
    mismatches = materialize(joined.filter(col("stored_count") != col("record_count")))
    table.upsert(mismatches, BUCKET_KEY)
    return mismatches.select(
        *BUCKET_KEY, "stored_count", "record_count", "stored_avg", "avg_value"
    )


def publish_signal_fact(
    minutes: DataFrame, catalog: DataFrame, target: str
) -> DataFrame:
    """Overwrite the signal fact table, then raise if its primary key has duplicates or nulls."""
    name = "fact_signal_minute"
    fact = publish_table(
        map_signals(minutes, catalog), target, "marts", name, TimeLayout(EVENT_MINUTE)
    )
    validate_primary_key(fact, name, BUCKET_KEY)
    return fact


def run_refresh_minutes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate all readings to per-minute min/max values and upsert them into the stored table."""
    table = extremes_table(spark, resolve_target(spark, target))
    refresh_minutes(table, Plant(spark, source).signals)
    return table.read()


def run_refresh_minutes_by_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: Batches | None = None,
) -> DataFrame:
    """Recompute only the minute buckets affected by `batches` (default: the failed batches).

    If the table does not exist, it is initialized from the batches marked as loaded in the
    manifest. Returns the full table, with recomputed buckets flagged as `refreshed`.
    """
    plant = Plant(spark, source)
    table = extremes_table(spark, resolve_target(spark, target))
    if not table.exists():
        refresh_minutes(
            table,
            filter_by_batches(plant.signals, filter_by_status(plant.manifest, LOADED)),
        )
    if batches is None:
        batches = filter_by_status(plant.manifest, FAILED)
    keys = materialize(affected_keys(plant.signals, batches))
    refresh_minutes(table, plant.signals, keys)
    flagged = table.read().join(
        keys.withColumn("refreshed", lit(True)), BUCKET_KEY, "left"
    )
    return flagged.withColumn("refreshed", col("refreshed").isNotNull())


def run_refresh_lookback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = defaults.LOOKBACK_RUN_TIME,
    minutes: int = LOOKBACK_MINUTES,
    loaded_at: datetime = defaults.LOOKBACK_LOADED_AT,
) -> DataFrame:
    """Recompute recent minute buckets from the readings received by `now` to include late data.

    If the table does not exist, it is initialized from the readings received by `loaded_at`.
    """
    plant = Plant(spark, source)
    table = statistics_table(spark, resolve_target(spark, target))
    if not table.exists():
        initial_readings = filter_arrived_by(plant.signals, plant.lake_files, loaded_at)
        table.replace(minute_statistics(initial_readings, loaded_at))
    refresh_lookback(
        table, filter_arrived_by(plant.signals, plant.lake_files, now), now, minutes
    )
    return read_statistics(table)


def run_repair_minutes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Repair minute buckets that are missing readings received after the lookback window.

    If the table does not exist, it is initialized by simulating runs with a lookback of `minutes`.
    """
    plant, now = Plant(spark, source), utc_now()
    table = statistics_table(spark, resolve_target(spark, target))
    if not table.exists():
        readings = with_event_minute(with_arrival_time(plant.signals, plant.lake_files))
        on_time_readings = readings.filter(age_when_first_seen() <= minutes * MINUTE)
        table.replace(minute_statistics(on_time_readings, now))
    return repair_minutes(table, plant.signals, now)


def run_apply_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace readings with their corrections and return the changed minute buckets."""
    signals = nullify_non_finite(Plant(spark, source).signals)
    now = utc_now()
    table = statistics_table(
        spark, resolve_target(spark, target), "corrected_signal_minutes"
    )
    table.upsert(minute_statistics(signals, now), BUCKET_KEY)
    changed = materialize(corrected_minutes(signals, now))
    table.upsert(changed, BUCKET_KEY)
    return changed.select(
        *BUCKET_KEY,
        "count_before",
        "min_before",
        "max_before",
        col("record_count").cast("long").alias("count_after"),
        col("min_value").alias("min_after"),
        col("max_value").alias("max_after"),
    )


def run_map_signals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the minute statistics and build the signal fact table with unit, line and station."""
    plant = Plant(spark, source)
    target = resolve_target(spark, target)
    table = statistics_table(spark, target)
    table.upsert(minute_statistics(plant.signals, utc_now()), BUCKET_KEY)
    return publish_signal_fact(table.read(), plant.catalog, target)


def run_signal_hour_day_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the minute statistics of finite values and roll them up by hour and day."""
    table = statistics_table(
        spark, resolve_target(spark, target), "finite_signal_minutes"
    )
    signals = nullify_non_finite(Plant(spark, source).signals)
    table.upsert(minute_statistics(signals, utc_now()), BUCKET_KEY)
    return hour_day_rollup(table.read())
