"""One-minute aggregates of readings and the datasets derived from them.

Except for corrections, every aggregate uses partial aggregation before the shuffle, so even a
high-volume device shuffles only one row per bucket and task.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, try_divide, when

from millspark import defaults
from millspark.functions.cleaning import normalize_id
from millspark.functions.timestamps import DAY, HOUR, instant, with_period
from millspark.signals.manifest import FAILED, filter_by_status
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    finite_readings,
    with_event_minute,
    filter_by_batches,
)
from millspark.sources.files import materialize
from millspark.sources.partitions import estimate_task_count
from millspark.sources.plant import Plant
from millspark.sources.pruning import key_range_predicate

Batches = DataFrame | Collection[int]

PIVOTED_SIGNALS = ("temperature", "pressure", "vibration", "tension")


def affected_keys(signals: DataFrame, batches: Batches | None = None) -> DataFrame:
    """Return the distinct bucket keys of the given batches, or of all batches by default.

    `batches` is a collection of batch IDs or, for large sets, a DataFrame with a `batch_id` column.
    """
    if isinstance(batches, DataFrame):
        signals = filter_by_batches(
            signals.filter(key_range_predicate(batches, "batch_id")), batches
        )
    elif batches is not None:
        signals = signals.filter(col("batch_id").isin(list(batches)))
    return with_event_minute(signals).select(*BUCKET_KEY).distinct()


def affected_readings(signals: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all readings in the buckets listed in `keys`, regardless of batch."""
    return (
        with_event_minute(signals)
        .join(keys, BUCKET_KEY, "left_semi")
        .select(*signals.columns)
    )


def affected_buckets(buckets: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a minute aggregate to the buckets in `keys`.

    Equivalent to aggregating `affected_readings`, but lets Spark choose the plan: a small key set
    is pushed below the aggregate as a broadcast filter, and a large one is joined after it.
    Neither plan shuffles raw readings.
    """
    return buckets.join(keys, BUCKET_KEY, "left_semi")


def minute_extremes(signals: DataFrame) -> DataFrame:
    """Compute the max value, min value and latest batch ID of each bucket."""
    return (
        with_event_minute(signals)
        .groupBy(*BUCKET_KEY)
        .agg(
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
            F.max("batch_id").alias("batch_id"),
        )
    )


def _statistics_exprs(updated_at: datetime) -> list[Column]:
    return [
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        avg("value").alias("avg_value"),
        count("*").cast("int").alias("record_count"),
        F.min(EVENT_TIME).alias("first_event_timestamp"),
        F.max(EVENT_TIME).alias("last_event_timestamp"),
        F.max("batch_id").alias("latest_batch_id"),
        instant(updated_at).alias("updated_at"),
        count("value").alias("value_count"),
    ]


def minute_statistics(signals: DataFrame, updated_at: datetime) -> DataFrame:
    """Compute the min, max, mean, counts, event time range and latest batch ID of each bucket.

    `record_count` includes readings with a null value. `value_count` excludes them and is used to
    weight the means when rolling up to longer periods.
    """
    return (
        with_event_minute(signals)
        .groupBy(*BUCKET_KEY)
        .agg(*_statistics_exprs(updated_at))
    )


def minute_means(signals: DataFrame) -> DataFrame:
    """Compute the mean of each bucket's finite values as `avg_value`."""
    readings = with_event_minute(finite_readings(signals))
    return readings.groupBy(*BUCKET_KEY).agg(avg("value").alias("avg_value"))


def corrected_minutes(signals: DataFrame, updated_at: datetime) -> DataFrame:
    """Return the buckets that change when readings are deduplicated by series and timestamp.

    The reading from the latest batch is kept, even if its value is null. The result contains the
    deduplicated `minute_statistics`, plus `count_before`, `min_before` and `max_before` computed
    over all readings.
    """
    # Duplicates are rare, so partial aggregation would not help. Shuffle once for both aggregates.
    deduplicated = (
        with_event_minute(signals)
        .repartition(
            estimate_task_count(signals.sparkSession, signals.count()), *BUCKET_KEY
        )
        .groupBy(EVENT_TIME, *BUCKET_KEY)
        .agg(
            F.max(struct("batch_id", "value")).alias("survivor"),
            count("*").alias("copies"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .select("*", "survivor.*")
    )
    buckets = deduplicated.groupBy(*BUCKET_KEY).agg(
        *_statistics_exprs(updated_at),
        F.sum("copies").alias("count_before"),
        F.min("lowest").alias("min_before"),
        F.max("highest").alias("max_before"),
    )
    return buckets.filter(col("count_before") > col("record_count"))


def map_signals(
    minute_stats: DataFrame, catalog: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the signal fact table by enriching each bucket with its unit, line and station.

    Series missing from the catalog are kept. `extra_cols` lists additional columns of
    `minute_stats` to append to the output.
    """
    attributes = ["unit", "line_id", "station"]
    catalog_lookup = catalog.select(*SERIES_KEY, *attributes, lit(True).alias("listed"))
    return minute_stats.join(catalog_lookup, SERIES_KEY, "left").select(
        *BUCKET_KEY,
        *("max_value", "min_value", "avg_value", "record_count"),
        *attributes,
        col("listed").isNotNull().alias("is_mapped"),
        *extra_cols,
    )


def hour_day_rollup(minute_stats: DataFrame) -> DataFrame:
    """Roll up `minute_statistics` to hourly and daily statistics per series."""
    sum_cols = ("record_count", "minute_count", "value_count", "value_sum")
    periods = minute_stats.withColumnRenamed(EVENT_MINUTE, "period_start").withColumns(
        {"minute_count": lit(1), "value_sum": col("avg_value") * col("value_count")}
    )
    rollups = []
    for grain, width in (("hour", HOUR), ("day", DAY)):
        periods = (
            with_period(periods, "period_start", "period_start", width)
            .groupBy(*SERIES_KEY, "period_start")
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
        )
        rollups.append(periods.withColumn("grain", lit(grain)))
    return DataFrame.unionByName(*rollups).select(
        *SERIES_KEY,
        "grain",
        "period_start",
        "record_count",
        "minute_count",
        "min_value",
        "max_value",
        try_divide("value_sum", "value_count").alias("avg_value"),
    )


def pivot_signals(signals: DataFrame, signal_ids: Collection[str]) -> DataFrame:
    """Pivot to one row per device and minute, with each given signal's mean and `reading_count`."""
    mean_exprs = (
        avg(when(col("signal_id") == name, col("value"))).alias(name)
        for name in signal_ids
    )
    return (
        with_event_minute(finite_readings(signals))
        .groupBy("device_id", EVENT_MINUTE)
        .agg(*mean_exprs, count("*").alias("reading_count"))
    )


def device_minute_pivot(
    signals: DataFrame, signal_ids: Collection[str] = PIVOTED_SIGNALS
) -> DataFrame:
    """Normalize the case and padding of device and signal IDs, then apply `pivot_signals`."""
    return pivot_signals(
        signals.withColumns({name: normalize_id(name) for name in SERIES_KEY}),
        signal_ids,
    )


def run_minute_statistics(
    spark: SparkSession, source: str, now: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Compute the one-minute statistics of all readings without storing them."""
    return minute_statistics(Plant(spark, source).signals, now)


def run_affected_readings(
    spark: SparkSession, source: str, batches: Batches | None = None
) -> DataFrame:
    """List the readings needed to reprocess `batches`, which defaults to the failed batches."""
    plant = Plant(spark, source)
    batches = filter_by_status(plant.manifest, FAILED) if batches is None else batches
    return affected_readings(
        plant.signals, materialize(affected_keys(plant.signals, batches))
    )


def run_device_minute_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot signals into a wide table by device and minute, for exploration and modeling."""
    return device_minute_pivot(Plant(spark, source).signals)
