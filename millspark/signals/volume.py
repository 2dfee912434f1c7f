"""Sketches and summaries of raw readings whose aggregation state stays small at any data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from millspark.functions.timestamps import week_start
from millspark.signals.readings import (
    EVENT_TIME,
    SERIES_KEY,
    finite_readings,
    is_complete,
)
from millspark.sources.files import resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def signal_quantiles(signals: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each series' exact count, min and max, and percentiles accurate to `rank_error`."""
    percentiles = percentile_approx(
        "value", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        finite_readings(signals)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def daily_activity_sketches(signals: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of distinct series and readings."""
    return (
        signals.filter(is_complete())
        .groupBy(col(EVENT_TIME).cast("date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), _SKETCH_BITS).alias("series"),
            hll_sketch_agg(xxhash64(*SERIES_KEY, EVENT_TIME), _SKETCH_BITS).alias(
                "readings"
            ),
        )
    )


def distinct_activity(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts at 'day', 'week' and 'all' grain."""
    periods = create_map(
        *(lit("day"), col("day")),
        *(lit("week"), week_start("day")),
        *(lit("all"), lit(None).cast("date")),
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("reading_estimate"),
        )
    )


def heavy_devices(signals: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the devices that account for at least `min_share` of all readings.

    The counts are exact. Partial aggregation already reduces the shuffle to one row per device
    and task, comparable to a frequent-items sketch, and the partial counts merge in parallel.
    """
    counts = (
        signals.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") / col("total_rows") >= min_share)


def run_approx_signal_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of every series."""
    return signal_quantiles(Plant(spark, source).signals)


def run_approx_distinct_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct series and reading counts."""
    sketches = daily_activity_sketches(Plant(spark, source).signals)
    target = resolve_target(spark, target)
    return distinct_activity(
        publish_table(sketches, target, "aggregates", "daily_signal_activity")
    )


def run_approx_heavy_devices(spark: SparkSession, source: str) -> DataFrame:
    """Find the devices that produce a large share of all readings (heavy hitters)."""
    return heavy_devices(Plant(spark, source).signals)
