"""Sensor and process anomaly detection: limit excursions, stuck values, spikes and oscillation."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    cos,
    count,
    hypot,
    lit,
    sin,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from millspark.functions.statistics import weighted_mean, weighted_sum_of_squares
from millspark.functions.timestamps import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    period_index,
    with_period,
)
from millspark.operators.sequences import SLICE_COLUMN, OverlappingSlices, find_runs
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    SERIES_SLICE_WIDTH,
    finite_readings,
    with_event_minute,
    limit_side,
    deduplicate_readings,
)
from millspark.sources.plant import Plant

# The oscillation periods, in seconds, at which control loops are checked for hunting.
CANDIDATE_PERIODS = (45, 60, 80, 100, 120, 150, 200, 240, 300, 400, 600)


def _sliced_points(signals: DataFrame) -> DataFrame:
    return deduplicate_readings(
        with_period(signals, SLICE_COLUMN, EVENT_TIME, SERIES_SLICE_WIDTH), SLICE_COLUMN
    )


def limit_excursions(
    signals: DataFrame, catalog: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find runs of consecutive points beyond the same catalog limit, each with its worst value."""
    sign = when(col("side") == "low", -1).otherwise(1)
    limits = catalog.select(*SERIES_KEY, "low_limit", "high_limit")
    limits = limits.filter(coalesce("low_limit", "high_limit").isNotNull())
    points = (
        _sliced_points(signals.join(limits, SERIES_KEY, "left_semi"))
        .join(limits, SERIES_KEY)
        .withColumn("side", limit_side())
        .withColumn("severity", col("value") * sign)
    )
    excursions = find_runs(
        points,
        SERIES_KEY,
        EVENT_TIME,
        ["side"],
        max_gap=max_gap,
        greatest=["severity"],
        keep=col("side").isNotNull(),
    )
    return excursions.select(
        *SERIES_KEY,
        "side",
        "started_at",
        "ended_at",
        col("row_count").alias("point_count"),
        (col("severity") * sign).alias("worst_value"),
    )


def stuck_sensors(
    signals: DataFrame,
    min_points: int = 5,
    min_duration: timedelta = 2 * MINUTE,
    max_gap: timedelta = MINUTE,
) -> DataFrame:
    """Find runs of a constant value in each series; a working sensor always shows some noise."""
    duration = col("ended_at") - col("started_at")
    runs = find_runs(
        _sliced_points(signals),
        SERIES_KEY,
        EVENT_TIME,
        ["value"],
        max_gap=max_gap,
        keep=(col("row_count") >= min_points) & (duration >= min_duration),
    )
    return runs.select(
        *SERIES_KEY,
        "started_at",
        "ended_at",
        col("row_count").alias("point_count"),
        col("value").alias("stuck_value"),
    )


def _trailing_baselines(points: DataFrame, minutes: int) -> DataFrame:
    """Compute each bucket's min and max, and baseline statistics over the preceding `minutes`."""
    buckets = points.groupBy(*BUCKET_KEY).agg(
        count("*").alias("size"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    slices = OverlappingSlices(SERIES_KEY, EVENT_MINUTE, DAY, before=minutes * MINUTE)
    trailing_window = slices.window.orderBy("minute_no").rangeBetween(-minutes, -1)
    size, mean = col("size"), col("mean")
    sliced_buckets = slices.spread(
        buckets.withColumn("minute_no", period_index(EVENT_MINUTE, MINUTE))
    )
    baselines = sliced_buckets.withColumns(
        {
            "baseline_count": F.sum(size).over(trailing_window),
            "baseline_mean": weighted_mean(mean, size, trailing_window),
            "squares": F.sum(size * col("variance")).over(trailing_window)
            + weighted_sum_of_squares(mean, size, trailing_window),
            "varies": F.min("lowest").over(trailing_window)
            < F.max("highest").over(trailing_window),
        }
    )
    return slices.trim(baselines)


def rolling_anomalies(
    signals: DataFrame,
    baseline_minutes: int = 15,
    min_points: int = 20,
    threshold: float = 4.0,
) -> DataFrame:
    """Find points more than `threshold` standard deviations from their series' trailing mean.

    Baselines are pooled from per-minute moments. Only minutes with an anomalous min or max are
    joined back to their points, which keeps one side of the join small.
    """

    def z_score(column: str) -> Column:
        stddev = sqrt(try_divide("squares", col("baseline_count") - 1))
        return try_divide(col(column) - col("baseline_mean"), stddev)

    # Deduplication, aggregation and the join back to the points share one shuffle by bucket.
    points = deduplicate_readings(with_event_minute(signals), EVENT_MINUTE)
    anomalous_buckets = (
        _trailing_baselines(points, baseline_minutes)
        .filter(col("varies") & (col("baseline_count") >= min_points))
        .filter((z_score("highest") > threshold) | (z_score("lowest") < -threshold))
    )
    scored = points.join(anomalous_buckets, BUCKET_KEY).select(
        *SERIES_KEY,
        EVENT_TIME,
        "value",
        "baseline_count",
        "baseline_mean",
        z_score("value").alias("z_score"),
    )
    return scored.filter(F.abs("z_score") > threshold)


def dominant_cycle(
    signals: DataFrame,
    periods: Sequence[int] = CANDIDATE_PERIODS,
    min_readings: int = 50,
) -> DataFrame:
    """Return the dominant candidate period and its amplitude for each series.

    Fourier sums are evaluated at the reading timestamps, so gaps and uneven sampling need no
    resampling. The sums are mean-centred after aggregation, so only one pass is needed. Amplitudes
    within 1e-9 of the maximum count as tied, and the shortest tied period is selected.
    """
    basis_columns = {}
    for period in periods:
        period_micros = period * SECOND // MICROSECOND
        angle = col("clock") % period_micros * (2 * math.pi / period_micros)
        basis_columns |= {f"cos_{period}": cos(angle), f"sin_{period}": sin(angle)}
    sums = (
        finite_readings(signals)
        .withColumn("clock", period_index(EVENT_TIME, MICROSECOND))
        .withColumns(basis_columns)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("reading_count"),
            avg("value").alias("mean"),
            (F.min("value") < F.max("value")).alias("varies"),
            *(F.sum(name).alias(name) for name in basis_columns),
            *(
                F.sum(col(name) * col("value")).alias(f"value_{name}")
                for name in basis_columns
            ),
        )
        .filter(col("varies") & (col("reading_count") >= min_readings))
    )

    def centred_sum(basis_column: str) -> Column:
        return col(f"value_{basis_column}") - col("mean") * col(basis_column)

    def build_candidate(period: int) -> Column:
        magnitude = hypot(centred_sum(f"cos_{period}"), centred_sum(f"sin_{period}"))
        amplitude = 2 * magnitude / col("reading_count")
        return struct(lit(period).alias("period_seconds"), amplitude.alias("amplitude"))

    max_amplitude = array_max("spectrum.amplitude")
    dominant = array_min(
        F.filter("spectrum", lambda x: x["amplitude"] >= max_amplitude - 1e-9)
    )
    return (
        sums.withColumn("spectrum", array(*map(build_candidate, periods)))
        .withColumn("winner", dominant)
        .select(*SERIES_KEY, "reading_count", "winner.*")
    )


def run_limit_excursions(spark: SparkSession, source: str) -> DataFrame:
    """List the intervals in which a sensor was outside its configured range."""
    plant = Plant(spark, source)
    return limit_excursions(plant.signals, plant.catalog)


def run_stuck_sensors(spark: SparkSession, source: str) -> DataFrame:
    """List the intervals of two minutes or more in which a sensor's value was constant."""
    return stuck_sensors(Plant(spark, source).signals)


def run_rolling_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag readings that are outliers relative to the previous 15 minutes of their series."""
    return rolling_anomalies(Plant(spark, source).signals)


def run_dominant_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Find each series' dominant oscillation to help detect control loop hunting."""
    return dominant_cycle(Plant(spark, source).signals)
