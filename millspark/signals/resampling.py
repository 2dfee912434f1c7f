"""Resample irregular time series to a fixed grid, another series' timestamps, or shift periods."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from millspark.functions.timestamps import (
    DAY,
    MINUTE,
    SECOND,
    micros_between,
    micros_to_seconds,
)
from millspark.operators.intervals import join_intervals
from millspark.operators.sequences import (
    SLICE_COLUMN,
    OverlappingSlices,
    cumulative_window,
)
from millspark.signals.minutes import minute_means
from millspark.signals.readings import (
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    SERIES_SLICE_WIDTH,
    finite_readings,
    deduplicate_readings,
)
from millspark.sources.plant import Plant
from millspark.warehouse.shifts import SHIFT_PERIOD_COLUMNS, get_valid_shift_periods


def signal_gap_fill(signals: DataFrame, max_missing_minutes: int = 5) -> DataFrame:
    """Return minute means per series, with short gaps linearly interpolated and marked `is_filled`.

    Longer gaps are left unfilled so that interpolation does not mask outages.
    """
    max_gap = (max_missing_minutes + 1) * MINUTE
    slices = OverlappingSlices(SERIES_KEY, EVENT_MINUTE, DAY, after=max_gap)
    next_point = lead(struct(EVENT_MINUTE, "avg_value")).over(slices.window)
    observed = slices.trim(
        slices.spread(minute_means(signals)).withColumn("next", next_point)
    )

    gap = col("next")[EVENT_MINUTE] - col(EVENT_MINUTE)
    steps = when(gap <= max_gap, call_function("div", gap, lit(MINUTE))).otherwise(1)
    step, value = col("step"), col("avg_value")
    interpolated = value + (col("next.avg_value") - value) * step / col("steps")
    return (
        observed.withColumn("steps", steps)
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            *SERIES_KEY,
            (col(EVENT_MINUTE) + lit(MINUTE) * step).alias(EVENT_MINUTE),
            when(step > 0, interpolated).otherwise(value).alias("avg_value"),
            (step > 0).alias("is_filled"),
        )
    )


def align_signals_asof(
    signals: DataFrame,
    left_signal: str = "temperature",
    right_signal: str = "pressure",
    tolerance: timedelta = 30 * SECOND,
) -> DataFrame:
    """As-of join `left_signal` to the same device's latest `right_signal` within `tolerance`.

    Both signals are merged into one timeline and forward-filled, which requires a sort instead of
    a range join.
    """

    def latest_value_expr(signal_id: str) -> Column:
        candidate = when(col("signal_id") == signal_id, struct("batch_id", "value"))
        return F.max(candidate)["value"].alias(signal_id)

    timeline = (
        finite_readings(signals)
        .filter(col("signal_id").isin(left_signal, right_signal))
        .groupBy("device_id", EVENT_TIME)
        .agg(latest_value_expr(left_signal), latest_value_expr(right_signal))
    )
    slices = OverlappingSlices(
        ["device_id"], EVENT_TIME, SERIES_SLICE_WIDTH, before=tolerance
    )
    right_point = when(col(right_signal).isNotNull(), struct(EVENT_TIME, right_signal))
    forward_filled = last(right_point, ignorenulls=True).over(
        cumulative_window(slices.window)
    )
    aligned = slices.trim(slices.spread(timeline).withColumn("carried", forward_filled))

    asof_match = when(
        col(EVENT_TIME) <= col("carried")[EVENT_TIME] + tolerance, col("carried")
    )
    return aligned.filter(col(left_signal).isNotNull()).select(
        "device_id",
        EVENT_TIME,
        left_signal,
        asof_match[right_signal].alias(right_signal),
        asof_match[EVENT_TIME].alias(f"{right_signal}_timestamp"),
    )


def signal_shift_summary(
    signals: DataFrame, roster: DataFrame, max_hold: timedelta = MINUTE
) -> DataFrame:
    """Compute the time-weighted mean and `covered_seconds` per series and shift.

    Each value is held until the next reading, for at most `max_hold`, so neither bursts of
    readings nor gaps bias the mean.
    """
    slices = OverlappingSlices(
        SERIES_KEY, EVENT_TIME, SERIES_SLICE_WIDTH, after=max_hold
    )
    held_until = least(lead(EVENT_TIME).over(slices.window), col(EVENT_TIME) + max_hold)
    points = deduplicate_readings(slices.spread(signals), SLICE_COLUMN)
    hold_intervals = slices.trim(points.withColumn("held_until", held_until))

    shifts = get_valid_shift_periods(roster).withColumn(
        "reached_from", col("shift_start") - max_hold
    )
    overlap_micros = micros_between(
        greatest(EVENT_TIME, "shift_start"), least("held_until", "shift_end")
    )
    return (
        join_intervals(hold_intervals, shifts, EVENT_TIME, "reached_from", "shift_end")
        .withColumn("micros", overlap_micros)
        .filter(col("micros") > 0)
        .groupBy(*SERIES_KEY, *SHIFT_PERIOD_COLUMNS)
        .agg(
            micros_to_seconds(F.sum("micros")).alias("covered_seconds"),
            (F.sum(col("value") * col("micros")) / F.sum("micros")).alias(
                "weighted_mean"
            ),
        )
    )


def run_signal_gap_fill(spark: SparkSession, source: str) -> DataFrame:
    """Resample every series to a one-minute grid, interpolating gaps of up to five minutes."""
    return signal_gap_fill(Plant(spark, source).signals)


def run_align_signals_asof(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each temperature reading to its device's most recent pressure reading."""
    return align_signals_asof(Plant(spark, source).signals)


def run_signal_shift_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the time-weighted mean of every series per shift."""
    plant = Plant(spark, source)
    return signal_shift_summary(plant.signals, plant.roster)
