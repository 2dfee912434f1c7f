"""Ordered computations that avoid sending all rows for a key to a single task.

A window partitioned by sensor or by line sorts that key's entire history on one core. These
operators split the ordered rows into slices, process the slices in parallel, and handle slice
boundaries with either an overlap or one summary row per slice. The results are exact.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millspark.functions.columns import ColumnOrName, as_column, is_true
from millspark.functions.timestamps import HOUR, window_duration, with_period
from millspark.operators.joins import null_safe_join

SLICE_COLUMN = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class OverlappingSlices:
    """Time slices for window functions with a bounded lookback (`before`) and lookahead (`after`).

    `spread` replicates rows near a slice boundary into the adjacent slice, `window` orders the rows
    within each key and slice, and `trim` drops the replicas after the window functions are applied.
    """

    def __init__(
        self,
        keys: Sequence[str],
        time: str,
        width: timedelta,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ):
        self._time = time
        self._width = width
        self._before = before
        self._after = after
        self.window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time)

    def spread(self, df: DataFrame) -> DataFrame:
        duration = window_duration(self._before + self._width + self._after)
        slices = F.window(self._time, duration, window_duration(self._width))
        return df.withColumn(SLICE_COLUMN, slices["start"])

    def trim(self, df: DataFrame) -> DataFrame:
        time = col(self._time)
        slice_start = col(SLICE_COLUMN)
        if self._before:
            df = df.filter(time >= slice_start + self._before)
        if self._after:
            df = df.filter(time < slice_start + (self._before + self._width))
        return df.drop(SLICE_COLUMN)


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    *,
    running: Mapping[str, ColumnOrName] | None = None,
    total: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    following: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums, grand totals and lag/lead values over all rows of each key.

    Each mapping is from output column name to input expression. `order_by` must be unique within
    a key, and `slice_by` must be non-decreasing in that order. The per-key window sorts only one
    row per slice, so choose a granularity that bounds the number of slices, such as hours.
    """
    running, total, previous, following = (
        {name: as_column(value) for name, value in (columns or {}).items()}
        for columns in (running, total, previous, following)
    )
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    slice_aggs, carry_cols, output_cols = {}, {}, {}
    for name, value in running.items():
        slice_aggs[name] = F.sum(value)
        carry_cols[name] = coalesce(F.sum(name).over(preceding_slices), lit(0))
        output_cols[name] = col(name) + coalesce(
            F.sum(value).over(cumulative_window(slice_window)), lit(0)
        )
    for name, value in total.items():
        slice_aggs[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(all_slices)
    for columns, boundary_agg, offset_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, value in columns.items():
            # Wrap in a struct to distinguish a null value from a missing adjacent row.
            wrapped = struct(value.alias("value"))
            slice_aggs[name] = boundary_agg(wrapped, sort_key)
            carry_cols[name] = offset_fn(name).over(key_window)
            output_cols[name] = coalesce(
                offset_fn(wrapped).over(slice_window), col(name)
            )["value"]

    sliced_df = df.withColumn(SLICE_COLUMN, slice_by)
    carry_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(value.alias(name) for name, value in slice_aggs.items()))
        .withColumns(carry_cols)
    )
    return (
        null_safe_join(sliced_df, carry_df, [*keys, SLICE_COLUMN], "inner")
        .withColumns(output_cols)
        .drop(SLICE_COLUMN)
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    state_cols: Sequence[str],
    *,
    tie_break: Sequence[str] = (),
    max_gap: timedelta | None = None,
    greatest: Sequence[str] = (),
    keep: Column | None = None,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal `state_cols` (gaps and islands).

    The comparison is null-safe, and a gap longer than `max_gap` also ends a run. For each run that
    satisfies `keep`, returns the keys, the state, `started_at`, `ended_at`, `row_count` and the
    maximum of each column in `greatest`. Rows with the same timestamp are ordered by `tie_break`,
    and runs with the same start time by the returned `start_order`.

    Runs are first computed per time slice. Only the first and last run of a slice can cross a
    boundary, so the task that merges a key's runs receives at most two rows per slice. If `df`
    already has a `SLICE_COLUMN` column, those slices are reused.
    """
    keep = lit(True) if keep is None else keep
    started_at = col("started_at")
    ended_at = col("ended_at")
    state = struct(*state_cols)
    run_aggs = [
        F.min(started_at).alias("started_at"),
        F.max(ended_at).alias("ended_at"),
        F.sum("row_count").alias("row_count"),
        *(F.max(column).alias(column) for column in greatest),
    ]

    def is_same_run(
        other_state: Column, earlier_end: Column, later_start: Column
    ) -> Column:
        within_gap = (
            lit(True) if max_gap is None else later_start <= earlier_end + max_gap
        )
        return is_true((other_state == state) & within_gap)

    def continues_previous(window: WindowSpec) -> Column:
        return is_same_run(
            lag(state).over(window), lag(ended_at).over(window), started_at
        )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time, *tie_break)
    next_start = lead(started_at).over(slice_window)
    is_boundary = col("_first") | col("_last")
    if SLICE_COLUMN not in df.columns:
        df = with_period(df, SLICE_COLUMN, time, slice_width)
    partial_runs = (
        df.withColumns({"started_at": col(time), "ended_at": col(time)})
        .withColumn("row_count", lit(1))
        .withColumns(
            {
                "_opens": ~continues_previous(slice_window),
                "_closes": ~is_same_run(
                    lead(state).over(slice_window), ended_at, next_start
                ),
                "_first": lag(ended_at).over(slice_window).isNull(),
                "_last": next_start.isNull(),
            }
        )
        # Filter single-row runs early, so most rows skip aggregation when the state changes often.
        .filter(~(col("_opens") & col("_closes")) | is_boundary | keep)
        .withColumn("_piece", count_if("_opens").over(cumulative_window(slice_window)))
        .groupBy(*keys, SLICE_COLUMN, "_piece", *state_cols)
        .agg(*run_aggs, F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    )

    # Interior runs are already complete, so `_lane` keeps them in per-slice window partitions.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(SLICE_COLUMN, "_piece")
    return (
        partial_runs.filter(is_boundary | keep)
        .withColumn("_lane", when(~is_boundary, col(SLICE_COLUMN)))
        .withColumn("_opens", ~(col("_first") & continues_previous(merge_window)))
        .withColumn("_run", count_if("_opens").over(cumulative_window(merge_window)))
        .groupBy(*keys, "_lane", "_run", *state_cols)
        .agg(*run_aggs, F.max(when(col("_opens"), col("_piece"))).alias("start_order"))
        .filter(keep)
        .drop("_lane", "_run")
    )
