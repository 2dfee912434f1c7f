"""Range joins and splitting for half-open time intervals, without nested loop joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_contains,
    array_position,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    try_element_at,
    when,
)

from millspark.functions.columns import all_of
from millspark.functions.timestamps import (
    DAY,
    HOUR,
    MICROSECOND,
    period_index,
    period_start,
)

_COARSE_BIN_WIDTH = 16 * DAY

# A coarse bin is busy, and gets subdivided, once this many of its fine bins contain an endpoint.
_BUSY_BINS = 4


class _TimeBins:
    """Adaptive time bins: fine where interval endpoints are dense, and coarse elsewhere.

    A mistyped year can make an interval span centuries, or millions of fixed-width bins. To avoid
    this, only busy 16-day coarse bins (eras) are subdivided into fine bins of `width`. The entire
    gap between two busy eras is a single bin, numbered -n if it precedes the nth busy era.
    """

    def __init__(self, intervals: DataFrame, start: str, end: str, width: timedelta):
        self._width = width
        self._per_era = max(_COARSE_BIN_WIDTH // width, 1)
        self._spans = intervals.filter(col(start) < col(end)).withColumns(
            {
                "_first": period_index(start, width),
                "_last": period_index(col(end) - MICROSECOND, width),
            }
        )
        # One entry per era, so the collected list has at most 23 entries per year.
        self._busy_eras = (
            self._spans.select(explode(array("_first", "_last")).alias("_edge"))
            .groupBy(self._era_of("_edge").alias("_era"))
            .agg(approx_count_distinct("_edge", 0.1).alias("_edges"))
            .filter(col("_edges") >= _BUSY_BINS)
            .agg(sort_array(collect_list("_era")))
            .scalar()
        )

    def of_points(self, points: DataFrame, time_col: str, bin_col: str) -> DataFrame:
        """Add each point's bin number as `bin_col`."""
        is_busy = array_contains(self._busy_eras, self._era_of(bin_col))
        binned = points.withColumn(bin_col, period_index(time_col, self._width))
        return binned.withColumn(
            bin_col, when(is_busy, col(bin_col)).otherwise(-self._next_busy(bin_col))
        )

    def of_intervals(self, bin_col: str) -> DataFrame:
        """Explode each non-empty interval into one row per overlapping bin."""
        ranks = sequence(self._next_busy("_first"), self._next_busy("_last")).cast(
            "array<int>"
        )
        era_start_expr = try_element_at(self._busy_eras, col("_rank")) * self._per_era
        first = col("_first")
        last = col("_last")
        era_start = col("_begins")
        fine_bins = sequence(
            greatest(first, era_start), least(last, era_start + (self._per_era - 1))
        )
        gap_bin = array(-col("_rank"))
        overlapping_bins = (
            when(era_start <= first, fine_bins)
            .when(era_start <= last, concat(gap_bin, fine_bins))
            .otherwise(gap_bin)
        )
        return (
            self._spans.withColumn("_rank", ranks)
            .withColumn("_rank", explode("_rank"))
            .withColumn("_begins", era_start_expr)
            .withColumn(bin_col, explode(overlapping_bins))
            .drop("_first", "_last", "_rank", "_begins")
        )

    def _era_of(self, fine_bin: str) -> Column:
        return call_function("div", col(fine_bin), lit(self._per_era))

    def _next_busy(self, fine_bin: str) -> Column:
        """Return the 1-based rank of the first busy era that contains or follows the bin."""
        era = self._era_of(fine_bin)
        return array_position(sort_array(array_append(self._busy_eras, era)), era)


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    time_col: str,
    start: str,
    end: str,
    on: Sequence[str] = (),
    how: str = "inner",
    bin_width: timedelta = HOUR,
) -> DataFrame:
    """Join points to intervals where the `on` columns match and `start <= time_col < end`.

    Binning by time turns the range join into an equi-join. Each point falls in exactly one bin,
    so the result needs no deduplication, even with `how="left"`. Choose a `bin_width` close to
    the typical interval length.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    bins = _TimeBins(intervals, start, end, bin_width)
    key_aliases = {key: f"_interval_{key}" for key in on}
    binned_points = bins.of_points(points, time_col, "_bin")
    binned_intervals = bins.of_intervals("_interval_bin").withColumnsRenamed(
        key_aliases
    )
    condition = all_of(
        [
            *(col(key) == col(alias) for key, alias in key_aliases.items()),
            col("_bin") == col("_interval_bin"),
            col(start) <= col(time_col),
            col(time_col) < col(end),
        ]
    )
    joined = binned_points.join(binned_intervals, condition, how)
    return joined.drop("_bin", "_interval_bin", *key_aliases.values())


def split_intervals(
    intervals: DataFrame, start: str, end: str, width: timedelta, period_col: str
) -> DataFrame:
    """Split each interval into one row per calendar period, with the period start in `period_col`.

    Empty and inverted intervals are dropped.
    """
    period_indices = sequence(
        period_index(start, width), period_index(col(end) - MICROSECOND, width)
    )
    return (
        intervals.filter(col(start) < col(end))
        .withColumn(period_col, explode(period_indices))
        .withColumn(period_col, period_start(period_col, width))
        .withColumns(
            {
                start: greatest(start, period_col),
                end: least(end, col(period_col) + width),
            }
        )
    )
