"""Data-skipping predicates, derived from a small change set, that prune scans of large tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from millspark.functions.columns import ColumnOrName, any_of
from millspark.functions.timestamps import HOUR, MINUTE, period_index, period_start

_MAX_RANGES = 32

# Broadcast up to this many narrow rows to avoid shuffling a large table.
MAX_BROADCAST_ROWS = 1_000_000
# Smaller partitions are cheap to shuffle, and shuffling keeps each one in a single file.
_LARGE_PARTITION_ROWS = 5_000


def minute_number(time_col: ColumnOrName) -> Column:
    """Return a timestamp's minute index, to be stored alongside it for data skipping.

    Spark cannot skip row groups on `timestamp_ntz` columns.
    """
    return period_index(time_col, MINUTE)


@dataclass(frozen=True)
class TouchedMinutes:
    """A short list of inclusive `minute_number` ranges covering all timestamps in a change set."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "TouchedMinutes":
        """Build ranges covering every timestamp in `df`, padded by `margin` on both sides.

        Collects one range per affected hour to the driver.
        """
        minute = minute_number(time_col)
        padding = -(-margin // MINUTE)
        by_hour = df.filter(col(time_col).isNotNull()).groupBy(
            period_index(time_col, HOUR)
        )
        bounds = sorted(
            row[1:] for row in by_hour.agg(F.min(minute), F.max(minute)).collect()
        )
        # Split only at the widest gaps to keep the predicate short.
        gaps = sorted(
            (bounds[i][0] - bounds[i - 1][1], i) for i in range(1, len(bounds))
        )
        splits = sorted(
            i for width, i in gaps[1 - _MAX_RANGES :] if width > 2 * padding + 1
        )
        slices = (
            zip([0, *splits], [*splits, len(bounds)], strict=True) if bounds else ()
        )
        return cls(
            [
                (bounds[start][0] - padding, bounds[stop - 1][1] + padding)
                for start, stop in slices
            ]
        )

    def overlap(self, first_minute_col: str, last_minute_col: str) -> Column:
        """Return a predicate for rows whose inclusive minute interval overlaps any range."""
        first = col(first_minute_col)
        last = col(last_minute_col)
        return any_of((last >= low) & (first <= high) for low, high in self.ranges)

    def hold(self, time_col: str) -> Column:
        """Return a predicate for rows whose timestamp falls within any range."""
        return any_of(
            (col(time_col) >= period_start(lit(low), MINUTE))
            & (col(time_col) < period_start(lit(high + 1), MINUTE))
            for low, high in self.ranges
        )


def find_low_churn_partitions(
    change_counts: Mapping[str, int], row_counts: Mapping[str, int]
) -> set[str]:
    """Return large, mostly unchanged partitions whose changed keys together fit in one broadcast.

    The arguments map each partition path to its number of changed and stored rows, respectively.
    """
    candidates = [
        p
        for p, n in change_counts.items()
        if row_counts.get(p, 0) >= max(_LARGE_PARTITION_ROWS, 2 * n)
    ]
    candidates.sort(key=change_counts.get)
    totals = accumulate(map(change_counts.get, candidates))
    return {
        p
        for p, total in zip(candidates, totals, strict=True)
        if total <= MAX_BROADCAST_ROWS
    }


def key_range_predicate(keys_df: DataFrame, key_col: str) -> Column:
    """Return a min/max predicate covering every `key_col` value in `keys_df`, including nulls.

    Pruning is effective when keys increase over time.
    """
    key = col(key_col)
    min_key, max_key, has_null = keys_df.agg(
        F.min(key), F.max(key), bool_or(key.isNull())
    ).first()
    in_range = key.between(lit(min_key), lit(max_key))
    return in_range | key.isNull() if has_null else in_range
