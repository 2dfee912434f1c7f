"""Arithmetic on timezone-naive timestamps.

Plant timestamps are `timestamp_ntz`. Built-ins such as `date_trunc` and `timestamp_diff` convert
them using the session time zone, which shifts results around daylight-saving transitions. These
expressions use only interval arithmetic, so their results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    lit,
    substring,
    unix_micros,
    weekday,
    window,
)

from millspark.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

SECONDS_TYPE = "decimal(18,6)"

# Periods are indexed from 0001-01-01, a Monday, so indexes are never negative and weeks start on
# Mondays.
_ORIGIN = datetime(1, 1, 1)


def naive_utc(moment: datetime) -> datetime:
    """Convert `moment` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        moment if moment.tzinfo is None else moment.astimezone(UTC).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    return naive_utc(datetime.now(UTC))


def instant(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal in UTC."""
    return lit(naive_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def in_time_range(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether `start <= time < end`."""
    return (as_column(time) >= instant(start)) & (as_column(time) < instant(end))


def to_utc(aware_time: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp, e.g. a file modification time, to UTC `timestamp_ntz`."""
    return instant(datetime(1970, 1, 1)) + lit(MICROSECOND) * unix_micros(aware_time)


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the period of length `duration` that contains `time`."""
    return call_function("div", as_column(time) - instant(_ORIGIN), lit(duration))


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the period at `index`; the inverse of `period_index`."""
    return instant(_ORIGIN) + lit(duration) * as_column(index)


def floor_time(time: ColumnOrName, duration: timedelta) -> Column:
    return period_start(period_index(time, duration), duration)


def ceil_time(time: ColumnOrName, duration: timedelta) -> Column:
    return floor_time(as_column(time) + (duration - MICROSECOND), duration)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = as_column(time).cast("date")
    return date_sub(day, weekday(day))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast(SECONDS_TYPE)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def micros_to_seconds(micros: ColumnOrName) -> Column:
    return (as_column(micros).cast("decimal(19,0)") / 1_000_000).cast(SECONDS_TYPE)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return substring(as_column(time).cast("string"), 1, 19)


def window_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for `pyspark.sql.functions.window`."""
    return f"{duration // MICROSECOND} microseconds"


def with_period(
    df: DataFrame, output_col: str, time: str, duration: timedelta
) -> DataFrame:
    """Drop rows with a null timestamp and add the start of each row's period as `output_col`.

    For durations that evenly divide a day this equals `floor_time`. A tumbling window compiles to
    plain integer arithmetic and is several times cheaper per row, which matters on raw readings.
    """
    non_null_df = df.filter(col(time).isNotNull())
    return non_null_df.withColumn(
        output_col, window(time, window_duration(duration))["start"]
    )
