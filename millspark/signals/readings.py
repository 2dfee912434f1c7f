"""Filter, clean and deduplicate raw readings for analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millspark.functions.cleaning import finite_or_null, is_finite
from millspark.functions.columns import not_null
from millspark.functions.timestamps import MINUTE, ceil_time, instant, with_period
from millspark.operators.joins import hash_lookup_join
from millspark.operators.keyed import max_row_per_key

EVENT_TIME = "event_timestamp"
EVENT_MINUTE = "event_time_minute"
SERIES_KEY = ["device_id", "signal_id"]
BUCKET_KEY = [*SERIES_KEY, EVENT_MINUTE]

# Time span of one series that a single task sorts. See `millspark.operators.sequences`.
SERIES_SLICE_WIDTH = 15 * MINUTE


def is_complete() -> Column:
    """Return whether a reading's series key and event timestamp are non-null."""
    return not_null(*SERIES_KEY, EVENT_TIME)


def finite_readings(signals: DataFrame) -> DataFrame:
    """Filter to complete readings with a finite value."""
    return signals.filter(is_complete() & is_finite("value"))


def nullify_non_finite(signals: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return signals.withColumn("value", finite_or_null("value"))


def with_event_minute(signals: DataFrame) -> DataFrame:
    """Filter to complete readings and add the event timestamp truncated to the minute."""
    return with_period(signals.filter(is_complete()), EVENT_MINUTE, EVENT_TIME, MINUTE)


def deduplicate_readings(signals: DataFrame, period_col: str) -> DataFrame:
    """Keep one finite reading per series and timestamp, by latest batch and then largest value.

    The output is partitioned by series and `period_col` and sorted by time, so a window or
    aggregate over those periods needs no additional shuffle or sort.
    """
    partitioned = finite_readings(signals).repartition(*SERIES_KEY, period_col)
    deduplicated = max_row_per_key(
        partitioned, [*SERIES_KEY, period_col, EVENT_TIME], ["batch_id", "value"]
    )
    return deduplicated.drop("batch_id")


def with_arrival_time(
    df: DataFrame, lake_files: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `arrived_at`, the time the first file of each row's batch landed in the lake."""
    arrivals = lake_files.groupBy("batch_id").agg(
        F.min("file_modified_at").alias("arrived_at")
    )
    return hash_lookup_join(df, arrivals, ["batch_id"], how)


def filter_by_batches(signals: DataFrame, batches: DataFrame) -> DataFrame:
    """Filter to readings whose `batch_id` appears in `batches`."""
    return hash_lookup_join(
        signals, batches.select("batch_id").distinct(), ["batch_id"], "left_semi"
    )


def filter_arrived_by(
    signals: DataFrame, lake_files: DataFrame, as_of: datetime
) -> DataFrame:
    """Filter to readings whose batch arrived in the lake at or before `as_of`."""
    return filter_by_batches(
        signals, lake_files.filter(col("file_modified_at") <= instant(as_of))
    )


def age_when_first_seen() -> Column:
    """Return the age of a row's bucket at the first whole-minute run at or after `arrived_at`."""
    return ceil_time("arrived_at", MINUTE) - col(EVENT_MINUTE)


def limit_side() -> Column:
    """Return 'high' or 'low' if `value` is outside its catalog limits, otherwise null.

    Null and non-finite limits are ignored.
    """
    value = col("value")
    return when(value > finite_or_null("high_limit"), "high").when(
        value < finite_or_null("low_limit"), "low"
    )
