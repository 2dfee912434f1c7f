"""Streaming sensor views: sliding window statistics, device sessions, latest values and alarms."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from millspark import defaults
from millspark.functions.columns import is_true, not_null
from millspark.functions.timestamps import (
    HOUR,
    MINUTE,
    to_utc,
    instant,
    period_index,
    window_duration,
    with_period,
)
from millspark.operators.keyed import max_row_per_key
from millspark.operators.sequences import cumulative_window
from millspark.plans.minute_tables import device_bucket_layout
from millspark.signals.minutes import affected_buckets, affected_keys
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    finite_readings,
    with_event_minute,
    limit_side,
)
from millspark.sources import schemas
from millspark.sources.files import scratch_folder
from millspark.sources.partitions import TimeLayout
from millspark.sources.plant import Plant
from millspark.sources.pruning import TouchedMinutes, minute_number
from millspark.sources.schemas import LONG, NUMBER, TEXT, TIME, schema_of
from millspark.sources.tables import LoadLog, StoredTable
from millspark.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    file_stream,
    replay_signals,
    start_stream,
)


def sliding_statistics_table(spark: SparkSession, target: str) -> StoredTable:
    schema = schema_of(
        device_id=TEXT,
        signal_id=TEXT,
        window_start=TIME,
        window_end=TIME,
        reading_count=LONG,
        min_value=NUMBER,
        max_value=NUMBER,
        value_sum=NUMBER,
        micro_batch=LONG,
    )
    layout = device_bucket_layout(
        spark, target, TimeLayout("window_start", hourly=True)
    )
    return StoredTable(spark, f"{target}/live/sliding_statistics", schema, layout)


def _merge_partial_stats(partial_stats: DataFrame, *keys: str) -> DataFrame:
    return partial_stats.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
        F.max("micro_batch").alias("micro_batch"),
    )


def start_sliding_statistics(
    spark: SparkSession,
    signals: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    step: timedelta = 5 * MINUTE,
    steps_per_window: int = 3,
) -> StreamingQuery:
    """Maintain per-series statistics over windows of `steps_per_window` steps, sliding by `step`.

    Readings are pre-aggregated per step, so only the aggregates are replicated across windows. Each
    stored window records the last micro-batch merged into it and skips that batch on replay.
    """
    table = sliding_statistics_table(spark, target)
    keys = [*SERIES_KEY, "window_start", "window_end"]

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        value = col("value")
        reading_stats = with_period(
            finite_readings(readings), "step", EVENT_TIME, step
        ).withColumns(
            {
                "reading_count": lit(1),
                "min_value": value,
                "max_value": value,
                "value_sum": value,
                "micro_batch": lit(batch_id).cast("long"),
            }
        )
        window = F.window(
            "step", window_duration(steps_per_window * step), window_duration(step)
        )
        step_stats = _merge_partial_stats(
            reading_stats, *SERIES_KEY, "step"
        ).withColumn("window", window)
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}

        def merge_stats(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unapplied_df = updates_df.join(
                existing_df.filter(col("micro_batch") == batch_id), keys, "left_anti"
            )
            return _merge_partial_stats(existing_df.unionByName(unapplied_df), *keys)

        table.merge(
            _merge_partial_stats(step_stats.withColumns(bounds), *keys), merge_stats
        )

    stream = file_stream(spark, signals, schemas.SIGNALS_SCHEMA, pace)
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/sliding_statistics", pace
    )


def device_sessions(spark: SparkSession, target: str) -> StoredTable:
    schema = schema_of(
        device_id=TEXT,
        session_start=TIME,
        session_end=TIME,
        reading_count=LONG,
        signals=ArrayType(TEXT),
        micro_batch=LONG,
        first_minute=LONG,
        last_minute=LONG,
    )
    layout = device_bucket_layout(spark, target, TimeLayout("session_end"))
    return StoredTable(spark, f"{target}/live/device_sessions", schema, layout)


def _build_partial_sessions(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate readings into partial sessions by device, signal and `max_gap`-sized slot."""
    valid_readings = readings.filter(not_null("device_id"))
    return (
        with_period(valid_readings, "slot", EVENT_TIME, max_gap)
        .groupBy("device_id", "slot", "signal_id")
        .agg(
            F.min(EVENT_TIME).alias("session_start"),
            F.max(EVENT_TIME).alias("session_end"),
            count("*").alias("reading_count"),
        )
        .withColumn("signals", array_compact(array("signal_id")))
        .drop("slot", "signal_id")
    )


def _assign_session_ids(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign the same `session` ID to a device's sessions that are at most `max_gap` apart.

    The window runs over partial and stored sessions rather than raw readings, so its size is
    bounded by the time range regardless of how often the device reports.
    """
    window = Window.partitionBy("device_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~is_true(col("session_start") <= previous_max_end + max_gap)
    flagged_df = sessions.withColumn("opens", is_new_session)
    return flagged_df.withColumn(
        "session", count_if("opens").over(cumulative_window(window))
    ).drop("opens")


def _find_sessions_to_merge(
    existing_sessions: DataFrame,
    partial_sessions: DataFrame,
    max_gap: timedelta,
    batch_id: int,
) -> DataFrame:
    """Return new partial sessions and the existing sessions they merge with, with `session` IDs.

    Sessions that already include micro-batch `batch_id` are excluded.
    """
    active_ranges = partial_sessions.groupBy(
        col("device_id").alias("active_device"), period_index("session_start", HOUR)
    ).agg(F.min("session_start").alias("since"), F.max("session_end").alias("until"))
    is_within_gap = (
        col("device_id").eqNullSafe(col("active_device"))
        & (col("session_end") + max_gap >= col("since"))
        & (col("session_start") <= col("until") + max_gap)
    )
    nearby_sessions = existing_sessions.join(active_ranges, is_within_gap, "left_semi")
    candidates = nearby_sessions.unionByName(partial_sessions, allowMissingColumns=True)

    session_window = Window.partitionBy("device_id", "session")
    has_new_data = bool_or(col("micro_batch").isNull()).over(session_window)
    already_applied = is_true(F.max("micro_batch").over(session_window) == batch_id)
    sessionized_df = _assign_session_ids(candidates, max_gap)
    return sessionized_df.withColumn("changes", has_new_data & ~already_applied).filter(
        "changes"
    )


def _merge_sessions(sessions: DataFrame, batch_id: int) -> DataFrame:
    exploded_df = sessions.select(
        "*", posexplode_outer("signals").alias("position", "signal")
    )
    # Exploding repeats each row per signal, so count its readings only at the first position.
    reading_count = when(col("position") > 0, 0).otherwise(col("reading_count"))
    return exploded_df.groupBy("device_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(reading_count).alias("reading_count"),
        collect_set("signal").alias("signals"),
        lit(batch_id).cast("long").alias("micro_batch"),
        minute_number(F.min("session_start")).alias("first_minute"),
        minute_number(F.max("session_end")).alias("last_minute"),
    )


def read_candidate_sessions(
    table: StoredTable, partial_sessions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read the stored sessions close in time to `partial_sessions`, skipping other row groups."""
    minutes = TouchedMinutes.of(partial_sessions, "session_start", margin=2 * max_gap)
    return table.read().filter(minutes.overlap("first_minute", "last_minute"))


def start_device_sessions(
    spark: SparkSession,
    signals: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    max_gap: timedelta = 2 * MINUTE,
) -> StreamingQuery:
    """Start a stream that sessionizes readings by device. Late data extends and merges sessions."""
    table = device_sessions(spark, target).recover()

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            partial_sessions = scratch.keep(_build_partial_sessions(readings, max_gap))
            existing_sessions = read_candidate_sessions(
                table, partial_sessions, max_gap
            )
            to_merge = scratch.keep(
                _find_sessions_to_merge(
                    existing_sessions, partial_sessions, max_gap, batch_id
                )
            )
            superseded = to_merge.filter(not_null("micro_batch"))
            table.upsert(
                _merge_sessions(to_merge, batch_id),
                ["device_id", "session_end"],
                superseded,
            )

    stream = file_stream(spark, signals, schemas.SIGNALS_SCHEMA, pace)
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/device_sessions", pace
    )


def latest_readings(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/live/latest_readings", schemas.SIGNALS_SCHEMA)


def start_latest_values(
    spark: SparkSession,
    signals: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the latest finite reading for each series.

    Readings dated after `as_of` (default: the micro-batch time) are ignored because they come from
    a faulty clock and would mask valid readings. State is bounded to one row per series, so it is
    kept in Spark's state store.
    """
    table = latest_readings(spark, target)
    cutoff = to_utc(current_timestamp()) if as_of is None else instant(as_of)
    readings = finite_readings(
        file_stream(spark, signals, schemas.SIGNALS_SCHEMA, pace)
    )
    valid_readings = readings.filter(col(EVENT_TIME) <= cutoff)
    latest_df = max_row_per_key(
        valid_readings, SERIES_KEY, [EVENT_TIME, "batch_id", "value"]
    )
    checkpoint = f"{target}/checkpoints/latest_readings"
    return start_stream(
        latest_df,
        lambda batch_df, _batch_id: table.upsert(batch_df, SERIES_KEY),
        checkpoint,
        pace,
    )


def latest_values_with_status(
    latest_df: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    stale_after: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Return each configured series' latest value and freshness ('live', 'stale' or 'never')."""
    event_time = col(EVENT_TIME)
    freshness = (
        when(event_time.isNull(), "never")
        .when(event_time < instant(as_of - stale_after), "stale")
        .otherwise("live")
    )
    return catalog.join(latest_df, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "unit",
        event_time.alias("latest_timestamp"),
        col("value").alias("latest_value"),
        freshness.alias("freshness"),
    )


def limit_alarms(spark: SparkSession, target: str) -> StoredTable:
    schema = schema_of(
        device_id=TEXT,
        signal_id=TEXT,
        event_time_minute=TIME,
        breach_count=LONG,
        first_breach_at=TIME,
        min_value=NUMBER,
        max_value=NUMBER,
    )
    layout = device_bucket_layout(spark, target, TimeLayout(EVENT_MINUTE))
    return StoredTable(spark, f"{target}/live/limit_alarms", schema, layout)


def start_limit_alarms(
    spark: SparkSession,
    signals: str,
    source: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    min_breaches: int = 3,
) -> StreamingQuery:
    """Emit an alarm for each series and minute with at least `min_breaches` limit breaches.

    Breaches are counted by distinct timestamp, so duplicates of one spike do not trigger an alarm.
    The plant catalog at `source` is reloaded for each micro-batch, so new limits apply without a
    restart.
    """
    alarms_table = limit_alarms(spark, target)
    day_layout = TimeLayout(EVENT_TIME)
    breach_log = LoadLog(
        spark, f"{target}/live/limit_breaches", schemas.SIGNALS_SCHEMA, day_layout
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        limits = Plant(spark, source).catalog
        breaches = (
            finite_readings(readings)
            .join(limits, SERIES_KEY)
            .filter(limit_side().isNotNull())
        )
        with scratch_folder(spark) as scratch:
            new_breaches = scratch.keep(breaches.select(*schemas.SIGNALS_SCHEMA.names))
            breach_log.append(new_breaches, batch_id)
            minute_stats = (
                with_event_minute(breach_log.around(new_breaches))
                .groupBy(*BUCKET_KEY)
                .agg(
                    count_distinct(EVENT_TIME).alias("breach_count"),
                    F.min(EVENT_TIME).alias("first_breach_at"),
                    F.min("value").alias("min_value"),
                    F.max("value").alias("max_value"),
                )
            )
            affected_stats = affected_buckets(minute_stats, affected_keys(new_breaches))
            alarms_table.upsert(
                affected_stats.filter(col("breach_count") >= min_breaches), BUCKET_KEY
            )

    stream = file_stream(spark, signals, schemas.SIGNALS_SCHEMA, pace)
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/limit_alarms", pace
    )


def run_stream_sliding_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Replay all readings and return statistics over 15-minute windows sliding by five minutes."""
    target = replay_signals(spark, source, start_sliding_statistics)
    window_stats = sliding_statistics_table(spark, target).read()
    mean = col("value_sum") / col("reading_count")
    return window_stats.withColumn("avg_value", mean).drop("value_sum", "micro_batch")


def run_stream_device_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Replay all readings and return each device's sessions. Gaps between sessions are outages."""
    sessions = device_sessions(
        spark, replay_signals(spark, source, start_device_sessions)
    ).read()
    with_signal_count = sessions.withColumn(
        "signal_count", size("signals").cast("long")
    )
    return with_signal_count.drop(
        "signals", "micro_batch", "first_minute", "last_minute"
    )


def run_stream_latest_values(
    spark: SparkSession, source: str, as_of: datetime = defaults.PERIOD_END
) -> DataFrame:
    """Replay all readings and return the latest value and freshness of each series."""
    target = replay_signals(spark, source, partial(start_latest_values, as_of=as_of))
    return latest_values_with_status(
        latest_readings(spark, target).read(), Plant(spark, source).catalog, as_of
    )


def run_stream_limit_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Replay all readings and return alarms for minutes with repeated sensor limit breaches."""
    target = replay_signals(spark, source, partial(start_limit_alarms, source=source))
    return limit_alarms(spark, target).read()
