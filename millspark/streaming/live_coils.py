"""Streaming views of coil production, available before the next warehouse build."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millspark.functions.cleaning import is_flag_set, known_time
from millspark.functions.columns import not_null
from millspark.functions.timestamps import HOUR, floor_time, period_index
from millspark.operators.joins import lookup_join, matching
from millspark.plans.coil_records import (
    get_coil_bucket_count,
    coil_table,
    merge_coil_records,
)
from millspark.sources import schemas
from millspark.sources.files import scratch_folder
from millspark.sources.partitions import TimeLayout
from millspark.sources.plant import Plant
from millspark.sources.schemas import LONG, NUMBER, TEXT, TIME, schema_of
from millspark.sources.tables import LoadLog, StoredTable, empty_dataframe
from millspark.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    split_into_batches,
    file_stream,
    replay_stream,
    start_stream,
)
from millspark.warehouse.coils import attribution_time, furnace_to_coiler_seconds
from millspark.warehouse.records import COIL_ID, RECORDED_AT, usable_weight
from millspark.warehouse.staging import (
    CONVERSION_COLUMNS,
    TRACKING_COLUMNS,
    passthrough,
    apply_column_mapping,
)

_EVENTS_SCHEMA = schema_of(
    side=TEXT,
    coil_id=TEXT,
    recorded_at=TIME,
    eject_timestamp_utc=TIME,
    fce_extract_timestamp_utc=TIME,
    dc_z_off_timestamp_utc=TIME,
)
_RECORDING_DAY_LAYOUT = TimeLayout("recorded_at")


def coil_events(raw_conversion: DataFrame, raw_tracking: DataFrame) -> DataFrame:
    """Union both sources, tagged by `side`, dropping rows with a null coil ID or recording time."""
    recorded_at_mapping = {"recorded_at": (RECORDED_AT, passthrough)}
    conversion_mapping = {
        name: CONVERSION_COLUMNS[name] for name in ("coil_id", "eject_timestamp_utc")
    }
    conversion_df = apply_column_mapping(
        raw_conversion, conversion_mapping | recorded_at_mapping
    ).withColumn("side", lit("conversion"))
    tracking_mapping = {**TRACKING_COLUMNS, **recorded_at_mapping}
    tracking_df = apply_column_mapping(raw_tracking, tracking_mapping).withColumn(
        "side", lit("tracking")
    )
    events = conversion_df.unionByName(tracking_df, allowMissingColumns=True)
    return events.filter(not_null("coil_id", "recorded_at"))


def _explode_adjacent_slots(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Explode each event into its own time `slot` and both adjacent ones, where it could match."""
    slot_index = period_index("recorded_at", tolerance)
    return events.withColumn("slot", explode(sequence(slot_index - 1, slot_index + 1)))


def match_coil_events(
    events: DataFrame, tolerance: timedelta = HOUR, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Join each measurement to its coil's tracking records written within `tolerance` of it.

    Unmatched measurements are kept, with nulls. `filter_keys` filters measurements by `coil_id` and
    `slot`. The slot is part of the join key so a frequently repeated ID does not join against its
    entire history.
    """
    conversion_df = (
        events.filter(col("side") == "conversion")
        .select("coil_id", "recorded_at", "eject_timestamp_utc")
        .withColumn("slot", period_index("recorded_at", tolerance))
    )
    if filter_keys is not None:
        conversion_df = lookup_join(
            conversion_df, filter_keys, ["coil_id", "slot"], "left_semi"
        )
    tracking_df = (
        _explode_adjacent_slots(events.filter(col("side") == "tracking"), tolerance)
        .drop("eject_timestamp_utc")
        .withColumnsRenamed(
            {
                "coil_id": "tracked_coil",
                "slot": "tracked_slot",
                "recorded_at": "tracked_at",
            }
        )
    )
    join_condition = (
        (col("coil_id") == col("tracked_coil"))
        & (col("slot") == col("tracked_slot"))
        & (F.abs(col("recorded_at") - col("tracked_at")) <= tolerance)
    )
    # Use an anti join plus an inner join: a left join cannot split skew on the tracking side.
    unmatched_df = conversion_df.join(
        tracking_df.distinct(), join_condition, "left_anti"
    )
    joined_df = conversion_df.join(tracking_df, join_condition).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return joined_df.select(
        "coil_id",
        "recorded_at",
        "tracked_at",
        attribution_time().alias("attribution_time"),
        furnace_to_coiler_seconds().alias("duration_seconds"),
    )


def matched_coils(spark: SparkSession, target: str) -> StoredTable:
    schema = match_coil_events(empty_dataframe(spark, _EVENTS_SCHEMA)).schema
    layout = _RECORDING_DAY_LAYOUT.bucketed(
        "coil_id", get_coil_bucket_count(spark, target)
    )
    return StoredTable(spark, f"{target}/live/matched_coils", schema, layout)


def start_coil_join(
    spark: SparkSession,
    conversion: str,
    tracking: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    tolerance: timedelta = HOUR,
) -> StreamingQuery:
    """Start a stream that joins measurement and tracking records, regardless of arrival order.

    A measurement is written immediately and updated if a matching tracking record arrives later.
    """
    event_log = LoadLog(
        spark, f"{target}/live/coil_events", _EVENTS_SCHEMA, _RECORDING_DAY_LAYOUT
    )
    table = matched_coils(spark, target)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            events = scratch.keep(events)
            event_log.append(events, batch_id)
            affected_slots = (
                _explode_adjacent_slots(events, tolerance)
                .select("coil_id", "slot")
                .distinct()
            )
            # Affected slots end within 2 * tolerance of the event, so matches are within 3x.
            nearby_events = event_log.around(events, margin=3 * tolerance).select(
                _EVENTS_SCHEMA.names
            )
            table.upsert(
                match_coil_events(nearby_events, tolerance, affected_slots),
                ["coil_id", "recorded_at"],
            )

    stream = coil_events(
        file_stream(spark, conversion, schemas.CONVERSION_SCHEMA, pace),
        file_stream(spark, tracking, schemas.TRACKING_SCHEMA, pace),
    )
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/matched_coils", pace
    )


def _eject_hour() -> Column:
    return floor_time(known_time("gt_ejecttm"), HOUR)


def hourly_output(records: DataFrame) -> DataFrame:
    """Aggregate completed and rejected coils by ejection hour. Expects one raw record per coil."""
    is_rejected = is_flag_set("b_isrejected")
    return records.groupBy(_eject_hour().alias("hour")).agg(
        count_if(~is_rejected).alias("completed_count"),
        count_if(is_rejected).alias("rejected_count"),
        coalesce(F.sum(when(~is_rejected, usable_weight())), lit(0.0)).alias(
            "completed_weight"
        ),
    )


def hourly_totals_table(spark: SparkSession, target: str) -> StoredTable:
    schema = schema_of(
        hour=TIME, completed_count=LONG, rejected_count=LONG, completed_weight=NUMBER
    )
    return StoredTable(spark, f"{target}/live/hourly_output", schema)


def start_hourly_output(
    spark: SparkSession, conversion: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains hourly coil totals. Corrections replace the original record."""
    totals_table = hourly_totals_table(spark, target)
    # Partition by the date of the aggregation hour so that an hour never spans two days.
    schema = StructType([*schemas.CONVERSION_SCHEMA, *schema_of(hour=TIME)])
    day_layout = TimeLayout("hour")
    records_table = coil_table(
        spark, target, "live/counted_records", schema, day_layout, COIL_ID
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = records_table.rows_of(batch_df.filter(not_null(COIL_ID)))
        merged_df = merge_coil_records(existing_df, batch_df).withColumn(
            "hour", _eject_hour()
        )
        with records_table.replacing(existing_df, merged_df) as change:
            affected_hours = change.differing.select("hour").distinct()
            totals_df = hourly_output(
                matching(change.days_after, affected_hours, ["hour"])
            )
            totals_table.upsert(totals_df, ["hour"], delete=affected_hours)

    stream = file_stream(spark, conversion, schemas.CONVERSION_SCHEMA, pace)
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/hourly_output", pace
    )


def run_stream_coil_join(spark: SparkSession, source: str) -> DataFrame:
    """Replay measurement and tracking records to get each coil's attribution time and duration."""
    plant = Plant(spark, source)
    target = replay_stream(
        spark,
        start_coil_join,
        conversion=split_into_batches(plant.conversion, RECORDED_AT),
        tracking=split_into_batches(plant.tracking, RECORDED_AT),
    )
    return matched_coils(spark, target).read()


def run_stream_hourly_output(spark: SparkSession, source: str) -> DataFrame:
    """Replay the coil measurements and return hourly counts of completed and rejected coils."""
    batches = split_into_batches(Plant(spark, source).conversion, RECORDED_AT)
    return hourly_totals_table(
        spark, replay_stream(spark, start_hourly_output, conversion=batches)
    ).read()
