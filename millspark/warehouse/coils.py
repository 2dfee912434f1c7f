"""Coil-level business rules: strip length, process durations and shift attribution."""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from millspark.functions.cleaning import known_time, measure
from millspark.functions.columns import is_true
from millspark.functions.timestamps import seconds_between
from millspark.operators.checks import RowRule, enforce_rule
from millspark.operators.intervals import join_intervals
from millspark.operators.joins import salted_left_join
from millspark.sources.plant import Plant
from millspark.sources.schemas import STATION_TIMES
from millspark.warehouse.staging import stage_conversion, stage_shift, stage_tracking

# Unit: g/cm^3.
ALUMINIUM_DENSITY = Decimal("2.7")

# Typical duration from furnace to coiler.
STANDARD_TIME = timedelta(minutes=35)

ATTRIBUTION_TIME = "shift_attribution_timestamp_utc"
ATTRIBUTION_COLUMNS = (
    "coil_id",
    "eject_timestamp_utc",
    "fce_extract_timestamp_utc",
    "dc_z_off_timestamp_utc",
    ATTRIBUTION_TIME,
)

# The weight recomputed from the derived length must match the coil's weight to within 10 g.
MASS_BALANCE = RowRule(
    "mass_balance",
    "weight",
    f"abs(length * thickness * width * {ALUMINIUM_DENSITY / 1000} - weight) < 0.01",
)

# Duration name -> (start, end) timestamp columns in the raw tracking table.
TimePairs = Mapping[str, tuple[str, str]]
STATION_OCCUPANCY: TimePairs = {
    f"{name}_duration": pair for name, pair in STATION_TIMES.items()
}


def actual_or_calculated_weight() -> Column:
    return coalesce("coil_weight_actual", "coil_weight_calculated")


def calculate_strip_length(
    weight: Column, thickness: Column, width: Column, density: Decimal
) -> Column:
    """Return strip length in metres from inputs in kg and mm; null if the cross-section is zero."""
    return try_divide(weight * 1000, thickness * width * lit(density))


def coil_length(
    conversion: DataFrame, density: Decimal = ALUMINIUM_DENSITY
) -> DataFrame:
    """Derive coil length from weight and cross-section, since the plant does not measure it."""
    measures = conversion.select(
        "coil_id",
        col("fm_del_thickness_average").alias("thickness"),
        col("fm_del_width_average").alias("width"),
        actual_or_calculated_weight().alias("weight"),
    )
    input_columns = (
        col(name).cast("double") for name in ("weight", "thickness", "width")
    )
    return measures.withColumn(
        "length", calculate_strip_length(*input_columns, density)
    )


def furnace_to_coiler_seconds() -> Column:
    return seconds_between("fce_extract_timestamp_utc", "dc_z_off_timestamp_utc")


def process_duration(tracking: DataFrame) -> DataFrame:
    """Compute seconds from furnace to coiler, keeping negative values for data tests to flag."""
    return tracking.select(
        "coil_id",
        lit("coil_completion_duration").alias("process_duration_name"),
        furnace_to_coiler_seconds().alias("process_duration_seconds"),
    )


def calculate_station_durations(
    raw_tracking: DataFrame, pairs: TimePairs = STATION_OCCUPANCY
) -> DataFrame:
    """Return one row per tracking record and timestamp pair, in the `process_duration` schema."""
    duration_columns = (
        seconds_between(known_time(start), known_time(end)).alias(name)
        for name, (start, end) in pairs.items()
    )
    return raw_tracking.select(
        col("c_coilid").alias("coil_id"), *duration_columns
    ).unpivot(
        "coil_id", list(pairs), "process_duration_name", "process_duration_seconds"
    )


def attribution_time(standard_time: timedelta = STANDARD_TIME) -> Column:
    """Return the ejection timestamp, falling back to furnace extraction plus `standard_time`."""
    return coalesce(
        "eject_timestamp_utc", col("fce_extract_timestamp_utc") + standard_time
    )


def with_tracking(
    conversion: DataFrame, tracking: DataFrame, standard_time: timedelta = STANDARD_TIME
) -> DataFrame:
    """Add tracking and attribution timestamps. Coils with no tracking row are kept, with nulls."""
    joined = salted_left_join(conversion, tracking, "coil_id")
    return joined.withColumn(ATTRIBUTION_TIME, attribution_time(standard_time))


def build_attribution_timestamps(
    conversion: DataFrame, tracking: DataFrame, standard_time: timedelta = STANDARD_TIME
) -> DataFrame:
    """Return each coil's attribution timestamp along with its source timestamps."""
    return with_tracking(conversion, tracking, standard_time).select(
        *ATTRIBUTION_COLUMNS
    )


def attribute_shift(coils: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the `shift_id` active at each coil's attribution time and an `in_roster` match flag.

    Unmatched coils are kept, because dropping them would understate production. Overlapping
    shifts produce duplicate coil rows. The data tests report both cases.
    """
    start_column = "shift_start_timestamp_utc"
    end_column = "shift_end_timestamp_utc"
    roster = shifts.select("shift_id", start_column, end_column)
    attributed = join_intervals(
        coils, roster, ATTRIBUTION_TIME, start_column, end_column, how="left"
    )
    return attributed.withColumn("in_roster", col(start_column).isNotNull()).drop(
        start_column, end_column
    )


def with_shift_and_measures(coils: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add shift, length and duration columns to the output of `with_tracking`.

    The length uses decimal arithmetic here, so that it is exact to four decimal places.
    """
    length = calculate_strip_length(
        actual_or_calculated_weight(),
        col("fm_del_thickness_average"),
        col("fm_del_width_average"),
        ALUMINIUM_DENSITY,
    )
    return attribute_shift(coils, shifts).withColumns(
        {
            "coil_length": measure(length),
            "coil_completion_duration": furnace_to_coiler_seconds(),
        }
    )


def enrich_coils(
    conversion: DataFrame, tracking: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Build one DataFrame with all the coil attributes that the fact tables need."""
    return with_shift_and_measures(with_tracking(conversion, tracking), shifts)


def split_rejected(coils: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split coils into completed and rejected. A null `is_rejected` counts as completed."""
    is_rejected = is_true("is_rejected")
    return coils.filter(~is_rejected), coils.filter(is_rejected)


def split_unmatched(attribution: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `attribute_shift` output into matched rows and unmatched rows with a reason code."""
    has_timestamp = col(ATTRIBUTION_TIME).isNotNull()
    reason = (
        when(~has_timestamp, "no_time")
        .when(col("in_roster"), "unnamed_shift")
        .otherwise("no_shift")
    )
    matched = attribution.filter(col("shift_id").isNotNull())
    unmatched = attribution.filter(col("shift_id").isNull()).select(
        "coil_id",
        col(ATTRIBUTION_TIME).alias("attribution_time"),
        (has_timestamp & col("eject_timestamp_utc").isNull()).alias("used_proxy"),
        reason.alias("reason"),
    )
    return matched, unmatched


def timed_coils(plant: Plant) -> DataFrame:
    return build_attribution_timestamps(
        stage_conversion(plant.conversion), stage_tracking(plant.tracking)
    )


def build_attributed_coils(plant: Plant) -> DataFrame:
    return attribute_shift(timed_coils(plant), stage_shift(plant.roster))


def run_coil_length(spark: SparkSession, source: str) -> DataFrame:
    """Derive each coil's strip length and enforce the mass-balance rule."""
    return enforce_rule(
        coil_length(stage_conversion(Plant(spark, source).conversion)), MASS_BALANCE
    )


def run_process_duration(spark: SparkSession, source: str) -> DataFrame:
    """Compute each coil's duration from furnace to coiler."""
    return process_duration(stage_tracking(Plant(spark, source).tracking))


def run_station_durations(
    spark: SparkSession, source: str, pairs: TimePairs = STATION_OCCUPANCY
) -> DataFrame:
    """Compute each coil's dwell time at each station."""
    return calculate_station_durations(Plant(spark, source).tracking, pairs)


def run_attribution_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Compute the timestamp used to attribute each coil to a shift."""
    return timed_coils(Plant(spark, source))


def run_attribute_shift(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each coil to the shift that was active when it was produced."""
    return build_attributed_coils(Plant(spark, source)).select("coil_id", "shift_id")


def run_enrich_coils(spark: SparkSession, source: str) -> DataFrame:
    """Build a wide table of coil measurements, tracking timestamps, shift, length and duration."""
    plant = Plant(spark, source)
    return enrich_coils(
        stage_conversion(plant.conversion),
        stage_tracking(plant.tracking),
        stage_shift(plant.roster),
    )
