"""Coil completion and rejection fact tables, and the hourly production report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from millspark.functions.columns import ColumnOrName, is_true
from millspark.functions.timestamps import HOUR, floor_time
from millspark.sources.partitions import TimeLayout
from millspark.warehouse.coils import (
    ATTRIBUTION_TIME,
    actual_or_calculated_weight,
    split_rejected,
)
from millspark.warehouse.shifts import lookup_shift_key

COMPLETED_AT = "coil_completion_timestamp"
FACT_LAYOUT = TimeLayout(COMPLETED_AT)


def build_coil_facts(
    coils: DataFrame, dimension: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert enriched coils to fact rows tagged with `fact_name`, appending `extra_columns`.

    Completed coils fall back to the calculated weight if the actual weight is missing. Rejected
    coils do not, because only measured weight counts as a rejection loss.
    """
    is_rejected = is_true("is_rejected")
    weight = when(is_rejected, col("coil_weight_actual")).otherwise(
        actual_or_calculated_weight()
    )
    return lookup_shift_key(coils, dimension).select(
        when(is_rejected, "rejection").otherwise("completion").alias("fact_name"),
        "coil_id",
        "shift_key",
        col(ATTRIBUTION_TIME).alias(COMPLETED_AT),
        weight.alias("coil_weight"),
        "coil_length",
        col("fm_del_width_average").alias("coil_width"),
        col("fm_del_thickness_average").alias("coil_thickness"),
        "coil_completion_duration",
        *extra_columns,
    )


def coil_completions(coils: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the completion fact table from enriched coils that were not rejected."""
    completed, _ = split_rejected(coils)
    return build_coil_facts(completed, dimension).drop("fact_name")


def coil_rejections(coils: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the rejection fact table from enriched coils that were rejected."""
    _, rejected = split_rejected(coils)
    return build_coil_facts(rejected, dimension).drop("fact_name")


def with_shift_attributes(
    fact: DataFrame, dimension: DataFrame, *attributes: str
) -> DataFrame:
    """Join dimension attributes on `shift_key`. Defaults to the shift's code and crew."""
    attributes = attributes or ("shift_id", "group_name")
    return fact.join(dimension.select("shift_key", *attributes), "shift_key", "left")


def total(measure: ColumnOrName) -> Column:
    """Return the exact sum of a measure with four decimal places."""
    return F.sum(measure).cast("decimal(22,4)")


def completion_hour() -> Column:
    return floor_time(COMPLETED_AT, HOUR).alias("hour")


def earliest_coil() -> Column:
    """Aggregate to a struct containing the earliest coil's `shift_id` and `group_name`.

    Coils with a null timestamp are ignored. Ties are broken by ascending coil id, then shift id,
    nulls last. Structs from different groups sort in the same order.
    """
    sort_key = struct(
        COMPLETED_AT,
        col("coil_id").isNull().alias("no_coil_id"),
        "coil_id",
        col("shift_id").isNull().alias("no_shift_id"),
        "shift_id",
        "group_name",
    )
    return F.min(when(col(COMPLETED_AT).isNotNull(), sort_key))


def hourly_production(completions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate production by calendar hour, attributing each hour to its first coil's shift.

    Coils without a timestamp are grouped under a null hour, so totals reconcile with the fact
    table. The base shift is computed in the same aggregation as the sums, so the fact table is
    scanned and shuffled only once.
    """
    return (
        with_shift_attributes(completions, dimension)
        .groupBy(completion_hour())
        .agg(
            earliest_coil()["shift_id"].alias("shift_id"),
            earliest_coil()["group_name"].alias("group_name"),
            count("coil_id").alias("coil_count"),
            total("coil_weight").alias("coil_weight"),
            total("coil_length").alias("coil_length"),
            F.sum("coil_completion_duration").alias("coil_completion_process_duration"),
        )
    )


def get_hourly_base_shift(completions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the attributed shift and crew for each hour with completed coils."""
    hourly = hourly_production(completions, dimension).filter(col("hour").isNotNull())
    return hourly.select("hour", "shift_id", "group_name")
