"""Reports on coil rejection causes and at-risk neighbouring coils."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    least,
    lit,
    struct,
    when,
)

from millspark.functions.cleaning import category, is_flag_set, positive
from millspark.functions.timestamps import (
    HOUR,
    MICROSECOND,
    MINUTE,
    period_index,
    seconds_between,
)
from millspark.operators.sequences import OverlappingSlices, add_window_columns
from millspark.sources.plant import Plant
from millspark.warehouse.records import COIL_ID, get_latest_records
from millspark.warehouse.tracking import get_coiler_arrivals


def reject_pareto(conversion: DataFrame) -> DataFrame:
    """Rank rejection causes by coil count, with the cumulative share of all rejects."""
    cause_columns = ["c_rejectarea", "c_rejectreasoncode"]
    cause_totals = (
        get_latest_records(conversion, "b_isrejected", "f_coilactwt", *cause_columns)
        .filter(is_flag_set("b_isrejected"))
        .groupBy(
            category(cause_columns[0]).alias("reject_area"),
            category(cause_columns[1]).alias("reason_code"),
        )
        .agg(
            count("*").alias("coil_count"),
            coalesce(F.sum(positive("f_coilactwt")), lit(0.0)).alias("rejected_weight"),
        )
    )
    ranked = add_window_columns(
        cause_totals.withColumn("rarity", -col("coil_count")),
        [],
        ["rarity", "reject_area", "reason_code"],
        col("rarity"),
        running={"place": lit(1), "coils_so_far": "coil_count"},
        total={"all_coils": "coil_count"},
    )
    cumulative_share = col("coils_so_far") / col("all_coils")
    return ranked.select(
        *cause_totals.columns,
        col("place").cast("int"),
        cumulative_share.alias("cumulative_share"),
    )


def reject_neighbours(
    conversion: DataFrame, tracking: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find uninspected, non-rejected coils coiled within `max_gap` of a reject on the same line.

    To avoid a self-join, nearby rejects are counted as the difference of two running sums, and the
    nearest reject is chosen between the previous and the next one.
    """
    is_rejected = is_flag_set("b_isrejected")
    coils = get_coiler_arrivals(
        get_latest_records(tracking, "c_lineid", "gt_dczputm")
    ).join(get_latest_records(conversion, "b_isrejected", "b_inspectcomp"), COIL_ID)
    rejected_or_uninspected = coils.filter(is_rejected | ~is_flag_set("b_inspectcomp"))
    reject_counts = rejected_or_uninspected.groupBy("line_id", "coiled_at").agg(
        count_if(is_rejected).alias("rejects"),
        F.min(when(is_rejected, col(COIL_ID))).alias("reject_id"),
    )

    slices = OverlappingSlices(
        ["line_id"], "coiled_at", HOUR, before=max_gap, after=max_gap
    )
    asc_window = slices.window.orderBy("clock")
    desc_window = slices.window.orderBy(desc("clock"))
    reject = when(col("rejects") > 0, struct("coiled_at", "reject_id"))

    def count_rejects_until(offset: timedelta) -> Column:
        frame = asc_window.rangeBetween(
            Window.unboundedPreceding, offset // MICROSECOND
        )
        return coalesce(F.sum("rejects").over(frame), lit(0))

    def build_candidate(reject_column: str) -> Column:
        seconds = F.abs(seconds_between("coiled_at", f"{reject_column}.coiled_at"))
        candidate = struct(
            seconds.alias("seconds_apart"),
            col(f"{reject_column}.reject_id").alias("nearest_coil_id"),
        )
        return when(col(reject_column).isNotNull(), candidate)

    sliced_counts = slices.spread(
        reject_counts.withColumn("clock", period_index("coiled_at", MICROSECOND))
    )
    with_nearby_rejects = sliced_counts.withColumns(
        {
            "rejected_nearby": count_rejects_until(max_gap)
            - count_rejects_until(-max_gap - MICROSECOND),
            "before": last(reject, ignorenulls=True).over(asc_window),
            "after": last(reject, ignorenulls=True).over(desc_window),
        }
    )
    at_risk_times = (
        slices.trim(with_nearby_rejects)
        .filter(col("rejected_nearby") > 0)
        .withColumn(
            "nearest", least(build_candidate("before"), build_candidate("after"))
        )
    )
    at_risk_coils = rejected_or_uninspected.filter(~is_rejected).join(
        at_risk_times, ["line_id", "coiled_at"]
    )
    return at_risk_coils.select(
        col(COIL_ID).alias("coil_id"),
        "line_id",
        "rejected_nearby",
        "nearest.nearest_coil_id",
        "nearest.seconds_apart",
    )


def run_reject_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Rank rejection causes to show which account for the most rejected coils."""
    return reject_pareto(Plant(spark, source).conversion)


def run_reject_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """List uninspected coils rolled just before or after a reject, so they can be put on hold."""
    plant = Plant(spark, source)
    return reject_neighbours(plant.conversion, plant.tracking)
