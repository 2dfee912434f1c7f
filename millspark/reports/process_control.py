"""Process control reports and accuracy checks for the warehouse's proxy values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from millspark.functions.cleaning import (
    category,
    finite_or_null,
    is_flag_set,
    known_time,
    positive,
)
from millspark.functions.columns import not_null
from millspark.functions.statistics import weighted_mean, weighted_sum_of_squares
from millspark.functions.timestamps import (
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    week_start,
)
from millspark.operators.intervals import join_intervals
from millspark.operators.percentiles import interpolated_percentile, rank_values
from millspark.sources.plant import Plant
from millspark.warehouse.coils import ATTRIBUTION_TIME, STANDARD_TIME, timed_coils
from millspark.warehouse.records import (
    COIL_ID,
    RECORDED_AT,
    get_latest_records,
    usable_weight,
)
from millspark.warehouse.shifts import SHIFT_PERIOD_COLUMNS, get_valid_shift_periods


def grade_yield(conversion: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the ratio of good coil weight to slab weight per alloy grade and week."""
    coils = get_latest_records(
        conversion, RECORDED_AT, "f_coilcalwt", "f_coilactwt", "b_isrejected"
    )
    slabs = get_latest_records(plans, "c_gradename", "f_slabwt")
    is_rejected = is_flag_set("b_isrejected")
    return (
        coils.join(slabs, COIL_ID)
        .filter(not_null(positive("f_slabwt"), usable_weight()))
        .groupBy(
            category("c_gradename").alias("grade"),
            week_start(RECORDED_AT).alias("week_start"),
        )
        .agg(
            F.count("*").alias("coil_count"),
            count_if(is_rejected).alias("rejected_count"),
            F.sum("f_slabwt").alias("slab_weight"),
            F.sum(when(~is_rejected, usable_weight()).otherwise(0.0)).alias(
                "good_weight"
            ),
        )
        .withColumn("yield_ratio", col("good_weight") / col("slab_weight"))
    )


def _with_line(coils: DataFrame, tracking: DataFrame) -> DataFrame:
    lines = get_latest_records(tracking, "c_lineid").withColumnRenamed(
        "c_lineid", "line_id"
    )
    return coils.join(lines.filter(not_null("line_id")), COIL_ID)


def gauge_control_chart(
    conversion: DataFrame, tracking: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Build an X-bar chart of the measured-to-target thickness ratio per line and day.

    Each line's overall variance is pooled from the daily moments, so coils are aggregated once.
    """
    coils = get_latest_records(
        conversion, RECORDED_AT, "f_fmdelthktarg", "f_fmdelthkave"
    )
    ratio = positive("f_fmdelthkave") / positive("f_fmdelthktarg")
    daily_stats = (
        _with_line(coils.filter(not_null(RECORDED_AT, ratio)), tracking)
        .groupBy("line_id", col(RECORDED_AT).cast("date").alias("production_date"))
        .agg(
            F.count("*").alias("coil_count"),
            avg(ratio).alias("mean_ratio"),
            var_pop(ratio).alias("variance"),
        )
    )
    window = Window.partitionBy("line_id")
    count = col("coil_count")
    mean = col("mean_ratio")
    sum_of_squares = F.sum(count * col("variance")).over(
        window
    ) + weighted_sum_of_squares(mean, count, window)
    margin = sigmas * sqrt(sum_of_squares / F.sum(count).over(window) / count)
    center_line = weighted_mean(mean, count, window)
    chart_columns = {
        "center_line": center_line,
        "lower_limit": center_line - margin,
        "upper_limit": center_line + margin,
        "out_of_control": F.abs(mean - center_line) > margin + 1e-9,
    }
    return daily_stats.withColumns(chart_columns).drop("variance")


def standard_time_check(
    tracking: DataFrame,
    plans: DataFrame,
    standard_time: timedelta = STANDARD_TIME,
    tolerance: timedelta = 3 * MINUTE,
) -> DataFrame:
    """Compare actual furnace-to-coiler durations with `standard_time` for each grade.

    Returns duration percentiles, the fraction of coils within `tolerance` of the standard, and the
    number that the standard would assign to the wrong hour.
    """
    start = known_time("gt_fceextracttm")
    end = known_time("gt_dczdotm")
    coils = (
        get_latest_records(tracking, "gt_fceextracttm", "gt_dczdotm")
        .filter(start < end)
        .join(get_latest_records(plans, "c_gradename"), COIL_ID, "left")
        .withColumns(
            {"grade": category("c_gradename"), "seconds": seconds_between(start, end)}
        )
    )
    count_conditions = {
        "near_standard": F.abs(end - start - standard_time) <= tolerance,
        "wrong_hour": period_index(start + standard_time, HOUR)
        != period_index(end, HOUR),
    }
    return (
        rank_values(coils, ["grade"], "seconds", count_conditions)
        .groupBy("grade")
        .agg(
            F.sum("copies").alias("coil_count"),
            interpolated_percentile(0.1).alias("p10_seconds"),
            interpolated_percentile(0.5).alias("median_seconds"),
            interpolated_percentile(0.9).alias("p90_seconds"),
            (F.sum("near_standard") / F.sum("copies")).alias("share_near_standard"),
            F.sum("wrong_hour").alias("wrong_hour_count"),
        )
    )


def proxy_attribution_risk(coils: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each shift's coils attributed by proxy time and estimate how many are misattributed.

    `coils` is the output of `build_attribution_timestamps`. Coils with both an eject time and a
    valid furnace time form the validation sample: `misplaced_count` is the number that the standard
    time would move out of their shift, and `expected_misplaced` applies that rate to the coils
    attributed by proxy.
    """
    proxy_time = known_time("fce_extract_timestamp_utc") + STANDARD_TIME
    proxy_count = count_if(col("eject_timestamp_utc").isNull())
    checked_count = count_if(not_null("eject_timestamp_utc", proxy_time))
    misplaced_count = count_if(
        (proxy_time < col("shift_start")) | (proxy_time >= col("shift_end"))
    )
    return (
        join_intervals(
            coils,
            get_valid_shift_periods(roster),
            ATTRIBUTION_TIME,
            "shift_start",
            "shift_end",
        )
        .groupBy(*SHIFT_PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("coil_count"),
            proxy_count.alias("proxy_count"),
            checked_count.alias("checked_count"),
            misplaced_count.alias("misplaced_count"),
            (proxy_count * try_divide(misplaced_count, checked_count)).alias(
                "expected_misplaced"
            ),
        )
    )


def calibrate_coil_weights(
    conversion: DataFrame, tracking: DataFrame, min_coils: int = 5
) -> DataFrame:
    """Fit a least-squares regression of actual on calculated coil weight for each coiler."""
    calculated = finite_or_null("f_coilcalwt")
    actual = finite_or_null("f_coilactwt")
    coils = get_latest_records(
        conversion, "i_dcno", "f_coilcalwt", "f_coilactwt"
    ).filter(not_null("i_dcno") & (calculated >= 1) & (actual >= 1))

    def residual_variance(y: Column) -> Column:
        explained_variance = regr_slope(y, calculated) * covar_pop(y, calculated)
        return var_pop(y) - explained_variance

    # Regressing `actual` or `delta` gives the same residuals. Use the one with the lower variance,
    # usually `delta`, to limit floating-point cancellation in the subtraction.
    delta = actual - calculated
    use_delta = var_pop(delta) < var_pop(actual)
    mse = when(use_delta, residual_variance(delta)).otherwise(residual_variance(actual))
    can_fit = (F.count("*") >= min_coils) & (F.min(calculated) < F.max(calculated))
    return (
        _with_line(coils, tracking)
        .groupBy("line_id", col("i_dcno").alias("dc_no"))
        .agg(
            F.count("*").alias("coil_count"),
            when(can_fit, regr_slope(actual, calculated)).alias("slope"),
            when(can_fit, regr_intercept(actual, calculated)).alias("intercept"),
            when(can_fit, sqrt(greatest(mse, lit(0.0)))).alias("rmse"),
            (F.sum(actual) / F.sum(calculated)).alias("weight_ratio"),
        )
    )


def run_grade_yield(spark: SparkSession, source: str) -> DataFrame:
    """Report the weekly material yield of each alloy grade."""
    plant = Plant(spark, source)
    return grade_yield(plant.conversion, plant.plans)


def run_gauge_control_chart(spark: SparkSession, source: str) -> DataFrame:
    """Chart each line's daily thickness against its target, and flag out-of-control days."""
    plant = Plant(spark, source)
    return gauge_control_chart(plant.conversion, plant.tracking)


def run_standard_time_check(spark: SparkSession, source: str) -> DataFrame:
    """Check how well the 35-minute standard time approximates each grade's process time."""
    plant = Plant(spark, source)
    return standard_time_check(plant.tracking, plant.plans)


def run_proxy_attribution_risk(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many coils without an eject time are attributed to the wrong shift."""
    plant = Plant(spark, source)
    return proxy_attribution_risk(timed_coils(plant), plant.roster)


def run_calibrate_coil_weights(spark: SparkSession, source: str) -> DataFrame:
    """Check for each coiler whether calculated weight is a reliable proxy for actual weight."""
    plant = Plant(spark, source)
    return calibrate_coil_weights(plant.conversion, plant.tracking)
