"""Production reports built on the coil fact tables and the shift dimension."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from millspark import defaults
from millspark.functions.columns import not_null
from millspark.functions.timestamps import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    in_time_range,
    instant,
    seconds_between,
)
from millspark.sources.plant import Plant
from millspark.warehouse.coils import STANDARD_TIME
from millspark.warehouse.marts import (
    COMPLETED_AT,
    get_hourly_base_shift,
    completion_hour,
    earliest_coil,
    total,
    with_shift_attributes,
)
from millspark.warehouse.models import CoilModels


def shift_production(
    completions: DataFrame, rejections: DataFrame, dim_shift: DataFrame
) -> DataFrame:
    """Aggregate good and rejected output by shift. Coils without a shift share a separate row."""
    is_rejected = col("rejected")
    weight = col("coil_weight")
    per_shift = (
        completions.withColumn("rejected", lit(False))
        .unionByName(rejections.withColumn("rejected", lit(True)))
        .groupBy("shift_key")
        .agg(
            count_if(~is_rejected).alias("completed_count"),
            count_if(is_rejected).alias("rejected_count"),
            total(when(~is_rejected, weight)).alias("completed_weight"),
            total(when(is_rejected, weight)).alias("rejected_weight"),
            avg(is_rejected.cast("int")).alias("reject_rate"),
        )
    )
    start = "shift_start_timestamp_utc"
    end = "shift_end_timestamp_utc"
    tonnes = col("completed_weight").cast("double") / 1000
    hours = seconds_between(start, end).cast("double") / 3600
    return with_shift_attributes(
        per_shift, dim_shift, "shift_id", "group_name", start, end
    ).select(
        "shift_id",
        "group_name",
        *per_shift.columns[1:],
        try_divide(tonnes, hours).alias("tonnes_per_hour"),
    )


def production_rollup(completions: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Aggregate output by date, crew and 1 mm thickness bucket, with all subtotals.

    `rolled_up` is the grouping ID, with bits 4, 2 and 1 set for the rolled-up dimensions. The cube
    runs on pre-aggregated totals to avoid expanding the fact rows eightfold.
    """
    dimensions = {
        "production_date": col(COMPLETED_AT).cast("date"),
        "group_name": col("group_name"),
        "thickness_mm": floor("coil_thickness").cast("int"),
    }
    sum_exprs = [total(name).alias(name) for name in ("coil_weight", "coil_length")]
    pre_aggregated = (
        with_shift_attributes(completions, dim_shift)
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(count("*").alias("coil_count"), *sum_exprs)
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("coil_count").alias("coil_count"),
        *sum_exprs,
    )
    return cube.select(
        "rolled_up", *dimensions, "coil_count", "coil_weight", "coil_length"
    )


def hourly_trend(report: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return production for every hour from `start` up to `end`, with trailing weight totals.

    Each report row is exploded to the hours it contributes to, which avoids gap-filling idle hours
    first and running a window over the whole series.
    """
    start = start.replace(minute=0, second=0, microsecond=0)
    hours_per_day = DAY // HOUR
    hours_per_week = WEEK // HOUR
    lag = col("lag")
    hour_spine = report.sparkSession.range(-((start - end) // HOUR)).select(
        (instant(start) + lit(HOUR) * col("id")).alias("hour")
    )
    contributions = (
        report.select(col("hour").alias("made_in"), "coil_count", "coil_weight")
        .withColumn("lag", explode(lit([*range(hours_per_day), hours_per_week])))
        .withColumn("hour", col("made_in") + lit(HOUR) * lag)
        .filter(in_time_range("hour", start, end))
    )

    def sum_weight_if(condition: Column) -> Column:
        return total(coalesce(when(condition, col("coil_weight")), lit(0)))

    is_same_day = col("made_in").cast("date") == col("hour").cast("date")
    return (
        hour_spine.unionByName(contributions, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.sum(when(lag == 0, col("coil_count")).otherwise(0)).alias("coil_count"),
            sum_weight_if(lag == 0).alias("coil_weight"),
            sum_weight_if(lag < hours_per_day).alias("weight_24h"),
            sum_weight_if(is_same_day).alias("weight_day_to_date"),
            sum_weight_if(lag == hours_per_week).alias("weight_week_before"),
        )
    )


def base_shift_spillover(completions: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Return the hourly output of each shift other than the hour's base shift."""
    shift_totals = (
        with_shift_attributes(completions.filter(not_null(COMPLETED_AT)), dim_shift)
        .groupBy(completion_hour(), "shift_id")
        .agg(
            earliest_coil().alias("earliest"),
            count("*").alias("coil_count"),
            total("coil_weight").alias("coil_weight"),
        )
    )
    with_base_shift = shift_totals.select(
        "hour",
        F.min("earliest")
        .over(Window.partitionBy("hour"))["shift_id"]
        .alias("base_shift_id"),
        col("shift_id").alias("actual_shift_id"),
        "coil_count",
        "coil_weight",
    )
    return with_base_shift.filter(
        ~col("base_shift_id").eqNullSafe(col("actual_shift_id"))
    )


def slowest_coils(
    completions: DataFrame,
    dim_shift: DataFrame,
    places: int = 5,
    max_duration: timedelta = DAY,
) -> DataFrame:
    """Return the top `places` coils by process duration for each shift.

    Durations over `max_duration` come from placeholder timestamps and are excluded.
    """
    duration = col("coil_completion_duration")
    valid_completions = completions.filter(
        not_null("coil_id", "shift_key")
        & (duration > 0)
        & (duration <= max_duration // SECOND)
    )
    window = Window.partitionBy("shift_id").orderBy(desc("duration_seconds"), "coil_id")
    excess_seconds = col("duration_seconds") - STANDARD_TIME // SECOND
    # Spark applies the limit on `place` in every task before the window's shuffle.
    return (
        with_shift_attributes(valid_completions, dim_shift)
        .groupBy("shift_id", "coil_id")
        .agg(F.max(duration).alias("duration_seconds"))
        .select(
            "shift_id",
            row_number().over(window).alias("place"),
            "coil_id",
            "duration_seconds",
        )
        .filter(col("place") <= places)
        .withColumn("seconds_over_standard", excess_seconds.cast("decimal(18,6)"))
    )


def run_shift_production(spark: SparkSession, source: str) -> DataFrame:
    """Report each shift's good and rejected output, reject rate and tonnes per hour."""
    models = CoilModels.of(Plant(spark, source))
    return shift_production(
        models.fact_coil_completion, models.fact_coil_rejection, models.dim_shift
    )


def run_production_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate good output by every combination of day, crew and thickness bucket."""
    models = CoilModels.of(Plant(spark, source))
    return production_rollup(models.fact_coil_completion, models.dim_shift)


def run_hourly_trend(
    spark: SparkSession,
    source: str,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Report output for every hour of a period, with trailing 24-hour and prior-week weights."""
    return hourly_trend(
        CoilModels.of(Plant(spark, source)).agg_hourly_coil_production, start, end
    )


def run_base_shift(spark: SparkSession, source: str) -> DataFrame:
    """Return the shift and crew to which each production hour is attributed."""
    models = CoilModels.of(Plant(spark, source))
    return get_hourly_base_shift(models.fact_coil_completion, models.dim_shift)


def run_base_shift_spillover(spark: SparkSession, source: str) -> DataFrame:
    """Return the output that the hourly report attributes to a shift that did not produce it."""
    models = CoilModels.of(Plant(spark, source))
    return base_shift_spillover(models.fact_coil_completion, models.dim_shift)


def run_slowest_coils(spark: SparkSession, source: str, places: int = 5) -> DataFrame:
    """List each shift's good coils with the longest furnace-to-coiler durations."""
    models = CoilModels.of(Plant(spark, source))
    return slowest_coils(models.fact_coil_completion, models.dim_shift, places)
