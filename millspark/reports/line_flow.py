"""Material flow reports for each rolling line.

`line_id` has low cardinality and may be heavily skewed, so these reports avoid sorting all of a
line's coils in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
)

from millspark.functions.cleaning import category, is_flag_set, known_time
from millspark.functions.columns import not_null
from millspark.functions.timestamps import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    micros_between,
    micros_to_seconds,
    period_index,
    seconds_between,
    with_period,
)
from millspark.operators.intervals import join_intervals, split_intervals
from millspark.operators.sequences import (
    OverlappingSlices,
    find_runs,
    add_window_columns,
    cumulative_window,
)
from millspark.sources.files import materialize
from millspark.sources.plant import Plant
from millspark.warehouse.records import COIL_ID, get_latest_records
from millspark.warehouse.shifts import SHIFT_PERIOD_COLUMNS, get_valid_shift_periods
from millspark.warehouse.tracking import get_coiler_arrivals, unpivot_station_visits

# A longer dwell time indicates an invalid timestamp.
MAX_DWELL_TIME = DAY

# A longer gap between consecutive coils counts as a line stoppage.
MIN_STOPPAGE = 10 * MINUTE

# Time between consecutive coils at peak throughput.
IDEAL_CYCLE = timedelta(seconds=165)


def line_stoppages(tracking: DataFrame, min_gap: timedelta = MIN_STOPPAGE) -> DataFrame:
    """Find gaps longer than `min_gap` between consecutive coiler arrivals on each line.

    Such a gap cannot fit inside a time bucket of width `min_gap`, so each bucket is aggregated to
    its first and last arrival and only the buckets are sorted.
    """
    coil_id = col(COIL_ID)
    coiled_at = col("coiled_at")
    buckets = (
        with_period(get_coiler_arrivals(tracking), "slot", "coiled_at", min_gap)
        .groupBy("line_id", "slot")
        .agg(
            F.min(struct(coiled_at, coil_id.isNull(), coil_id)).alias("first"),
            F.min(
                struct(col("slot") - coiled_at, coil_id.isNull(), coil_id, coiled_at)
            ).alias("last"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy("line_id").orderBy("slot"))
        )
    )
    stopped_at = col("before.coiled_at")
    resumed_at = col("first.coiled_at")
    return buckets.filter(resumed_at - stopped_at > min_gap).select(
        "line_id",
        stopped_at.alias("stopped_at"),
        resumed_at.alias("resumed_at"),
        seconds_between(stopped_at, resumed_at).alias("gap_seconds"),
        col("before")[COIL_ID].alias("coil_before"),
        col("first")[COIL_ID].alias("coil_after"),
    )


def work_in_progress(tracking: DataFrame) -> DataFrame:
    """Compute the total, peak and mean coil count between furnace and coiler per line and hour.

    The running sum of entries and exits is computed within each minute, then across the hour.
    """
    intervals = get_latest_records(
        tracking, "c_lineid", "gt_fceextracttm", "gt_dczdotm"
    ).select(
        col("c_lineid").alias("line_id"),
        known_time("gt_fceextracttm").alias("entered"),
        known_time("gt_dczdotm").alias("left"),
    )
    valid_intervals = intervals.filter(
        not_null("line_id") & (col("left") - col("entered") <= MAX_DWELL_TIME)
    )
    dwell_micros = micros_between("entered", "left").cast("double")
    events = array(
        struct(
            col("entered").alias("time"),
            lit(1).alias("change"),
            dwell_micros.alias("stay"),
        ),
        struct(
            col("left").alias("time"), lit(-1).alias("change"), lit(0.0).alias("stay")
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "entries", "stay")]
    minute_window = cumulative_window(
        Window.partitionBy("line_id", "hour", "minute").orderBy("time")
    )
    hour_window = cumulative_window(
        Window.partitionBy("line_id", "hour").orderBy("minute")
    )

    per_timestamp = (
        split_intervals(valid_intervals, "entered", "left", HOUR, "hour")
        .select("line_id", "hour", inline(events))
        .withColumn("entries", greatest("change", lit(0)))
        .groupBy("line_id", "hour", "time")
        .agg(*sum_exprs)
    )
    per_minute = (
        with_period(per_timestamp, "minute", "time", MINUTE)
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("line_id", "hour", "minute")
        .agg(*sum_exprs, F.max("rise").alias("rise"))
    )
    opening_wip = F.sum("change").over(hour_window) - col("change")
    return (
        per_minute.withColumn("peak", opening_wip + col("rise"))
        .groupBy("line_id", "hour")
        .agg(
            F.sum("entries").alias("coil_count"),
            F.max("peak").alias("peak_coils"),
            (F.sum("stay") / (HOUR // MICROSECOND)).alias("mean_coils"),
        )
    )


def station_utilization(tracking: DataFrame) -> DataFrame:
    """Compute each station's daily busy time and flag each line's busiest station.

    Visits are split at hour boundaries. Within an hour, each visit contributes only the time not
    covered by earlier visits, so overlaps are not double-counted.
    """
    visits = unpivot_station_visits(tracking).filter(
        col("off_at") - col("on_at") <= MAX_DWELL_TIME
    )
    station_keys = ["line_id", "station"]
    segments = (
        split_intervals(visits, "on_at", "off_at", HOUR, "hour")
        .groupBy(*station_keys, "hour", "on_at")
        .agg(F.max("off_at").alias("off_at"))
    )
    window = Window.partitionBy(*station_keys, "hour").orderBy("on_at")
    covered_until = F.max("off_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    busy_micros = greatest(
        micros_between(greatest("on_at", covered_until), "off_at"), lit(0)
    )
    per_day = (
        segments.withColumn("busy", busy_micros)
        .groupBy(*station_keys, col("hour").cast("date").alias("production_date"))
        .agg(F.sum("busy").alias("busy"))
    )
    max_busy_micros = F.max("busy").over(
        Window.partitionBy("line_id", "production_date")
    )
    return per_day.select(
        *station_keys,
        "production_date",
        micros_to_seconds("busy").alias("busy_seconds"),
        (col("busy") / (DAY // MICROSECOND)).alias("utilization"),
        (col("busy") == max_busy_micros).alias("is_bottleneck"),
    )


def rolling_campaigns(tracking: DataFrame, plans: DataFrame) -> DataFrame:
    """Find each line's consecutive runs of one grade and width, and the changeover before each."""
    products = get_latest_records(plans, "c_gradename", "f_fmdelwidtarg").select(
        COIL_ID,
        category("c_gradename").alias("grade"),
        col("f_fmdelwidtarg").alias("width_target"),
    )
    coils = get_coiler_arrivals(
        get_latest_records(tracking, "c_lineid", "gt_dczputm")
    ).join(products, COIL_ID)
    runs = find_runs(
        coils, ["line_id"], "coiled_at", ["grade", "width_target"], tie_break=[COIL_ID]
    )
    campaigns = add_window_columns(
        runs,
        ["line_id"],
        ["started_at", "start_order"],
        period_index("started_at", HOUR),
        running={"campaign_no": lit(1)},
        previous={"previous_end": "ended_at"},
    )
    return campaigns.select(
        "line_id",
        col("campaign_no").cast("int"),
        "grade",
        "width_target",
        "started_at",
        "ended_at",
        col("row_count").alias("coil_count"),
        seconds_between("previous_end", "started_at").alias("changeover_seconds"),
    )


def line_effectiveness(
    tracking: DataFrame,
    conversion: DataFrame,
    roster: DataFrame,
    ideal_cycle: timedelta = IDEAL_CYCLE,
    min_stoppage: timedelta = MIN_STOPPAGE,
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per line and shift.

    Covers the shifts from each line's first coil to its last. Run time is the time from one coil
    to the next, capped at `min_stoppage` and at the shift's end. `availability` is run time over
    shift duration, `performance` is the production rate while running relative to `ideal_cycle`
    (above 1 if `ideal_cycle` is too long), `quality` is the fraction of coils not rejected, and
    `effectiveness` is their product. An idle shift has null performance and quality, and zero
    availability and effectiveness.
    """
    coils = get_coiler_arrivals(
        get_latest_records(tracking, "c_lineid", "gt_dczputm")
    ).join(get_latest_records(conversion, "b_isrejected"), COIL_ID, "left")
    rejected_agg = count_if(is_flag_set("b_isrejected")).alias("rejected_count")
    per_timestamp = materialize(
        coils.groupBy("line_id", "coiled_at").agg(
            count("*").alias("coil_count"), rejected_agg
        )
    )
    slices = OverlappingSlices(["line_id"], "coiled_at", HOUR, after=min_stoppage)
    runs_until = least(
        lead("coiled_at").over(slices.window), col("coiled_at") + min_stoppage
    )
    cycles = slices.trim(
        slices.spread(per_timestamp).withColumn("runs_until", runs_until)
    )

    shifts = get_valid_shift_periods(roster).filter(
        col("shift_start") < col("shift_end")
    )
    shift_cycles = join_intervals(
        cycles, shifts, "coiled_at", "shift_start", "shift_end"
    ).withColumn(
        "running", micros_between("coiled_at", least("runs_until", "shift_end"))
    )
    line_bounds = per_timestamp.groupBy("line_id").agg(
        F.min("coiled_at").alias("first_coil"), F.max("coiled_at").alias("last_coil")
    )
    shift_spine = join_intervals(
        shifts, line_bounds, "shift_start", "first_coil", "last_coil", bin_width=DAY
    )

    coil_count, rejected_count, running_micros = (
        coalesce(F.sum(name), lit(0))
        for name in ("coil_count", "rejected_count", "running")
    )
    availability = running_micros / micros_between("shift_start", "shift_end")
    performance = try_divide(coil_count, running_micros) * (ideal_cycle // MICROSECOND)
    quality = 1 - try_divide(rejected_count, coil_count)
    return (
        shift_cycles.unionByName(shift_spine, allowMissingColumns=True)
        .groupBy("line_id", *SHIFT_PERIOD_COLUMNS)
        .agg(
            coil_count.alias("coil_count"),
            rejected_count.alias("rejected_count"),
            micros_to_seconds(running_micros).alias("running_seconds"),
            availability.alias("availability"),
            performance.alias("performance"),
            quality.alias("quality"),
            coalesce(availability * performance * quality, lit(0.0)).alias(
                "effectiveness"
            ),
        )
    )


def run_line_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Report OEE and its availability, performance and quality factors per line and shift."""
    plant = Plant(spark, source)
    return line_effectiveness(plant.tracking, plant.conversion, plant.roster)


def run_line_stoppages(spark: SparkSession, source: str) -> DataFrame:
    """List gaps of more than ten minutes between consecutive coils on each line."""
    return line_stoppages(Plant(spark, source).tracking)


def run_work_in_progress(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of coils concurrently in progress per line and hour."""
    return work_in_progress(Plant(spark, source).tracking)


def run_station_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Report each station's daily busy time and flag the bottleneck of each line."""
    return station_utilization(Plant(spark, source).tracking)


def run_rolling_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Split each line's production into campaigns and report the changeover times between them."""
    plant = Plant(spark, source)
    return rolling_campaigns(plant.tracking, plant.plans)
