"""Data quality audits that catch defects in the raw coil tables and roster before data tests do."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    inline,
    lead,
    lit,
    posexplode,
    struct,
    trim,
    upper,
    when,
)

from millspark.functions.cleaning import PLACEHOLDER_TIME, known_time
from millspark.functions.columns import any_of, not_null
from millspark.functions.timestamps import DAY, instant, period_index, seconds_between
from millspark.operators.intervals import join_intervals
from millspark.operators.sequences import add_window_columns
from millspark.sources.files import materialize
from millspark.sources.plant import Plant
from millspark.sources.schemas import STATION_TIMES, column_prefix
from millspark.warehouse.records import COIL_ID

# Predicates matching the plant's placeholders for missing values, keyed by column prefix.
_PLACEHOLDER_PREDICATES = {
    "gt": lambda value: value == instant(PLACEHOLDER_TIME),
    "f": lambda value: value == 0,
    "c": lambda value: trim(value) == "",
    "b": lambda value: ~value.isin(0, 1),
}


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, placeholder and exact distinct counts for each column of the raw tables.

    All tables are unpivoted into one DataFrame with a typed column per prefix and counted by value,
    so the whole profile takes two shuffles regardless of the number of columns.
    """
    unpivoted_dfs, column_catalog = [], []
    for table_name, table in tables.items():
        columns_by_prefix = defaultdict(list)
        for name in table.columns:
            columns_by_prefix[column_prefix(name)].append(name)
        for prefix, names in columns_by_prefix.items():
            unpivoted = table.select(
                posexplode(array(*names)).alias("position", prefix)
            )
            unpivoted_dfs.append(
                unpivoted.withColumn("position", col("position") + len(column_catalog))
            )
            column_catalog += [[table_name, name] for name in names]

    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), unpivoted_dfs
    )
    prefixes = combined.columns[1:]
    has_value = any_of(not_null(prefix) for prefix in prefixes)
    is_placeholder = any_of(
        _PLACEHOLDER_PREDICATES[p](col(p))
        for p in prefixes
        if p in _PLACEHOLDER_PREDICATES
    )
    frequency = col("count")
    counts = (
        combined.groupBy(*combined.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(~has_value, frequency)).alias("null_count"),
            F.sum(when(is_placeholder, frequency)).alias("placeholder_count"),
            count_if(has_value).alias("distinct_count"),
        )
    )
    # An empty table unpivots to no rows, but each of its columns still gets a row of zero counts.
    names = lit(column_catalog)[col("id").cast("int")]
    columns = combined.sparkSession.range(len(column_catalog)).select(
        col("id").alias("position"),
        names[0].alias("table_name"),
        names[1].alias("column_name"),
    )
    return columns.join(counts, "position", "left").fillna(0).drop("position")


def reconcile_sources(
    plans: DataFrame, tracking: DataFrame, conversion: DataFrame
) -> DataFrame:
    """Find coil ids with no plan, or without exactly one tracking and one measurement record.

    `similar_id` is another id that differs only in case or padding, and is the likely match for
    the missing records.
    """
    tables = {
        "plan_rows": plans,
        "tracking_rows": tracking,
        "conversion_rows": conversion,
    }
    source_ids = reduce(
        DataFrame.unionByName,
        (
            table.select(col(COIL_ID).alias("coil_id"), lit(position).alias("table"))
            for position, table in enumerate(tables.values())
        ),
    )
    counts = (
        count_if(col("table") == position).alias(name)
        for position, name in enumerate(tables)
    )
    coils = source_ids.filter(not_null("coil_id")).groupBy("coil_id").agg(*counts)

    normalized_id_window = Window.partitionBy(upper(trim("coil_id"))).orderBy("coil_id")
    first_id = first("coil_id").over(normalized_id_window)
    next_id = lead("coil_id").over(normalized_id_window)
    similar_id = when(col("coil_id") != first_id, first_id).otherwise(next_id)
    plan_count, tracking_count, conversion_count = map(col, tables)
    is_consistent = (plan_count > 0) & (tracking_count == 1) & (conversion_count == 1)
    return coils.withColumn("similar_id", similar_id).filter(~is_consistent)


def find_tracking_order_violations(tracking: DataFrame) -> DataFrame:
    """Find out-of-order station times: off before on, or on before the previous station's on time.

    Exact duplicates are reported once. Deduplication runs after filtering, so only the few records
    with a violation are shuffled.
    """
    comparisons = []
    previous_on_times = [known_time("gt_fceextracttm")]
    for station, (on_col, off_col) in STATION_TIMES.items():
        comparisons.append(
            (station, "off_before_on", known_time(off_col), known_time(on_col))
        )
        comparisons.append(
            (station, "out_of_order", known_time(on_col), coalesce(*previous_on_times))
        )
        previous_on_times.insert(0, known_time(on_col))

    def build_finding(
        station: str, rule: str, time: Column, lower_bound: Column
    ) -> Column:
        seconds_early = when(time < lower_bound, seconds_between(time, lower_bound))
        return struct(
            lit(station).alias("station"),
            lit(rule).alias("rule"),
            seconds_early.alias("seconds_early"),
        )

    invalid_rows = tracking.filter(
        any_of(time < lower_bound for *_, time, lower_bound in comparisons)
    )
    findings = inline(
        array(*(build_finding(*comparison) for comparison in comparisons))
    )
    check_results = invalid_rows.distinct().select(
        col(COIL_ID).alias("coil_id"), findings
    )
    return check_results.filter(not_null("seconds_early"))


def audit_roster_coverage(roster: DataFrame, conversion: DataFrame) -> DataFrame:
    """Find gaps and overlaps in shift coverage, and count the coils ejected in each interval."""
    boundary_deltas = create_map("gt_starttime", lit(1), "gt_endtime", lit(-1))
    changes = (
        roster.filter(col("gt_starttime") < col("gt_endtime"))
        .select(explode(boundary_deltas).alias("period_start", "change"))
        .groupBy("period_start")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    shift_counts = add_window_columns(
        changes,
        [],
        ["period_start"],
        period_index("period_start", DAY),
        running={"shift_count": "change"},
        following={"period_end": "period_start"},
    )
    kind = when(col("shift_count") == 0, "gap").otherwise("overlap")
    gaps_and_overlaps = materialize(
        shift_counts.filter(not_null("period_end") & (col("shift_count") != 1)).select(
            "period_start", "period_end", kind.alias("kind"), "shift_count"
        )
    )
    ejections = conversion.select(known_time("gt_ejecttm").alias("ejected_at"))
    coil_counts = (
        join_intervals(
            ejections, gaps_and_overlaps, "ejected_at", "period_start", "period_end"
        )
        .groupBy("period_start")
        .agg(count("*").alias("coil_count"))
    )
    return gaps_and_overlaps.join(coil_counts, "period_start", "left").fillna(
        0, "coil_count"
    )


def run_source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls, placeholders and distinct values in every column of the raw coil tables."""
    plant = Plant(spark, source)
    return profile_sources(
        {"r_cnvact": plant.conversion, "r_trkact": plant.tracking, "r_pdi": plant.plans}
    )


def run_source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """List coils with inconsistent planning, tracking and measurement records."""
    plant = Plant(spark, source)
    return reconcile_sources(plant.plans, plant.tracking, plant.conversion)


def run_tracking_order_violations(spark: SparkSession, source: str) -> DataFrame:
    """List out-of-order tracking timestamps, which cause negative durations."""
    return find_tracking_order_violations(Plant(spark, source).tracking)


def run_roster_coverage(spark: SparkSession, source: str) -> DataFrame:
    """List the gaps and overlaps in the roster, where coils match no shift or multiple shifts."""
    plant = Plant(spark, source)
    return audit_roster_coverage(plant.roster, plant.conversion)
