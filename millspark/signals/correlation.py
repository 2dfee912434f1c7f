"""Pairwise correlation and grouping of sensor signals on each rolling line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from millspark.functions.timestamps import HOUR, with_period
from millspark.operators.graphs import connected_components
from millspark.operators.joins import lookup_join
from millspark.signals.minutes import minute_means
from millspark.signals.readings import EVENT_MINUTE, SERIES_KEY
from millspark.sources.files import materialize
from millspark.sources.plant import Plant

# A series whose means differ by less than this is treated as constant and gets a null correlation.
_MIN_RANGE = 1e-6


def _build_hourly_vectors(
    signals: DataFrame, catalog: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per series and hour, with up to 60 minute `means` and a bitmask of the minutes.

    Each line's series are also hash-partitioned into `blocks` groups of about `block_size`.
    """
    minute = F.minute(EVENT_MINUTE)
    vectors = (
        with_period(minute_means(signals), "hour", EVENT_MINUTE, HOUR)
        .groupBy(*SERIES_KEY, "hour")
        .agg(
            map_from_entries(collect_list(struct(minute, "avg_value"))).alias("means"),
            bit_or(call_function("shiftleft", lit(1).cast("long"), minute)).alias(
                "mask"
            ),
        )
    )
    block_counts = catalog.groupBy("line_id").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_assignments = lookup_join(catalog, block_counts, ["line_id"], "inner").select(
        *SERIES_KEY,
        "line_id",
        "blocks",
        pmod(xxhash64(*SERIES_KEY), "blocks").alias("block"),
    )
    return vectors.join(block_assignments, SERIES_KEY)


def signal_correlation(
    signals: DataFrame,
    catalog: DataFrame,
    min_shared_minutes: int = 20,
    block_size: int = 128,
) -> DataFrame:
    """Compute the Pearson correlation of minute means for overlapping series on the same line.

    Series are self-joined by hour where their minutes overlap, and each pair is partially
    aggregated into co-moments within its task. Lines with many series are partitioned into block
    pairs, so no task compares more than about `block_size` squared pairs of series.
    """
    vectors = _build_hourly_vectors(signals, catalog, block_size)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return vectors.select(
            "line_id",
            "hour",
            col("block").alias(f"block_{suffix}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_suffix}"),
            col("device_id").alias(f"device_{suffix}"),
            col("signal_id").alias(f"signal_{suffix}"),
            col("means").alias(f"means_{suffix}"),
            col("mask").alias(f"mask_{suffix}"),
        )

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= _MIN_RANGE

    # `corr` itself raises on a constant series in ANSI mode, even inside `when`.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    is_ordered_pair = array("device_a", "signal_a") < array("device_b", "signal_b")
    has_overlap = col("mask_a").bitwiseAND(col("mask_b")) != 0
    pair_key = ["line_id", "device_a", "signal_a", "device_b", "signal_b"]
    return (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("merge"),
            ["line_id", "hour", "block_a", "block_b"],
        )
        .filter(has_overlap & is_ordered_pair)
        .select(*pair_key, "means_b", explode("means_a").alias("minute", "a"))
        .withColumn("b", try_element_at("means_b", "minute"))
        .filter(col("b").isNotNull())
        .groupBy(*pair_key)
        .agg(
            count("*").alias("shared_minutes"),
            when(has_variation("a") & has_variation("b"), pearson).alias("correlation"),
        )
        .filter(col("shared_minutes") >= min_shared_minutes)
    )


def correlated_signal_groups(
    correlations: DataFrame, catalog: DataFrame, min_abs_correlation: float = 0.5
) -> DataFrame:
    """Group series into connected components of strong correlations, labelled by smallest key."""

    def build_node(device_column: str, signal_column: str) -> Column:
        return struct(
            col(device_column).alias("device_id"), col(signal_column).alias("signal_id")
        )

    edges = materialize(
        correlations.filter(
            F.abs(F.round("correlation", 6)).between(min_abs_correlation, 1)
        ).select(
            build_node("device_a", "signal_a").alias("a"),
            build_node("device_b", "signal_b").alias("b"),
        )
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("link_count"))
    connected_series = (
        lookup_join(components, sizes, ["component"])
        .join(degrees, "node")
        .select("node.*", "*")
    )
    return catalog.join(connected_series, SERIES_KEY, "left").select(
        *SERIES_KEY,
        coalesce("component.device_id", "device_id").alias("group_device_id"),
        coalesce("component.signal_id", "signal_id").alias("group_signal_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("link_count", lit(0)).alias("link_count"),
    )


def run_signal_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of minute means for the series on each rolling line."""
    plant = Plant(spark, source)
    return signal_correlation(plant.signals, plant.catalog)


def run_correlated_signal_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group correlated series to identify common causes and redundant sensors."""
    plant = Plant(spark, source)
    return correlated_signal_groups(
        signal_correlation(plant.signals, plant.catalog), plant.catalog
    )
