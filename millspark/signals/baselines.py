"""Outlier-robust baseline mean and standard deviation per series, using sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    when,
)

from millspark.functions.statistics import weighted_mean, weighted_sum_of_squares
from millspark.signals.readings import SERIES_KEY, finite_readings
from millspark.sources.files import materialize, scratch_folder
from millspark.sources.plant import Plant

# Prevents floating-point error from clipping values of a nearly constant series.
_EPSILON = 1e-6


def _compute_clipping_stats(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute the moments of each series' retained values and the bounds for the next pass."""
    value, frequency = col("value"), col("copies")
    stddev = sqrt(weighted_sum_of_squares(value, frequency) / F.sum(frequency))
    is_constant = F.min(value) == F.max(value)
    mean = when(is_constant, F.min(value)).otherwise(weighted_mean(value, frequency))
    moments = histogram.groupBy(*SERIES_KEY).agg(
        coalesce(F.max("reading_count"), F.sum(frequency)).alias("reading_count"),
        F.sum(frequency).alias("kept_count"),
        mean.alias("baseline_mean"),
        when(is_constant, 0.0).otherwise(stddev).alias("baseline_stddev"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    margin = num_stddevs * col("baseline_stddev") + _EPSILON
    lower_bound = col("baseline_mean") - margin
    upper_bound = col("baseline_mean") + margin
    has_outliers = ~isnan(lower_bound + upper_bound) & (
        (col("lowest") < lower_bound) | (col("highest") > upper_bound)
    )
    return moments.withColumns(
        {
            "clips": has_outliers,
            "lowest": greatest("lowest", lower_bound),
            "highest": least("highest", upper_bound),
        }
    )


def clipped_baselines(
    signals: DataFrame, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of each series with iterative sigma clipping.

    The readings are scanned once to build a histogram per series. The retained values always form
    a contiguous range, so each pass is one aggregation over the histograms of unconverged series.
    """
    spark = signals.sparkSession
    counts = (
        finite_readings(signals)
        .groupBy(*SERIES_KEY, "value")
        .agg(count("*").alias("copies"))
    )
    results = []
    with scratch_folder(spark) as scratch:
        histogram = scratch.keep(counts)
        inliers = histogram.withColumn("reading_count", lit(None).cast("long"))
        for pass_index in range(max_passes + 1):
            stats = materialize(
                _compute_clipping_stats(inliers, num_stddevs)
            ).withColumn("rounds", lit(pass_index))
            unconverged = stats.filter("clips")
            if pass_index == max_passes or unconverged.isEmpty():
                results.append(stats)
                break
            results.append(stats.filter(~col("clips")))
            in_range = col("value").between(col("lowest"), col("highest"))
            inliers = histogram.join(unconverged, SERIES_KEY).filter(in_range)
    return reduce(DataFrame.unionByName, results).select(
        *SERIES_KEY,
        "rounds",
        "kept_count",
        (col("reading_count") - col("kept_count")).alias("discarded_count"),
        "baseline_mean",
        "baseline_stddev",
    )


def run_clipped_baselines(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each series' baseline mean and standard deviation, for use in setting its limits."""
    return clipped_baselines(Plant(spark, source).signals)
