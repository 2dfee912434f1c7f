"""SparkSession builder and default configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches for a few thousand series in memory before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Inputs are small in local mode, so use smaller partitions to keep every core busy.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
    # Let a restarted streaming query reuse the code compiled for its previous run.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(master: str) -> bool:
    """Return whether `master` selects local mode, where all tasks run in the driver JVM."""
    return master.partition("[")[0] == "local"


def build_session(
    app_name: str = "millspark",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running with spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
