"""Build all or part of the coil warehouse from the raw plant tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from millspark import defaults
from millspark.functions.timestamps import HOUR, floor_time
from millspark.operators.joins import null_safe_join
from millspark.plans.shift_snapshot import ShiftSnapshot
from millspark.sources.files import materialize, scratch_folder, resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table, publish_view, register_table
from millspark.warehouse.coils import build_attributed_coils, split_unmatched
from millspark.warehouse.marts import (
    COMPLETED_AT,
    FACT_LAYOUT,
    coil_completions,
    coil_rejections,
    hourly_production,
)
from millspark.warehouse.models import CoilModels
from millspark.warehouse.quality import QualityResult, assess_quality
from millspark.warehouse.shifts import with_extract_timestamp

LAYERS = {
    "staging": ("stg_conversion", "stg_tracking", "stg_shift"),
    "intermediate": (
        "int_coil_length",
        "int_coil_process_duration",
        "int_shift_attribution_timestamp",
        "int_coil_shift_attribution",
    ),
    "snapshot": ("snap_shift",),
    "marts": ("dim_shift", "fact_coil_completion", "fact_coil_rejection"),
    "aggregates": ("agg_hourly_coil_production",),
}
MATERIALIZED_LAYERS = ("snapshot", "marts")
_FACTS = {
    "fact_coil_completion": coil_completions,
    "fact_coil_rejection": coil_rejections,
}


@dataclass(frozen=True)
class WarehouseBuild:
    """Result of a build: the published relations by name and the data test results."""

    relations: dict[str, DataFrame]
    quality: QualityResult

    def inventory(self) -> DataFrame:
        """Return one row per relation with `layer`, `relation`, `is_stored` and `row_count`."""
        counts = (
            self.relations[name].agg(
                lit(layer).alias("layer"),
                lit(name).alias("relation"),
                lit(layer in MATERIALIZED_LAYERS).alias("is_stored"),
                count("*").alias("row_count"),
            )
            for layer, names in LAYERS.items()
            for name in names
        )
        return reduce(DataFrame.unionByName, counts)


def publish_dimension(plant: Plant, target: str, as_of: datetime) -> CoilModels:
    """Snapshot the roster, rebuild the shift dimension, and return the models that use it."""
    snapshot = ShiftSnapshot(plant.spark, target)
    # Load all sources first so that an invalid schema fails before anything is written.
    conversion = plant.conversion
    tracking = plant.tracking
    roster = plant.roster
    snapshot.merge(with_extract_timestamp(roster, as_of))
    return CoilModels(conversion, tracking, roster, snapshot.publish_dimension())


def publish_fact(models: CoilModels, target: str, name: str) -> DataFrame:
    return publish_table(getattr(models, name), target, "marts", name, FACT_LAYOUT)


def publish_report(completions: DataFrame, dim_shift: DataFrame) -> DataFrame:
    report = hourly_production(completions, dim_shift)
    return publish_view(report, "aggregates", "agg_hourly_coil_production")


def publish_with_quarantine(
    coils: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Publish the coils matched to a shift, quarantine the rest, and return both tables."""
    matched, unmatched = split_unmatched(coils)
    return (
        publish_table(matched, target, "intermediate", "matched_coils"),
        publish_table(unmatched, target, "quarantine", "unmatched_coils"),
    )


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    matched_only: bool = False,
) -> WarehouseBuild:
    """Publish every layer under `target` and run the data tests.

    The roster history is extended and the marts are overwritten, so the build is safe to rerun
    after a failure or on a schedule. The views and the facts share one materialized copy of the
    conversion-to-tracking join. With `matched_only`, coils without a shift are excluded from the
    marts and quarantined in `unmatched_coils`.
    """
    models = publish_dimension(Plant(spark, source), target, as_of).joined_once(
        materialize
    )
    relations = {
        name: publish_view(getattr(models, name), layer, name)
        for layer in ("staging", "intermediate")
        for name in LAYERS[layer]
    }
    relations["snap_shift"] = ShiftSnapshot(spark, target).publish_history()
    relations["dim_shift"], coils = models.dim_shift, models.enriched_coils
    if matched_only:
        coils, relations["unmatched_coils"] = publish_with_quarantine(coils, target)
    for name, build_fact in _FACTS.items():
        fact_df = build_fact(coils, models.dim_shift)
        relations[name] = publish_table(fact_df, target, "marts", name, FACT_LAYOUT)
    relations["agg_hourly_coil_production"] = publish_report(
        relations["fact_coil_completion"], models.dim_shift
    )
    return WarehouseBuild(relations, assess_quality(relations, target))


def add_hourly_row_counts(report: DataFrame, **timestamp_dfs: DataFrame) -> DataFrame:
    """Count the rows per hour in each of `timestamp_dfs` and left-join the hourly `report`.

    Each DataFrame has a single timestamp column, and its keyword names the count column.
    """
    labeled_dfs = (
        df.select(
            floor_time(df.columns[0], HOUR).alias("hour"), lit(name).alias("kind")
        )
        for name, df in timestamp_dfs.items()
    )
    counts = reduce(DataFrame.unionByName, labeled_dfs).groupBy("hour")
    counts = counts.agg(
        *(count_if(col("kind") == name).alias(name) for name in timestamp_dfs)
    )
    joined = null_safe_join(counts, report, ["hour"], "left").fillna(0, "coil_count")
    return joined.select(*report.columns, *timestamp_dfs)


def run_build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = defaults.RUN_TIME,
    strict: bool = False,
    register: bool = False,
    matched_only: bool = False,
) -> DataFrame:
    """Build and test the whole warehouse, and return the row count of each relation.

    With `strict`, a failed data test raises after everything has been published. With `register`,
    the materialized tables are also registered in the catalog, e.g. as `marts.dim_shift`. With
    `matched_only`, the marts exclude coils without a shift.
    """
    target = resolve_target(spark, target)
    build = build_warehouse(spark, source, target, as_of, matched_only)
    if register:
        history = ShiftSnapshot(spark, target).history
        register_table(
            spark, target, "snapshot", "snap_shift", location=history.location()
        )
        for name in LAYERS["marts"]:
            register_table(
                spark, target, "marts", name, FACT_LAYOUT if name in _FACTS else None
            )
    if strict:
        build.quality.raise_if_failed()
    return build.inventory()


def run_build_matched_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Build the marts from coils matched to a shift, and report the quarantined rows per hour."""
    target = resolve_target(spark, target)
    relations = build_warehouse(
        spark, source, target, as_of, matched_only=True
    ).relations
    return add_hourly_row_counts(
        relations["agg_hourly_coil_production"],
        completion_rows=relations["fact_coil_completion"].select(COMPLETED_AT),
        rejection_rows=relations["fact_coil_rejection"].select(COMPLETED_AT),
        withheld_rows=relations["unmatched_coils"].select("attribution_time"),
    )


def run_coil_completions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Rebuild the fact table of good coils: shift, time, weight, size and process duration."""
    target = resolve_target(spark, target)
    models = publish_dimension(Plant(spark, source), target, as_of)
    return publish_fact(models, target, "fact_coil_completion")


def run_coil_rejections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Rebuild the fact table of rejected coils."""
    target = resolve_target(spark, target)
    models = publish_dimension(Plant(spark, source), target, as_of)
    return publish_fact(models, target, "fact_coil_rejection")


def run_hourly_production(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Report each hour's coil count, weight (kg), length (m), process time and base shift."""
    target = resolve_target(spark, target)
    models = publish_dimension(Plant(spark, source), target, as_of)
    return publish_report(
        publish_fact(models, target, "fact_coil_completion"), models.dim_shift
    )


def run_split_unmatched(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish matched and unmatched coils separately, and return the unmatched with a reason."""
    target = resolve_target(spark, target)
    with scratch_folder(spark) as scratch:
        _, unmatched = publish_with_quarantine(
            scratch.keep(build_attributed_coils(Plant(spark, source))), target
        )
    return unmatched
