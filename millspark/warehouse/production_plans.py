"""Production plan version history and coil remake lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from millspark.functions.cleaning import is_flag_set
from millspark.functions.columns import not_null
from millspark.functions.timestamps import HOUR, period_index
from millspark.operators.graphs import find_roots
from millspark.operators.joins import lookup_join
from millspark.operators.keyed import max_row_per_key
from millspark.operators.sequences import find_runs, add_window_columns
from millspark.sources.files import resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table
from millspark.warehouse.records import COIL_ID, RECORDED_AT, get_latest_records

# Raw plan column -> history column. A change in any of these creates a new version.
TRACKED_VALUES = {
    "c_gradename": "grade_name",
    "f_fmdelthktarg": "thickness_target",
    "f_fmdelwidtarg": "width_target",
    "i_routingcode": "routing_code",
}


def plan_history(plans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per coil and version of its tracked plan values.

    Revisions flagged as errors are ignored. Timestamp ties are broken by the greatest values.
    """
    tracked_columns = list(TRACKED_VALUES.values())
    valid_plans = plans.filter(
        not_null(COIL_ID, RECORDED_AT) & ~is_flag_set("b_errordata")
    )
    renamed = valid_plans.withColumnsRenamed({COIL_ID: "coil_id", **TRACKED_VALUES})
    revisions = max_row_per_key(renamed, ["coil_id", RECORDED_AT], tracked_columns)
    versions = add_window_columns(
        find_runs(revisions, ["coil_id"], RECORDED_AT, tracked_columns),
        ["coil_id"],
        ["started_at"],
        period_index("started_at", HOUR),
        running={"version_no": lit(1)},
        following={"valid_to": "started_at"},
    )
    return versions.select(
        "coil_id",
        col("version_no").cast("int"),
        *tracked_columns,
        col("started_at").alias("valid_from"),
        "valid_to",
    )


def build_remake_lineage(plans: DataFrame) -> DataFrame:
    """Return each planned coil's root (the order's original coil), remake depth and family size.

    Coils whose remake chain leads into a cycle are flagged `in_loop` and have a null root.
    """
    plan_coil_id = col("c_plancoilid")
    edges = get_latest_records(plans, "c_plancoilid").select(
        col(COIL_ID).alias("node"),
        when(plan_coil_id != col(COIL_ID), plan_coil_id).alias("parent"),
    )
    lineage = find_roots(edges)
    family_sizes = lineage.groupBy("root").agg(count("*").alias("family_size"))
    return lookup_join(lineage, family_sizes, ["root"]).select(
        col("node").alias("coil_id"),
        col("root").alias("root_coil_id"),
        col("depth").cast("int"),
        "family_size",
        col("root").isNull().alias("in_loop"),
    )


def run_plan_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the versions of each coil's production plan with their validity periods."""
    history = plan_history(Plant(spark, source).plans)
    return publish_table(
        history, resolve_target(spark, target), "marts", "plan_history"
    )


def run_remake_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each planned coil's remake lineage back to the order's original coil."""
    return build_remake_lineage(Plant(spark, source).plans)
