"""Coil quality ratings based on inspection results and product tolerances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millspark.functions.cleaning import category, finite_or_null, is_flag_set, positive
from millspark.functions.columns import any_of
from millspark.operators.joins import lookup_join
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_view
from millspark.warehouse.coils import enrich_coils
from millspark.warehouse.marts import build_coil_facts
from millspark.warehouse.models import CoilModels
from millspark.warehouse.records import COIL_ID, RECORDED_AT, get_latest_records
from millspark.warehouse.staging import (
    CONVERSION_COLUMNS,
    passthrough,
    apply_column_mapping,
)

RATING = "coil_quality_rating"

# Mill defaults for missing product tolerances. Strip is intentionally rolled wider than target.
STANDARD_TOLERANCES = {"thickness_percent": 1.0, "width_under": 1.0, "width_over": 12.0}

_RESULT_COLUMNS = ("shape_result", "surface_result", "thickness_result", "width_result")


def _with_tolerances(
    conversion: DataFrame, plans: DataFrame, tolerances: DataFrame
) -> DataFrame:
    """Add the `product_type` from each coil's latest plan and the applicable tolerances."""
    product_types = get_latest_records(plans, "c_producttype").select(
        COIL_ID, category("c_producttype").alias("product_type")
    )
    product_tolerances = tolerances.groupBy(
        category("product_type").alias("product_type")
    ).agg(
        *(
            F.min(when(finite_or_null(name) >= 0, col(name))).alias(name)
            for name in STANDARD_TOLERANCES
        )
    )
    coils = lookup_join(
        lookup_join(conversion, product_types, [COIL_ID]),
        product_tolerances,
        ["product_type"],
    )
    return coils.fillna(STANDARD_TOLERANCES)


def _classify_inspection(inspection_column: str) -> Column:
    normalized = category(inspection_column)
    return (
        when(normalized == "OK", "pass")
        .when(normalized == "NG", "fail")
        .otherwise("unknown")
    )


def _classify_deviation(deviation_column: str, tolerance: Column) -> Column:
    abs_deviation = F.round(F.abs(deviation_column), 6)
    return (
        when(abs_deviation <= tolerance, "pass")
        .when(abs_deviation <= 2 * tolerance, "marginal")
        .when(abs_deviation.isNotNull(), "fail")
        .otherwise("unknown")
    )


def rate_records(
    conversion: DataFrame, plans: DataFrame, tolerances: DataFrame
) -> DataFrame:
    """Rate each raw conversion record by its worst shape, surface, thickness or width result.

    'A' is prime quality. 'B' has a dimension out of tolerance but within twice the tolerance. 'C'
    has one failed result and 'D' has several. An otherwise passing record with a missing result is
    'U' (unrated). The rating is independent of the rejection flag, so the two can be compared.
    """
    deviations = {
        "thickness_off_percent": 100
        * (positive("f_fmdelthkave") / positive("f_fmdelthktarg") - 1),
        "width_off_mm": positive("f_fmdelwidave") - positive("f_fmdelwidtarg"),
    }
    width_tolerance = when(col("width_off_mm") < 0, col("width_under")).otherwise(
        col("width_over")
    )
    results = (
        _classify_inspection("c_coilshape"),
        _classify_inspection("c_stripsurface"),
        _classify_deviation("thickness_off_percent", col("thickness_percent")),
        _classify_deviation("width_off_mm", width_tolerance),
    )
    failure_count = sum((col(name) == "fail").cast("int") for name in _RESULT_COLUMNS)
    rating = (
        when(failure_count > 1, "D")
        .when(failure_count == 1, "C")
        .when(any_of(col(name) == "marginal" for name in _RESULT_COLUMNS), "B")
        .when(any_of(col(name) == "unknown" for name in _RESULT_COLUMNS), "U")
        .otherwise("A")
    )
    return (
        _with_tolerances(conversion, plans, tolerances)
        .withColumns(deviations)
        .withColumns(dict(zip(_RESULT_COLUMNS, results, strict=True)))
        .withColumn(RATING, rating)
    )


def rated_coil_facts(rated_records: DataFrame, models: CoilModels) -> DataFrame:
    """Return both coil facts, labelled by `fact_name`, with the rating of each row's source record.

    Fact rows have no join key to their source record, so the rating is carried through the fact
    transformations instead of being joined to the stored rows.
    """
    staged = apply_column_mapping(
        rated_records, {**CONVERSION_COLUMNS, RATING: (RATING, passthrough)}
    )
    coils = enrich_coils(staged, models.stg_tracking, models.stg_shift)
    return build_coil_facts(coils, models.dim_shift, RATING)


def run_coil_quality_rating(spark: SparkSession, source: str) -> DataFrame:
    """Rate every coil record from A to D by shape, surface and dimensions."""
    plant = Plant(spark, source)
    return rate_records(plant.conversion, plant.plans, plant.tolerances).select(
        col(COIL_ID).alias("coil_id"),
        col(RECORDED_AT).alias("recorded_at"),
        is_flag_set("b_isrejected").alias("is_rejected"),
        *(
            "product_type",
            "thickness_off_percent",
            "width_off_mm",
            *_RESULT_COLUMNS,
            RATING,
        ),
    )


def run_rated_coil_facts(spark: SparkSession, source: str) -> DataFrame:
    """Publish both coil facts as one view, with the quality rating on every row."""
    plant = Plant(spark, source)
    rated_records = rate_records(plant.conversion, plant.plans, plant.tolerances)
    return publish_view(
        rated_coil_facts(rated_records, CoilModels.of(plant)),
        "marts",
        "rated_coil_facts",
    )
