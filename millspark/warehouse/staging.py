"""Staging layer: rename and cast raw columns and convert sentinels to null, keeping every row."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millspark.functions.cleaning import flag, known_time, local_time, measure, weight
from millspark.sources.plant import Plant, SchemaError
from millspark.sources.publishing import publish_view

# Staged column name -> (raw column name, cleaning function).
ColumnMapping = Mapping[str, tuple[str, Callable[[str], Column]]]

passthrough = col

# Maps warehouse columns to plant source columns. Existing queries rely on the `picename` spelling.
CONVERSION_COLUMNS: ColumnMapping = {
    "coil_id": ("c_coilid", passthrough),
    "picename": ("c_piecename", passthrough),
    "timestamp_local": ("c_historykeytm", local_time),
    "timestamp_utc": ("gt_historykeytm", passthrough),
    "pallet_no": ("c_palletno", passthrough),
    "dc_no": ("i_dcno", passthrough),
    "fm_del_thickness_target": ("f_fmdelthktarg", measure),
    "fm_del_width_target": ("f_fmdelwidtarg", measure),
    "fm_del_thickness_average": ("f_fmdelthkave", measure),
    "fm_del_width_average": ("f_fmdelwidave", measure),
    "coil_diameter_inner": ("f_coildiainner", measure),
    "coil_diameter_outer": ("f_coildiaouter", measure),
    "weight_operation_flag": ("b_weightopeflag", flag),
    "weight_measured_timestamp": ("gt_weighttm", passthrough),
    "coil_weight_calculated": ("f_coilcalwt", weight),
    "coil_weight_actual": ("f_coilactwt", weight),
    "routing_code": ("i_routingcode", passthrough),
    "coil_shape": ("c_coilshape", passthrough),
    "coil_shape_reason": ("c_coilshapereason", passthrough),
    "strip_surface": ("c_stripsurface", passthrough),
    "strip_surface_reason": ("c_stripsurfacereason", passthrough),
    "eject_timestamp_utc": ("gt_ejecttm", known_time),
    "is_rejected": ("b_isrejected", flag),
    "reject_area": ("c_rejectarea", passthrough),
    "reject_reason_code": ("c_rejectreasoncode", passthrough),
    "reject_reason": ("c_rejectreason", passthrough),
    "reject_timestamp_utc": ("gt_rejecttm", passthrough),
    "is_inspected": ("b_inspectcomp", flag),
    "is_hold_move": ("b_holdmove", flag),
    "is_inspect_requested": ("b_insprequest", flag),
    "strap_number": ("i_strapnumber", passthrough),
}

TRACKING_COLUMNS: ColumnMapping = {
    "coil_id": ("c_coilid", passthrough),
    "fce_extract_timestamp_utc": ("gt_fceextracttm", passthrough),
    "dc_z_off_timestamp_utc": ("gt_dczdotm", known_time),
}

SHIFT_COLUMNS: ColumnMapping = {
    "shift_id": ("c_shiftcode", passthrough),
    "shift_start_timestamp_utc": ("gt_starttime", passthrough),
    "shift_end_timestamp_utc": ("gt_endtime", passthrough),
    "shift_no": ("i_shiftno", passthrough),
    "group_name": ("c_groupname", passthrough),
    "shift_start_timestamp_local": ("c_locstarttime", local_time),
    "shift_end_timestamp_local": ("c_locendtime", local_time),
}

PRODUCTION_INPUT_COLUMNS: ColumnMapping = {
    "coil_id": ("c_coilid", passthrough),
    "piecename": ("c_piecename", passthrough),
    "timestamp_local": ("c_historykeytm", local_time),
    "timestamp_utc": ("gt_historykeytm", known_time),
    "slab_id": ("c_slabid", passthrough),
    "is_error_data": ("b_errordata", flag),
    "expire_timestamp_utc": ("gt_expiretm", known_time),
    "grade_name": ("c_gradename", passthrough),
    "slab_thickness_cold": ("f_slabthkcold", measure),
    "slab_length_cold": ("f_slablencold", measure),
    "slab_width_cold": ("f_slabwidcold", measure),
    "slab_weight": ("f_slabwt", weight),
    "rm_del_thickness_target": ("f_rmdelthktarg", measure),
    "rm_del_temperature_target": ("f_rmdeltemptarg", measure),
    "rm_del_temperature_target_tolerance_positive": ("f_rmdeltemptolpos", measure),
    "rm_del_temperature_target_tolerance_negative": ("f_rmdeltemptolneg", measure),
    "fm_ent_temperature_target": ("f_fmenttemptarg", measure),
    "is_recharged_flag": ("b_recharged", flag),
    "fm_del_thickness_target": ("f_fmdelthktarg", measure),
    "fm_del_width_target": ("f_fmdelwidtarg", measure),
    "product_type": ("c_producttype", passthrough),
    "routing_code": ("i_routingcode", passthrough),
    "planned_coil_id": ("c_plancoilid", passthrough),
}


def apply_column_mapping(raw_df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Apply a column mapping, raising `SchemaError` if `raw_df` is missing a mapped column."""
    missing = sorted({column for column, _ in mapping.values()} - set(raw_df.columns))
    if missing:
        raise SchemaError(f"the mapping names missing columns: {', '.join(missing)}")
    return raw_df.select(
        *(clean(column).alias(name) for name, (column, clean) in mapping.items())
    )


def stage_conversion(raw_df: DataFrame) -> DataFrame:
    return apply_column_mapping(raw_df, CONVERSION_COLUMNS)


def stage_tracking(raw_df: DataFrame) -> DataFrame:
    return apply_column_mapping(raw_df, TRACKING_COLUMNS)


def stage_shift(raw_df: DataFrame) -> DataFrame:
    return apply_column_mapping(raw_df, SHIFT_COLUMNS)


def stage_production_input(
    raw_df: DataFrame, mapping: ColumnMapping = PRODUCTION_INPUT_COLUMNS
) -> DataFrame:
    return apply_column_mapping(raw_df, mapping)


def run_stage_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Publish the typed and cleaned coil measurements as a staging view."""
    staged_df = stage_conversion(Plant(spark, source).conversion)
    return publish_view(staged_df, "staging", "stg_conversion")


def run_stage_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Publish each coil's furnace and coiler timestamps as a staging view."""
    return publish_view(
        stage_tracking(Plant(spark, source).tracking), "staging", "stg_tracking"
    )


def run_stage_shift(spark: SparkSession, source: str) -> DataFrame:
    """Publish the shift roster, with parsed local timestamps, as a staging view."""
    return publish_view(
        stage_shift(Plant(spark, source).roster), "staging", "stg_shift"
    )


def run_stage_production_input(
    spark: SparkSession, source: str, mapping: ColumnMapping = PRODUCTION_INPUT_COLUMNS
) -> DataFrame:
    """Publish the production plans (slab, grade and rolling targets) as a staging view."""
    staged_df = stage_production_input(Plant(spark, source).plans, mapping)
    return publish_view(staged_df, "staging", "stg_pdi")
