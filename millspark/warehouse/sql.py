"""DuckDB reference queries for the warehouse outputs, over views named after the source tables.

The queries use the most direct form (range joins, recursive CTEs, unbucketed windows), so comparing
them with the Spark jobs in tests verifies the optimizations that make those jobs scale.
"""

from pyspark.sql.types import StructType

from millspark.sources import schemas

EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def cast_measure(column: str) -> str:
    # Cast via VARCHAR to round the decimal representation, not its binary approximation.
    return f"try_cast({column}::VARCHAR AS DECIMAL(12, 4))"


def cast_flag(column: str) -> str:
    return f"if({column} IN (0, 1), {column} = 1, NULL)"


def null_if_epoch(column: str) -> str:
    return f"nullif({column}, {EPOCH})"


def positive(column: str) -> str:
    return f"if(isfinite({column}) AND {column} > 0, {column}, NULL)"


def normalize_category(column: str) -> str:
    return f"coalesce(nullif(upper(trim({column}, ' ')), ''), 'UNKNOWN')"


def parse_local_time(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y%m%d%H%M%S')"
    is_valid_format = (
        f"regexp_full_match({column}, '[0-9]{{14}}') AND {column} NOT LIKE '0000%'"
    )
    return f"if({is_valid_format}, {parsed}, NULL)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start}))::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6)"


def _latest(table: str, schema: StructType) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["gt_historykeytm", *schema.names]
    )
    return f"""(
        SELECT * FROM {table} WHERE c_coilid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY c_coilid ORDER BY {order_by}) = 1
    )"""


LATEST_CONVERSION = _latest("r_cnvact", schemas.CONVERSION_SCHEMA)
LATEST_TRACKING = _latest("r_trkact", schemas.TRACKING_SCHEMA)
LATEST_PLANS = _latest("r_pdi", schemas.PLANS_SCHEMA)


def build_station_visits_query(tracking: str) -> str:
    """Build SQL that unpivots `tracking` by station, adding `position`, `station`, `on_at`, `off_at`."""
    visits = " UNION ALL ".join(
        f"SELECT *, {position} AS position, '{station}' AS station, "
        f"{null_if_epoch(on_column)} AS on_at, {null_if_epoch(off_column)} AS off_at FROM tracked"
        for position, (station, (on_column, off_column)) in enumerate(
            schemas.STATION_TIMES.items()
        )
    )
    return f"(WITH tracked AS MATERIALIZED (FROM {tracking}) {visits})"


STAGE_CONVERSION = f"""
    SELECT coil_id: c_coilid,
           picename: c_piecename,
           timestamp_local: {parse_local_time("c_historykeytm")},
           timestamp_utc: gt_historykeytm,
           pallet_no: c_palletno,
           dc_no: i_dcno,
           fm_del_thickness_target: {cast_measure("f_fmdelthktarg")},
           fm_del_width_target: {cast_measure("f_fmdelwidtarg")},
           fm_del_thickness_average: {cast_measure("f_fmdelthkave")},
           fm_del_width_average: {cast_measure("f_fmdelwidave")},
           coil_diameter_inner: {cast_measure("f_coildiainner")},
           coil_diameter_outer: {cast_measure("f_coildiaouter")},
           weight_operation_flag: {cast_flag("b_weightopeflag")},
           weight_measured_timestamp: gt_weighttm,
           coil_weight_calculated: nullif({cast_measure("f_coilcalwt")}, 0),
           coil_weight_actual: nullif({cast_measure("f_coilactwt")}, 0),
           routing_code: i_routingcode,
           coil_shape: c_coilshape,
           coil_shape_reason: c_coilshapereason,
           strip_surface: c_stripsurface,
           strip_surface_reason: c_stripsurfacereason,
           eject_timestamp_utc: {null_if_epoch("gt_ejecttm")},
           is_rejected: {cast_flag("b_isrejected")},
           reject_area: c_rejectarea,
           reject_reason_code: c_rejectreasoncode,
           reject_reason: c_rejectreason,
           reject_timestamp_utc: gt_rejecttm,
           is_inspected: {cast_flag("b_inspectcomp")},
           is_hold_move: {cast_flag("b_holdmove")},
           is_inspect_requested: {cast_flag("b_insprequest")},
           strap_number: i_strapnumber
    FROM r_cnvact
"""

STAGE_TRACKING = f"""
    SELECT coil_id: c_coilid,
           fce_extract_timestamp_utc: gt_fceextracttm,
           dc_z_off_timestamp_utc: {null_if_epoch("gt_dczdotm")}
    FROM r_trkact
"""

STAGED_SHIFT_COLUMNS = f"""
    shift_id: c_shiftcode,
    shift_start_timestamp_utc: gt_starttime,
    shift_end_timestamp_utc: gt_endtime,
    shift_no: i_shiftno,
    group_name: c_groupname,
    shift_start_timestamp_local: {parse_local_time("c_locstarttime")},
    shift_end_timestamp_local: {parse_local_time("c_locendtime")}
"""

STAGE_SHIFT = f"SELECT {STAGED_SHIFT_COLUMNS} FROM r_shift"

WORKED_SHIFTS = """(
    SELECT DISTINCT shift_id: c_shiftcode, shift_start: gt_starttime, shift_end: gt_endtime
    FROM r_shift WHERE c_shiftcode IS NOT NULL AND gt_starttime < gt_endtime
)"""

STAGE_PRODUCTION_INPUT = f"""
    SELECT coil_id: c_coilid,
           piecename: c_piecename,
           timestamp_local: {parse_local_time("c_historykeytm")},
           timestamp_utc: {null_if_epoch("gt_historykeytm")},
           slab_id: c_slabid,
           is_error_data: {cast_flag("b_errordata")},
           expire_timestamp_utc: {null_if_epoch("gt_expiretm")},
           grade_name: c_gradename,
           slab_thickness_cold: {cast_measure("f_slabthkcold")},
           slab_length_cold: {cast_measure("f_slablencold")},
           slab_width_cold: {cast_measure("f_slabwidcold")},
           slab_weight: nullif({cast_measure("f_slabwt")}, 0),
           rm_del_thickness_target: {cast_measure("f_rmdelthktarg")},
           rm_del_temperature_target: {cast_measure("f_rmdeltemptarg")},
           rm_del_temperature_target_tolerance_positive: {cast_measure("f_rmdeltemptolpos")},
           rm_del_temperature_target_tolerance_negative: {cast_measure("f_rmdeltemptolneg")},
           fm_ent_temperature_target: {cast_measure("f_fmenttemptarg")},
           is_recharged_flag: {cast_flag("b_recharged")},
           fm_del_thickness_target: {cast_measure("f_fmdelthktarg")},
           fm_del_width_target: {cast_measure("f_fmdelwidtarg")},
           product_type: c_producttype,
           routing_code: i_routingcode,
           planned_coil_id: c_plancoilid
    FROM r_pdi
"""

COIL_LENGTH = f"""
    SELECT coil_id: c_coilid,
           thickness: {cast_measure("f_fmdelthkave")},
           width: {cast_measure("f_fmdelwidave")},
           weight: coalesce(
               nullif({cast_measure("f_coilactwt")}, 0), nullif({cast_measure("f_coilcalwt")}, 0)),
           length: weight::DOUBLE * 1000 / nullif(thickness::DOUBLE * width * 2.7, 0)
    FROM r_cnvact
"""

PROCESS_DURATION = f"""
    SELECT coil_id: c_coilid,
           process_duration_name: 'coil_completion_duration',
           process_duration_seconds: {seconds("gt_fceextracttm", null_if_epoch("gt_dczdotm"))}
    FROM r_trkact
"""

STATION_DURATIONS = f"""
    SELECT coil_id: c_coilid,
           process_duration_name: station || '_duration',
           process_duration_seconds: {seconds("on_at", "off_at")}
    FROM {build_station_visits_query("r_trkact")}
"""

_TIMED_COILS = f"""(
    SELECT *, made_at: coalesce(eject_timestamp_utc, fce_extract_timestamp_utc + to_minutes(35))
    FROM ({STAGE_CONVERSION}) LEFT JOIN ({STAGE_TRACKING}) USING (coil_id)
)"""

ATTRIBUTED_COILS = f"""(
    FROM {_TIMED_COILS} LEFT JOIN r_shift ON gt_starttime <= made_at AND made_at < gt_endtime
)"""

ATTRIBUTION_TIMESTAMP = f"""
    SELECT coil_id, eject_timestamp_utc, fce_extract_timestamp_utc, dc_z_off_timestamp_utc,
           shift_attribution_timestamp_utc: made_at
    FROM {_TIMED_COILS}
"""

ATTRIBUTE_SHIFT = f"SELECT coil_id, shift_id: c_shiftcode FROM {ATTRIBUTED_COILS}"

FIRST_SHIFT_DIMENSION = f"""(
    SELECT shift_key: md5(c_shiftcode || '-2024-03-05 00:00:00'), {STAGED_SHIFT_COLUMNS}
    FROM (SELECT DISTINCT * FROM r_shift WHERE c_shiftcode IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY c_shiftcode) = 1
)"""

# DuckDB divides decimals as doubles, so round the length with integer math in units of 0.0001.
ENRICHED_COILS = f"""
    SELECT * EXCLUDE (made_at, dividend, divisor, {", ".join(schemas.ROSTER_SCHEMA.names)}),
           shift_attribution_timestamp_utc: made_at,
           shift_id: c_shiftcode,
           in_roster: gt_starttime IS NOT NULL,
           coil_length: try_cast(
               ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor)))::DECIMAL(30, 0)
               * sign(dividend) * sign(divisor) * 0.0001 AS DECIMAL(12, 4)),
           coil_completion_duration:
               {seconds("fce_extract_timestamp_utc", "dc_z_off_timestamp_utc")}
    FROM (
        SELECT *,
               dividend: (coalesce(coil_weight_actual, coil_weight_calculated) * 10000)::HUGEINT
                         * 1000000000000,
               divisor: nullif((fm_del_width_average * 10000)::HUGEINT
                               * (fm_del_thickness_average * 10000)::HUGEINT * 27, 0)
        FROM {ATTRIBUTED_COILS})
"""


def build_coil_facts_query(current_shifts: str, predicate: str = "true") -> str:
    """Build SQL for completions and rejections with shift attributes, filtered by `predicate`."""
    return f"""(
        SELECT coil_id, shifts.*, coil_length, coil_completion_duration,
               rejected: is_rejected IS TRUE,
               coil_completion_timestamp: shift_attribution_timestamp_utc,
               coil_weight:
                   coalesce(coil_weight_actual, if(rejected, NULL, coil_weight_calculated)),
               coil_width: fm_del_width_average,
               coil_thickness: fm_del_thickness_average
        FROM ({ENRICHED_COILS}) coils
        LEFT JOIN {current_shifts} shifts ON shifts.shift_id = coils.shift_id
        WHERE {predicate}
    )"""


COIL_FACTS = build_coil_facts_query(FIRST_SHIFT_DIMENSION)

_FACT_COLUMNS = """
    coil_id, shift_key, coil_completion_timestamp, coil_weight, coil_length, coil_width,
    coil_thickness, coil_completion_duration
"""

COIL_COMPLETIONS = f"SELECT {_FACT_COLUMNS} FROM {COIL_FACTS} WHERE NOT rejected"

COIL_REJECTIONS = f"SELECT {_FACT_COLUMNS} FROM {COIL_FACTS} WHERE rejected"

NAMED_COIL_FACTS = f"""
    SELECT fact_name: if(rejected, 'rejection', 'completion'), {_FACT_COLUMNS} FROM {COIL_FACTS}
"""


def build_hourly_report_query(current_shifts: str, predicate: str = "true") -> str:
    order_by = (
        "ORDER BY coil_completion_timestamp, coil_id NULLS LAST, f.shift_id NULLS LAST"
    )
    timestamp_filter = "FILTER (coil_completion_timestamp IS NOT NULL)"
    return f"""
        SELECT date_trunc('hour', coil_completion_timestamp) AS hour,
               first(f.shift_id {order_by}) {timestamp_filter} AS shift_id,
               first(f.group_name {order_by}) {timestamp_filter} AS group_name,
               coil_count: count(coil_id),
               coil_weight: sum(f.coil_weight)::DECIMAL(22, 4),
               coil_length: sum(f.coil_length)::DECIMAL(22, 4),
               coil_completion_process_duration: sum(coil_completion_duration)::DECIMAL(28, 6)
        FROM {build_coil_facts_query(current_shifts, predicate)} f WHERE NOT rejected GROUP BY 1
    """


HOURLY_PRODUCTION = build_hourly_report_query(FIRST_SHIFT_DIMENSION)

TESTED_RELATIONS = f"""
    int_coil_shift_attribution AS MATERIALIZED ({ATTRIBUTE_SHIFT}),
    int_shift_attribution_timestamp AS MATERIALIZED ({ATTRIBUTION_TIMESTAMP}),
    int_coil_length AS MATERIALIZED ({COIL_LENGTH}),
    int_coil_process_duration AS MATERIALIZED ({PROCESS_DURATION}),
    fact_coil_completion AS MATERIALIZED ({COIL_COMPLETIONS}),
    fact_coil_rejection AS MATERIALIZED ({COIL_REJECTIONS}),
    agg_hourly_coil_production AS MATERIALIZED (
        SELECT *, coil_id: NULL::VARCHAR FROM ({HOURLY_PRODUCTION}))
"""

_RULE_NAMES = {
    "int_coil_shift_attribution": """
        not_null:shift_id not_null:coil_id unique:coil_id unique:shift_id+coil_id""",
    "int_shift_attribution_timestamp": "not_null:coil_id not_null:shift_attribution_timestamp_utc",
    "int_coil_length": """
        not_null:coil_id not_null:thickness unique:coil_id non_negative:thickness
        mass_balance:weight""",
    "int_coil_process_duration": """
        not_null:coil_id not_null:process_duration_name not_null:process_duration_seconds
        unique:coil_id+process_duration_name non_negative:process_duration_seconds""",
    "fact_coil_completion": """
        not_null:coil_id not_null:coil_completion_timestamp unique:coil_id positive:coil_weight
        positive:coil_completion_duration""",
    "fact_coil_rejection": """
        not_null:coil_id not_null:shift_key unique:coil_id positive:coil_completion_duration""",
    "agg_hourly_coil_production": "not_null:hour",
}
_RULES = [
    (relation, rule)
    for relation, names in _RULE_NAMES.items()
    for rule in names.split()
]
_CROSS_SECTION_RULES = [
    ("int_coil_length", "positive:thickness"),
    ("int_coil_length", "positive:width"),
]
_VIOLATION_PREDICATES = {
    "not_null": "{} IS NULL",
    "non_negative": "{} < 0",
    "positive": "{} <= 0",
    "mass_balance": "abs({} - length * thickness * width * 0.0027) >= 0.01",
}


def _build_violations_query(relation: str, rule: str) -> str:
    rule_type, _, column = rule.partition(":")
    select_clause = f"SELECT '{relation}' AS relation, '{rule}' AS rule, coil_id"
    if rule_type == "unique":
        extra_keys = [name for name in column.split("+") if name != "coil_id"]
        return f"""
            {select_clause}, second_value: {extra_keys[0] if extra_keys else "NULL::VARCHAR"}, record_count: count(*)
            FROM {relation} WHERE {"true" if extra_keys else "coil_id IS NOT NULL"}
            GROUP BY ALL HAVING count(*) > 1"""
    return f"""
        {select_clause}, bad_value: {"NULL" if rule_type == "not_null" else column}::DECIMAL(18, 6)
        FROM {relation} WHERE {_VIOLATION_PREDICATES[rule_type].format(column)}"""


QUALITY_REPORT = f"WITH {TESTED_RELATIONS} " + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{rule}' AS rule,
               violations: count(*), passed: count(*) = 0
        FROM ({_build_violations_query(relation, rule)})""" for relation, rule in _RULES
)

DUPLICATE_KEY_VIOLATIONS = f"WITH {TESTED_RELATIONS} " + " UNION ALL ".join(
    _build_violations_query(relation, rule)
    for relation, rule in _RULES
    if rule.startswith("unique")
)

ROW_RULE_VIOLATIONS = f"WITH {TESTED_RELATIONS} " + " UNION ALL ".join(
    _build_violations_query(relation, rule)
    for relation, rule in _RULES + _CROSS_SECTION_RULES
    if not rule.startswith("unique")
)

PLAN_HISTORY = """
    WITH revisions AS (
        SELECT coil_id: c_coilid, valid_from: gt_historykeytm, grade_name: c_gradename,
               thickness_target: f_fmdelthktarg, width_target: f_fmdelwidtarg,
               routing_code: i_routingcode
        FROM r_pdi
        WHERE c_coilid IS NOT NULL AND gt_historykeytm IS NOT NULL
          AND b_errordata IS DISTINCT FROM 1
        QUALIFY row_number() OVER (
            PARTITION BY coil_id, valid_from
            ORDER BY grade_name DESC NULLS LAST, thickness_target DESC NULLS LAST,
                     width_target DESC NULLS LAST, routing_code DESC NULLS LAST) = 1
    ), changes AS (
        FROM revisions
        QUALIFY (grade_name, thickness_target, width_target, routing_code) IS DISTINCT FROM
            lag((grade_name, thickness_target, width_target, routing_code))
                OVER (PARTITION BY coil_id ORDER BY valid_from)
    )
    SELECT coil_id, version_no: (row_number() OVER timeline)::INT, grade_name, thickness_target,
           width_target, routing_code, valid_from, valid_to: lead(valid_from) OVER timeline
    FROM changes WINDOW timeline AS (PARTITION BY coil_id ORDER BY valid_from)
"""

REMAKE_LINEAGE = f"""
    WITH RECURSIVE links AS (
        SELECT coil_id: c_coilid, parent: nullif(c_plancoilid, c_coilid) FROM {LATEST_PLANS}
    ), roots AS (
        SELECT coil_id FROM links WHERE parent IS NULL
        UNION SELECT parent FROM links WHERE parent NOT IN (SELECT coil_id FROM links)
    ), descendants AS (
        SELECT coil_id, root_coil_id: coil_id, 0 AS depth FROM roots
        UNION ALL
        SELECT links.coil_id, root_coil_id, depth + 1
        FROM descendants JOIN links ON links.parent = descendants.coil_id
    )
    SELECT coil_id, root_coil_id, depth,
           family_size: if(root_coil_id IS NULL, NULL, count(*) OVER (PARTITION BY root_coil_id)),
           in_loop: root_coil_id IS NULL
    FROM links LEFT JOIN descendants USING (coil_id)
"""
