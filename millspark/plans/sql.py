"""DuckDB reference queries that give the expected output of the table-writing jobs in tests."""

from millspark.signals.sql import (
    ARRIVED_READINGS,
    NULLIFIED_READINGS,
    DETECT_FILES,
    FIRST_RUN,
    IS_LATEST_READING,
    READINGS,
    STATISTICS,
)
from millspark.warehouse.sql import (
    ATTRIBUTED_COILS,
    FIRST_SHIFT_DIMENSION,
    HOURLY_PRODUCTION,
    LATEST_CONVERSION,
    STAGED_SHIFT_COLUMNS,
    TESTED_RELATIONS,
    build_hourly_report_query,
)

SHIFT_HISTORY = f"""
    WITH clear AS (
        FROM (SELECT DISTINCT * FROM shift_extracts WHERE c_shiftcode IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY extracted_at, c_shiftcode) = 1
    ), states AS (
        SELECT extracted_at, shift: struct_pack(*COLUMNS(* EXCLUDE (extracted_at)))
        FROM (SELECT extracted_at, {STAGED_SHIFT_COLUMNS} FROM clear)
    ), changes AS (
        FROM states QUALIFY shift IS DISTINCT FROM
            lag(shift) OVER (PARTITION BY shift.shift_id ORDER BY extracted_at)
    )
    SELECT shift.*,
           scd_id: md5(shift.shift_id || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S')),
           updated_at: extracted_at, valid_from: extracted_at,
           valid_to: lead(extracted_at) OVER (PARTITION BY shift.shift_id ORDER BY extracted_at)
    FROM changes
"""

SHIFT_DIMENSION = f"""
    SELECT shift_key: md5(shift_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')
                          || rtrim(strftime(valid_from, '.%f'), '0.')), *
    FROM ({SHIFT_HISTORY})
"""

LOOKUP_SHIFT_KEY = f"""
    WITH versions AS MATERIALIZED ({SHIFT_DIMENSION})
    SELECT coil_id, c_shiftcode AS shift_id, attribution_time: made_at,
           current_key: latest.shift_key, current_group: latest.group_name,
           key_then: earlier.shift_key, group_then: earlier.group_name
    FROM {ATTRIBUTED_COILS}
    LEFT JOIN versions latest ON latest.shift_id = c_shiftcode AND latest.valid_to IS NULL
    LEFT JOIN versions earlier ON earlier.shift_id = c_shiftcode
     AND earlier.valid_from <= made_at AND made_at < coalesce(earlier.valid_to, 'infinity')
"""

_RELATION_SOURCES = {
    ("staging", "stg_conversion"): "r_cnvact",
    ("staging", "stg_tracking"): "r_trkact",
    ("staging", "stg_shift"): "r_shift",
    ("intermediate", "int_coil_length"): None,
    ("intermediate", "int_coil_process_duration"): None,
    ("intermediate", "int_shift_attribution_timestamp"): None,
    ("intermediate", "int_coil_shift_attribution"): None,
    ("snapshot", "snap_shift"): FIRST_SHIFT_DIMENSION,
    ("marts", "dim_shift"): FIRST_SHIFT_DIMENSION,
    ("marts", "fact_coil_completion"): None,
    ("marts", "fact_coil_rejection"): None,
    ("aggregates", "agg_hourly_coil_production"): None,
}

WAREHOUSE_INVENTORY = f"WITH {TESTED_RELATIONS} " + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{relation}' AS relation,
               is_stored: '{layer}' IN ('snapshot', 'marts'), row_count: count(*)
        FROM {source_sql or relation}"""
    for (layer, relation), source_sql in _RELATION_SOURCES.items()
)

UNMATCHED_COILS = f"""
    SELECT coil_id, attribution_time: made_at,
           used_proxy: made_at IS NOT NULL AND eject_timestamp_utc IS NULL,
           reason: CASE WHEN made_at IS NULL THEN 'no_time'
                        WHEN gt_starttime IS NULL THEN 'no_shift' ELSE 'unnamed_shift' END
    FROM {ATTRIBUTED_COILS} WHERE c_shiftcode IS NULL
"""

MATCHED_HOURLY_PRODUCTION = f"""
    SELECT counted.hour, report.* EXCLUDE (hour) REPLACE (coalesce(coil_count, 0) AS coil_count),
           completion_rows, rejection_rows, withheld_rows
    FROM (
        SELECT date_trunc('hour', made_at) AS hour,
               completion_rows: count(c_shiftcode) FILTER (is_rejected IS NOT TRUE),
               rejection_rows: count(c_shiftcode) FILTER (is_rejected),
               withheld_rows: count(*) - count(c_shiftcode)
        FROM {ATTRIBUTED_COILS} GROUP BY 1) counted
    LEFT JOIN ({build_hourly_report_query(FIRST_SHIFT_DIMENSION, "coils.shift_id IS NOT NULL")}) report
        ON report.hour IS NOT DISTINCT FROM counted.hour
"""


def _label_changes_sql(
    report_sql: str, previous_report_sql: str, **previous_tables: str
) -> str:
    snapshot_ctes = ", ".join(
        f"old_{name} AS ({query})" for name, query in previous_tables.items()
    )
    override_ctes = ", ".join(
        f"{name} AS (FROM old_{name})" for name in previous_tables
    )
    return f"""
        WITH {snapshot_ctes},
             earlier AS (WITH {override_ctes} SELECT hour, content: old FROM ({previous_report_sql}) old)
        SELECT report.*,
               change_kind: CASE WHEN content IS NULL THEN 'new'
                                 WHEN content IS DISTINCT FROM report THEN 'changed' ELSE 'same' END
        FROM ({report_sql}) report LEFT JOIN earlier ON report.hour IS NOT DISTINCT FROM earlier.hour
    """


def _latest_valid_shifts_sql(extracts_sql: str) -> str:
    return f"""(
        SELECT shift_id: c_shiftcode, group_name: last(c_groupname ORDER BY extracted_at)
        FROM (FROM (SELECT DISTINCT * FROM ({extracts_sql}))
              QUALIFY count(*) OVER (PARTITION BY extracted_at, c_shiftcode) = 1)
        GROUP BY ALL
    )"""


REFRESHED_HOURLY_PRODUCTION = _label_changes_sql(
    HOURLY_PRODUCTION,
    HOURLY_PRODUCTION,
    r_cnvact="FROM r_cnvact WHERE gt_historykeytm < '2024-03-01'",
    r_trkact="FROM r_trkact WHERE gt_historykeytm < '2024-03-01'",
)

_OLD_EXTRACTS = "FROM shift_extracts WHERE extracted_at < '2024-03-01'"
_WITH_CURRENT_ROSTER = (
    f"{_OLD_EXTRACTS} UNION ALL SELECT TIMESTAMP '2024-03-05', * FROM r_shift"
)

RECREDITED_HOURLY_PRODUCTION = _label_changes_sql(
    build_hourly_report_query(_latest_valid_shifts_sql(_WITH_CURRENT_ROSTER)),
    build_hourly_report_query(_latest_valid_shifts_sql(_OLD_EXTRACTS)),
    r_shift=f"""SELECT * EXCLUDE (extracted_at) {_OLD_EXTRACTS}
                QUALIFY extracted_at = max(extracted_at) OVER ()""",
)

CURRENT_COIL_RECORDS = f"""
    SELECT coil_id: c_coilid, recorded_at: gt_historykeytm, eject_time: gt_ejecttm,
           weight_actual: f_coilactwt, rejected_flag: b_isrejected, reject_reason: c_rejectreason
    FROM {LATEST_CONVERSION}
"""

_BUCKET = "device_id, signal_id, event_time_minute"

_EXTREMES = f"{_BUCKET}, max_value: max(value), min_value: min(value), max(r.batch_id) AS batch_id"

MINUTE_EXTREMES = f"SELECT {_EXTREMES} FROM {READINGS} r GROUP BY ALL"

MINUTE_EXTREMES_AFTER_RETRY = f"""
    WITH recomputed AS (
        SELECT {_EXTREMES}, refreshed: true FROM {READINGS} r GROUP BY ALL
        HAVING bool_or(r.batch_id IN (SELECT batch_id FROM file_manifest WHERE status = 'failed'))
    ), loaded AS (
        SELECT {_EXTREMES}, refreshed: false FROM {READINGS} r
        WHERE r.batch_id IN (SELECT batch_id FROM file_manifest WHERE status = 'loaded')
        GROUP BY ALL
    )
    FROM recomputed UNION ALL FROM loaded ANTI JOIN recomputed USING ({_BUCKET})
"""

MINUTE_STATISTICS_AFTER_LOOKBACK = f"""
    SELECT {STATISTICS}, updated_at
    FROM (
        SELECT *, updated_at: if(
            event_time_minute BETWEEN '2024-03-03 23:35:00' AND '2024-03-03 23:50:00',
            TIMESTAMP '2024-03-03 23:50:40', TIMESTAMP '2024-03-03 23:40:00')
        FROM {ARRIVED_READINGS})
    WHERE arrived_at <= updated_at GROUP BY ALL
"""

REPAIRED_MINUTES = f"""
    SELECT {_BUCKET}, stored_count: (count(*) FILTER (seen))::INT, record_count: count(*)::INT,
           stored_avg: avg(value) FILTER (seen), avg_value: avg(value)
    FROM (SELECT *, seen: event_timestamp >= {FIRST_RUN} - to_minutes(15) FROM {ARRIVED_READINGS})
    GROUP BY ALL HAVING stored_count < record_count
"""

CORRECTED_MINUTES = f"""
    SELECT {_BUCKET}, count_before: count(*), min_before: min(value), max_before: max(value),
           count_after: count(*) FILTER (survives), min_after: min(value) FILTER (survives),
           max_after: max(value) FILTER (survives)
    FROM (SELECT *, survives: {IS_LATEST_READING} FROM {NULLIFIED_READINGS})
    GROUP BY ALL HAVING count_after < count_before
"""

SIGNAL_FACT = f"""
    SELECT {_BUCKET}, max_value, min_value, avg_value, record_count, unit, line_id, station,
           is_mapped: sensors.device_id IS NOT NULL
    FROM (SELECT {STATISTICS} FROM {READINGS} GROUP BY ALL)
    LEFT JOIN signal_catalog sensors USING (device_id, signal_id)
"""

SIGNAL_HOUR_DAY_ROLLUP = " UNION ALL ".join(
    f"""SELECT device_id, signal_id, grain: '{grain}',
               period_start: date_trunc('{grain}', event_timestamp)::TIMESTAMP,
               record_count: count(*), minute_count: count(DISTINCT event_time_minute),
               min_value: min(value), max_value: max(value), avg_value: avg(value)
        FROM {NULLIFIED_READINGS} GROUP BY ALL""" for grain in ("hour", "day")
)

EXPORTED_MINUTES = f"SELECT {STATISTICS} FROM {NULLIFIED_READINGS} GROUP BY ALL"

MANIFEST_AFTER_RESUMING = f"""
    WITH pending AS (
        SELECT f.*, first_seen: m.detected_at, run_at: TIMESTAMP '2024-03-05 00:00:00',
               readings: (SELECT count(*) FROM signals WHERE signals.batch_id = f.batch_id)
        FROM lake_files f LEFT JOIN file_manifest m USING (source_file)
        WHERE source_file IN (SELECT source_file FROM ({DETECT_FILES}))
    )
    SELECT source_file, file_size, file_modified_at, file_hash,
           detected_at: coalesce(first_seen, run_at), started_at: run_at,
           loaded_at: if(failed, NULL, run_at), batch_id,
           status: CASE WHEN failed THEN 'failed'
                        WHEN readings = 0 THEN 'skipped' ELSE 'loaded' END,
           row_count: if(failed, NULL, readings), error_message: if(failed, 'unreadable', NULL)
    FROM (SELECT *, failed: readings = 0 AND file_size < 12 FROM pending)
    UNION ALL FROM file_manifest ANTI JOIN pending USING (source_file)
"""

SIGNAL_LAKE_RANGE = """
    SELECT *, dt: event_timestamp::DATE, hour(event_timestamp)::INT AS hour FROM signals
    WHERE event_timestamp >= '2024-02-29 23:55:30' AND event_timestamp < '2024-03-03 23:45:00'
"""
