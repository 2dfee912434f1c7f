"""The audits restated in plain DuckDB SQL, for the tests to compare with."""

from millspark.signals.sql import ARRIVED_READINGS, FIRST_RUN, READINGS
from millspark.sources import schemas
from millspark.warehouse.sql import (
    EPOCH,
    null_if_epoch,
    seconds,
    build_station_visits_query,
)

_IS_PLACEHOLDER = {
    "gt": f"{{}} = {EPOCH}",
    "f": "{} = 0",
    "c": "trim({}, ' ') = ''",
    "b": "{} NOT IN (0, 1)",
    "i": "false",
}
_COIL_TABLES = {
    "r_cnvact": schemas.CONVERSION_SCHEMA,
    "r_trkact": schemas.TRACKING_SCHEMA,
    "r_pdi": schemas.PLANS_SCHEMA,
}

SOURCE_PROFILE = " UNION ALL ".join(
    f"""SELECT table_name: '{table}', column_name: '{column}', row_count: count(*),
               null_count: count(*) - count({column}),
               placeholder_count: count(*) FILTER (
                   {_IS_PLACEHOLDER[schemas.column_prefix(column)].format(column)}),
               distinct_count: count(DISTINCT {column})
        FROM {table}"""
    for table, schema in _COIL_TABLES.items()
    for column in schema.names
)

SOURCE_RECONCILIATION = """
    WITH ids AS MATERIALIZED (
        SELECT coil_id: c_coilid FROM r_pdi
        UNION SELECT c_coilid FROM r_trkact UNION SELECT c_coilid FROM r_cnvact
    )
    FROM (
        SELECT coil_id,
               plan_rows: (SELECT count(*) FROM r_pdi WHERE c_coilid = coil_id),
               tracking_rows: (SELECT count(*) FROM r_trkact WHERE c_coilid = coil_id),
               conversion_rows: (SELECT count(*) FROM r_cnvact WHERE c_coilid = coil_id),
               similar_id: (
                   SELECT min(other.coil_id) FROM ids other
                   WHERE upper(trim(other.coil_id, ' ')) = upper(trim(own.coil_id, ' '))
                     AND other.coil_id <> own.coil_id)
        FROM ids own WHERE coil_id IS NOT NULL)
    WHERE plan_rows = 0 OR tracking_rows <> 1 OR conversion_rows <> 1
"""

_DISTINCT_TRACKING = """(
    SELECT *, record_no: row_number() OVER () FROM (SELECT DISTINCT * FROM r_trkact)
)"""

TRACKING_ORDER_VIOLATIONS = f"""
    WITH visits AS MATERIALIZED (
        SELECT coil_id: c_coilid, station, on_at, off_at,
               previous_on: coalesce(
                   lag(on_at IGNORE NULLS) OVER (PARTITION BY record_no ORDER BY position),
                   {null_if_epoch("gt_fceextracttm")})
        FROM {build_station_visits_query(_DISTINCT_TRACKING)}
    )
    SELECT coil_id, station, 'off_before_on' AS rule, seconds_early: {seconds("off_at", "on_at")}
    FROM visits WHERE off_at < on_at
    UNION ALL
    SELECT coil_id, station, 'out_of_order', {seconds("on_at", "previous_on")}
    FROM visits WHERE on_at < previous_on
"""

ROSTER_COVERAGE = f"""
    WITH shifts AS (FROM r_shift WHERE gt_starttime < gt_endtime),
    levels AS (
        SELECT period_start, shift_count: (
            SELECT count(*) FROM shifts
            WHERE gt_starttime <= period_start AND period_start < gt_endtime)
        FROM (SELECT period_start: gt_starttime FROM shifts UNION SELECT gt_endtime FROM shifts)
    ), stretches AS (
        SELECT *, period_end: lead(period_start) OVER (ORDER BY period_start)
        FROM (FROM levels
              QUALIFY shift_count IS DISTINCT FROM lag(shift_count) OVER (ORDER BY period_start))
    )
    SELECT period_start, period_end, kind: if(shift_count = 0, 'gap', 'overlap'), shift_count,
           coil_count: (
               SELECT count(*) FROM r_cnvact
               WHERE period_start <= gt_ejecttm AND gt_ejecttm < period_end
                 AND gt_ejecttm <> {EPOCH})
    FROM stretches WHERE period_end IS NOT NULL AND shift_count <> 1
"""

LATE_ARRIVALS = f"""
    SELECT device_id, signal_id, reading_count: count(*), unknown_count: count(*) - count(delay),
           late_count: count(*) FILTER (delay > 180),
           beyond_lookback_count: count(*) FILTER (delay > 900), max_delay_seconds: max(delay)
    FROM (SELECT *, delay: {seconds("event_timestamp", "arrived_at")} FROM {ARRIVED_READINGS})
    GROUP BY ALL
"""

DEVICE_CLOCK_FAULTS = f"""
    SELECT device_id, fault: if(error > 0, 'ahead', 'behind'), reading_count: count(*),
           first_arrival: min(arrived_at), last_arrival: max(arrived_at), offset_seconds: max(error)
    FROM (SELECT *, {seconds("arrived_at", "event_timestamp")} AS error FROM {ARRIVED_READINGS})
    WHERE error NOT BETWEEN -7 * 86400 AND 300 GROUP BY ALL
"""

LOOKBACK_TUNING = f"""
    WITH seen AS MATERIALIZED (
        SELECT *, run_at: {FIRST_RUN}
        FROM {ARRIVED_READINGS} WHERE arrived_at IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT lookback_minutes: {minutes}, reading_count: coalesce(sum(readings), 0)::BIGINT,
               missed_readings: coalesce(sum(missed), 0)::BIGINT,
               incomplete_buckets: count(*) FILTER (missed > 0),
               lost_buckets: count(*) FILTER (missed = readings)
        FROM (SELECT readings: count(*),
                     missed: count(*) FILTER (event_timestamp < run_at - to_minutes({minutes}))
              FROM seen GROUP BY device_id, signal_id, event_time_minute)"""
    for minutes in (5, 15, 60, 240)
)

UNMAPPED_SIGNALS = f"""
    SELECT *, reason: CASE
        WHEN EXISTS (
            FROM signal_catalog c
            WHERE lower(trim(c.device_id, ' ')) = lower(trim(u.device_id, ' '))
              AND lower(trim(c.signal_id, ' ')) = lower(trim(u.signal_id, ' '))) THEN 'spelling'
        WHEN device_id IN (SELECT device_id FROM signal_catalog) THEN 'unknown_signal'
        ELSE 'unknown_device' END
    FROM (
        SELECT device_id, signal_id, record_count: count(*),
               minute_count: count(DISTINCT event_time_minute),
               first_minute: min(event_time_minute), last_minute: max(event_time_minute)
        FROM {READINGS} ANTI JOIN signal_catalog USING (device_id, signal_id) GROUP BY ALL) u
"""

MANIFEST_RECONCILIATION = """
    WITH loaded AS MATERIALIZED (
        SELECT source_file, file_hash, recorded_rows: row_count,
               actual_rows: (SELECT count(*) FROM signals WHERE signals.batch_id = m.batch_id)
        FROM file_manifest m WHERE status = 'loaded'
    )
    SELECT source_file, finding: 'count_mismatch', recorded_rows, actual_rows
    FROM loaded WHERE recorded_rows IS DISTINCT FROM actual_rows
    UNION ALL
    SELECT source_file, 'missing_file', recorded_rows, actual_rows
    FROM loaded ANTI JOIN lake_files USING (source_file)
    UNION ALL
    SELECT source_file, 'duplicate_content', recorded_rows, actual_rows FROM loaded own
    SEMI JOIN loaded other
      ON other.file_hash = own.file_hash AND other.source_file < own.source_file
"""

INGESTION_METRICS = f"""
    SELECT date_trunc('hour', detected_at) AS hour, file_count: count(*),
           loaded_count: count(*) FILTER (status = 'loaded'),
           failed_count: count(*) FILTER (status = 'failed'),
           unfinished_count: count(*) FILTER (status IN ('detected', 'processing')),
           rows_loaded: coalesce(sum(row_count) FILTER (status = 'loaded'), 0)::BIGINT,
           overrun_count: count(*) FILTER (
               status = 'loaded' AND loaded_at > started_at + to_seconds(60)),
           p95_latency_seconds:
               list(latency ORDER BY latency NULLS LAST)[(95 * count(latency) + 99) // 100]
    FROM (SELECT *, latency: if(status = 'loaded', {seconds("detected_at", "loaded_at")}, NULL)
          FROM file_manifest)
    GROUP BY 1
"""
