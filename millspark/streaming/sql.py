"""DuckDB batch queries that compute each stream's expected final output for the tests."""

from millspark.signals.sql import FINITE_READINGS, LIMIT_SIDE, READINGS, STATISTICS
from millspark.warehouse.sql import LATEST_CONVERSION, null_if_epoch, positive, seconds

# The next two queries omit `updated_at` because it is a wall-clock timestamp.
INGESTED_MINUTES = f"SELECT {STATISTICS} FROM {READINGS} GROUP BY ALL"

INGESTED_SIGNAL_FACT = f"""
    SELECT device_id, signal_id, event_time_minute, max_value, min_value, avg_value, record_count,
           unit, line_id, station, is_mapped: sensors.device_id IS NOT NULL, latest_batch_id
    FROM ({INGESTED_MINUTES}) LEFT JOIN signal_catalog sensors USING (device_id, signal_id)
"""

# The replay runs in `batch_id` order, so deduplication keeps the row from the earliest batch.
DISTINCT_READINGS = f"""
    SELECT device_id, signal_id, event_timestamp, value, min(r.batch_id) AS batch_id
    FROM {READINGS} r GROUP BY ALL
"""

SLIDING_STATISTICS = f"""
    SELECT device_id, signal_id, window_start, window_end: window_start + to_minutes(15),
           reading_count: count(*), min_value: min(value), max_value: max(value),
           avg_value: avg(value)
    FROM (
        SELECT *, window_start:
            time_bucket(to_minutes(5), event_timestamp) - to_minutes(unnest([0, 5, 10]))
        FROM {FINITE_READINGS})
    GROUP BY ALL
"""

DEVICE_SESSIONS = """
    WITH marked AS (
        SELECT *,
               opens: if(event_timestamp <= lag(event_timestamp) OVER device + to_minutes(2), 0, 1)
        FROM signals WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
        WINDOW device AS (PARTITION BY device_id ORDER BY event_timestamp)
    )
    SELECT device_id, session_start: min(event_timestamp), session_end: max(event_timestamp),
           reading_count: count(*), signal_count: count(DISTINCT signal_id)
    FROM (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS session
          FROM marked)
    GROUP BY device_id, session
"""

LATEST_VALUES = f"""
    WITH latest AS (
        FROM {FINITE_READINGS} WHERE event_timestamp <= '2024-03-04 00:00:00'
        QUALIFY row_number() OVER (
            PARTITION BY device_id, signal_id
            ORDER BY event_timestamp DESC, batch_id DESC NULLS LAST, value DESC) = 1
    )
    SELECT device_id, signal_id, unit, latest_timestamp: event_timestamp, latest_value: value,
           freshness: CASE WHEN event_timestamp IS NULL THEN 'never'
                           WHEN event_timestamp < '2024-03-03 23:45:00' THEN 'stale' ELSE 'live' END
    FROM signal_catalog LEFT JOIN latest USING (device_id, signal_id)
"""

LIMIT_ALARMS = f"""
    SELECT device_id, signal_id, event_time_minute, breach_count: count(DISTINCT event_timestamp),
           first_breach_at: min(event_timestamp), min_value: min(value), max_value: max(value)
    FROM {FINITE_READINGS} JOIN signal_catalog USING (device_id, signal_id)
    WHERE {LIMIT_SIDE} IS NOT NULL GROUP BY ALL HAVING breach_count >= 3
"""

MATCHED_COILS = f"""
    SELECT coil_id: c.c_coilid, recorded_at: c.gt_historykeytm, tracked_at: t.gt_historykeytm,
           attribution_time: coalesce({null_if_epoch("gt_ejecttm")}, gt_fceextracttm + to_minutes(35)),
           duration_seconds: {seconds("gt_fceextracttm", null_if_epoch("gt_dczdotm"))}
    FROM r_cnvact c LEFT JOIN r_trkact t ON c.c_coilid = t.c_coilid
     AND abs(epoch_us(t.gt_historykeytm) - epoch_us(c.gt_historykeytm)) <= 3600000000
    WHERE c.c_coilid IS NOT NULL AND c.gt_historykeytm IS NOT NULL
"""

HOURLY_OUTPUT = f"""
    SELECT date_trunc('hour', {null_if_epoch("gt_ejecttm")}) AS hour,
           completed_count: count(*) FILTER (b_isrejected IS DISTINCT FROM 1),
           rejected_count: count(*) FILTER (b_isrejected = 1),
           completed_weight: sum(if(
               b_isrejected = 1, 0,
               coalesce({positive("f_coilactwt")}, {positive("f_coilcalwt")}, 0)))
    FROM {LATEST_CONVERSION} GROUP BY ALL
"""
