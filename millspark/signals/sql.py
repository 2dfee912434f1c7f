"""DuckDB reference queries that the tests use to validate the signal analyses."""

from millspark.warehouse.sql import (
    LATEST_PLANS,
    LATEST_TRACKING,
    WORKED_SHIFTS,
    seconds,
    build_station_visits_query,
)

READINGS = """(
    SELECT *, event_time_minute: date_trunc('minute', event_timestamp) FROM signals
    WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""

FINITE_READINGS = f"(FROM {READINGS} WHERE isfinite(value))"

NULLIFIED_READINGS = (
    f"(SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM {READINGS})"
)

ARRIVED_READINGS = f"""(
    FROM {READINGS}
    LEFT JOIN (SELECT batch_id, arrived_at: min(file_modified_at) FROM lake_files GROUP BY ALL)
    USING (batch_id)
)"""

FIRST_RUN = "date_trunc('minute', arrived_at - to_microseconds(1)) + to_minutes(1)"

IS_LATEST_READING = """
    row_number() OVER (
        PARTITION BY device_id, signal_id, event_timestamp
        ORDER BY batch_id DESC NULLS LAST, value DESC NULLS LAST) = 1
"""

POINTS = f"(FROM {FINITE_READINGS} QUALIFY {IS_LATEST_READING})"

MINUTE_MEANS = f"""(
    SELECT device_id, signal_id, event_time_minute, avg_value: avg(value)
    FROM {FINITE_READINGS} GROUP BY ALL
)"""

LIMIT_SIDE = """
    CASE WHEN isfinite(high_limit) AND value > high_limit THEN 'high'
         WHEN isfinite(low_limit) AND value < low_limit THEN 'low' END
"""

_SERIES_WINDOW = "(PARTITION BY device_id, signal_id ORDER BY event_timestamp)"

STATISTICS = """
    device_id, signal_id, event_time_minute,
    max_value: max(value), min_value: min(value), avg_value: avg(value),
    record_count: count(*)::INT, first_event_timestamp: min(event_timestamp),
    last_event_timestamp: max(event_timestamp), latest_batch_id: max(batch_id)
"""

MINUTE_STATISTICS = f"""
    SELECT {STATISTICS}, updated_at: TIMESTAMP '2024-03-05 00:00:00', value_count: count(value)
    FROM {READINGS} GROUP BY ALL
"""

READINGS_BESIDE_FAILED_BATCHES = f"""
    SELECT * EXCLUDE (event_time_minute) FROM {READINGS}
    QUALIFY bool_or(batch_id IN (SELECT batch_id FROM file_manifest WHERE status = 'failed'))
        OVER (PARTITION BY device_id, signal_id, event_time_minute)
"""

DETECT_FILES = """
    SELECT f.source_file, f.file_size, f.file_modified_at, f.batch_id,
           reason: CASE
               WHEN m.source_file IS NULL THEN 'new'
               WHEN f.file_size IS DISTINCT FROM m.file_size OR f.file_hash <> m.file_hash
                 OR f.file_modified_at IS DISTINCT FROM m.file_modified_at THEN 'changed'
               WHEN m.status IS NULL OR m.status NOT IN ('loaded', 'skipped') THEN 'retry' END,
           previous_status: m.status
    FROM lake_files f LEFT JOIN file_manifest m ON f.source_file = m.source_file
    WHERE reason IS NOT NULL
"""

DEVICE_MINUTE_PIVOT = f"""
    SELECT device AS device_id, event_time_minute,
           temperature: avg(value) FILTER (signal = 'temperature'),
           pressure: avg(value) FILTER (signal = 'pressure'),
           vibration: avg(value) FILTER (signal = 'vibration'),
           tension: avg(value) FILTER (signal = 'tension'),
           reading_count: count(*)
    FROM (SELECT device: lower(trim(device_id, ' ')), signal: lower(trim(signal_id, ' ')), *
          FROM {FINITE_READINGS})
    GROUP BY ALL
"""

SIGNAL_GAP_FILL = f"""
    WITH gaps AS (
        SELECT *, next_value: lead(avg_value) OVER grid,
               steps: date_diff('minute', event_time_minute, lead(event_time_minute) OVER grid)
        FROM {MINUTE_MEANS}
        WINDOW grid AS (PARTITION BY device_id, signal_id ORDER BY event_time_minute)
    )
    SELECT device_id, signal_id, event_time_minute, avg_value, is_filled: false FROM gaps
    UNION ALL
    SELECT device_id, signal_id, event_time_minute + to_minutes(step),
           (avg_value * (steps - step) + next_value * step) / steps, true
    FROM gaps JOIN range(1, 6) missing(step) ON step < steps WHERE steps <= 6
"""

ALIGN_SIGNALS_ASOF = f"""
    WITH points AS MATERIALIZED {POINTS}
    SELECT t.device_id, t.event_timestamp, temperature: t.value,
           pressure: if(p.event_timestamp >= t.event_timestamp - to_seconds(30), p.value, NULL),
           pressure_timestamp: if(pressure IS NULL, NULL, p.event_timestamp)
    FROM (FROM points WHERE signal_id = 'temperature') t
    ASOF LEFT JOIN (FROM points WHERE signal_id = 'pressure') p
      ON t.device_id = p.device_id AND t.event_timestamp >= p.event_timestamp
"""

SIGNAL_SHIFT_SUMMARY = f"""
    WITH holds AS (
        SELECT *, held_until: least(
            lead(event_timestamp) OVER {_SERIES_WINDOW}, event_timestamp + to_seconds(60))
        FROM {POINTS}
    ), shares AS (
        SELECT *, since: greatest(event_timestamp, shift_start),
               until: least(held_until, shift_end), held: {seconds("since", "until")}
        FROM holds JOIN {WORKED_SHIFTS} ON event_timestamp < shift_end AND held_until > shift_start
    )
    SELECT device_id, signal_id, shift_id, shift_start, shift_end,
           covered_seconds: sum(held)::DECIMAL(18, 6), weighted_mean: sum(value * held) / sum(held)
    FROM shares GROUP BY ALL
"""


def _find_runs_sql(points_sql: str, state_col: str) -> str:
    return f"""(
        SELECT *, run: sum(opens) OVER {_SERIES_WINDOW}
        FROM (
            SELECT *, opens: if(
                lag({state_col}) OVER series = {state_col}
                AND event_timestamp <= lag(event_timestamp) OVER series + to_seconds(60), 0, 1)
            FROM {points_sql} WINDOW series AS {_SERIES_WINDOW})
    )"""


_POINTS_WITH_LIMIT_SIDE = f"""(
    SELECT *, side: {LIMIT_SIDE} FROM {POINTS} JOIN signal_catalog USING (device_id, signal_id)
)"""

LIMIT_EXCURSIONS = f"""
    SELECT device_id, signal_id, side, started_at: min(event_timestamp),
           ended_at: max(event_timestamp), point_count: count(*),
           worst_value: if(side = 'high', max(value), min(value))
    FROM {_find_runs_sql(_POINTS_WITH_LIMIT_SIDE, "side")}
    WHERE side IS NOT NULL GROUP BY device_id, signal_id, side, run
"""

STUCK_SENSORS = f"""
    SELECT device_id, signal_id, started_at: min(event_timestamp), ended_at: max(event_timestamp),
           point_count: count(*), stuck_value: min(value)
    FROM {_find_runs_sql(POINTS, "value")} GROUP BY device_id, signal_id, run
    HAVING point_count >= 5 AND ended_at >= started_at + to_seconds(120)
"""

ROLLING_ANOMALIES = f"""
    SELECT device_id, signal_id, event_timestamp, value,
           baseline_count: count(*) OVER baseline,
           baseline_mean: avg(value) OVER baseline,
           z_score: (value - avg(value) OVER baseline) / stddev_samp(value) OVER baseline
    FROM {POINTS}
    WINDOW baseline AS (
        PARTITION BY device_id, signal_id ORDER BY event_time_minute
        RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY baseline_count >= 20 AND abs(z_score) > 4
        AND min(value) OVER baseline < max(value) OVER baseline
"""

DOMINANT_CYCLE = f"""
    WITH terms AS (
        SELECT *, angle: 2 * pi() * (epoch_us(event_timestamp) % (period_seconds * 1000000))
                         / (period_seconds * 1000000)
        FROM (
            SELECT *, deviation: value - avg(value) OVER (PARTITION BY device_id, signal_id),
                   period_seconds: unnest([45, 60, 80, 100, 120, 150, 200, 240, 300, 400, 600])
            FROM {FINITE_READINGS})
    ), spectrum AS (
        SELECT device_id, signal_id, reading_count: count(*), period_seconds,
               amplitude: 2 / count(*) * sqrt(
                   pow(sum(deviation * cos(angle)), 2) + pow(sum(deviation * sin(angle)), 2))
        FROM terms GROUP BY ALL HAVING count(*) >= 50 AND min(value) < max(value)
    ), strongest AS (
        FROM spectrum
        QUALIFY amplitude >= max(amplitude) OVER (PARTITION BY device_id, signal_id) - 1e-9
    )
    FROM strongest
    QUALIFY row_number() OVER (PARTITION BY device_id, signal_id ORDER BY period_seconds) = 1
"""

_CLIPPING_CTES = ", ".join(f"""pass_{iteration} AS (
        SELECT device_id, signal_id, value, coalesce(p.discarded_in, if(
            abs(value - avg(value) FILTER (p.discarded_in IS NULL) OVER series)
            > 3 * stddev_pop(value) FILTER (p.discarded_in IS NULL) OVER series + 1e-6,
            {iteration}, NULL)) AS discarded_in
        FROM pass_{iteration - 1} p WINDOW series AS (PARTITION BY device_id, signal_id)
    )""" for iteration in range(1, 11))

CLIPPED_BASELINES = f"""
    WITH pass_0 AS (SELECT *, discarded_in: NULL::INT FROM {FINITE_READINGS}), {_CLIPPING_CTES}
    SELECT device_id, signal_id, rounds: coalesce(max(discarded_in), 0),
           kept_count: count(*) - count(discarded_in), discarded_count: count(discarded_in),
           baseline_mean: avg(value) FILTER (discarded_in IS NULL),
           baseline_stddev: stddev_pop(value) FILTER (discarded_in IS NULL)
    FROM pass_10 GROUP BY ALL
"""

SIGNAL_CORRELATION = f"""
    WITH means AS MATERIALIZED (
        FROM {MINUTE_MEANS} JOIN signal_catalog USING (device_id, signal_id))
    SELECT line_id, device_a: a.device_id, signal_a: a.signal_id,
           device_b: b.device_id, signal_b: b.signal_id, shared_minutes: count(*),
           correlation: if(
               max(a.avg_value) - min(a.avg_value) < 1e-6
               OR max(b.avg_value) - min(b.avg_value) < 1e-6,
               NULL, corr(a.avg_value, b.avg_value))
    FROM means a JOIN means b USING (line_id, event_time_minute)
    WHERE (a.device_id, a.signal_id) < (b.device_id, b.signal_id)
    GROUP BY ALL HAVING count(*) >= 20
"""

CORRELATED_SIGNAL_GROUPS = f"""
    WITH RECURSIVE strong AS MATERIALIZED (
        SELECT a: [device_a, signal_a], b: [device_b, signal_b] FROM ({SIGNAL_CORRELATION})
        WHERE abs(round(correlation, 6)) >= 0.5
    ), links AS (
        SELECT a, b FROM strong UNION ALL SELECT b, a FROM strong
    ), reachable AS (
        SELECT series: [device_id, signal_id], member: [device_id, signal_id] FROM signal_catalog
        UNION SELECT series, b FROM reachable JOIN links ON a = member
    )
    SELECT device_id: series[1], signal_id: series[2],
           group_device_id: min(member)[1], group_signal_id: min(member)[2], group_size: count(*),
           link_count: (SELECT count(*) FROM links WHERE a = series)
    FROM reachable GROUP BY series
"""

HEAVY_DEVICES = """
    SELECT device_id, estimated_rows: count(*), total_rows: (sum(count(*)) OVER ())::BIGINT
    FROM signals WHERE device_id IS NOT NULL GROUP BY device_id
    QUALIFY estimated_rows * 200 >= total_rows
"""

_COIL_READINGS = f"""(
    SELECT coil_id: c_coilid, device_id, signal_id, visits.station, value
    FROM {FINITE_READINGS} JOIN signal_catalog sensors USING (device_id, signal_id)
    JOIN {build_station_visits_query(LATEST_TRACKING)} visits
      ON c_lineid = line_id AND visits.station = sensors.station
     AND on_at <= event_timestamp AND event_timestamp < off_at
)"""

COIL_SIGNAL_FEATURES = f"""
    SELECT coil_id, device_id, signal_id, station, reading_count: count(*),
           min_value: min(value), max_value: max(value), avg_value: avg(value)
    FROM {_COIL_READINGS} GROUP BY ALL
"""

TEMPERATURE_COMPLIANCE = f"""
    WITH measured AS (
        SELECT coil_id, reading_count: count(*), mean_temperature: avg(value) FROM {_COIL_READINGS}
        WHERE station = 'r1_dt' AND signal_id = 'temperature' GROUP BY ALL
    )
    SELECT measured.*,
           lower_limit: if(isfinite(f_rmdeltemptarg) AND isfinite(f_rmdeltemptolneg),
                           f_rmdeltemptarg - f_rmdeltemptolneg, NULL),
           upper_limit: if(isfinite(f_rmdeltemptarg) AND isfinite(f_rmdeltemptolpos),
                           f_rmdeltemptarg + f_rmdeltemptolpos, NULL),
           verdict: CASE WHEN lower_limit IS NULL OR upper_limit IS NULL THEN 'no_target'
                         WHEN lower_limit - mean_temperature > 1e-6 THEN 'cold'
                         WHEN mean_temperature - upper_limit > 1e-6 THEN 'hot' ELSE 'ok' END
    FROM measured LEFT JOIN {LATEST_PLANS} ON c_coilid = coil_id
"""
