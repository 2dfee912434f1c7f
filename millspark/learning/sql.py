"""DuckDB reference queries for tests: the rows each model scores, and the closed-form model."""

from millspark.signals.sql import COIL_SIGNAL_FEATURES, MINUTE_MEANS
from millspark.warehouse.sql import (
    LATEST_CONVERSION,
    LATEST_TRACKING,
    positive,
    seconds,
)

COILS_TO_SCORE_FOR_RISK = f"""
    SELECT coil_id: c_coilid, is_rejected: b_isrejected = 1 FROM {LATEST_CONVERSION}
    WHERE b_isrejected IN (0, 1) AND gt_historykeytm >= '2024-02-26'
"""

COILS_TO_SCORE_FOR_DURATION = f"""
    SELECT coil_id: c_coilid, actual_seconds: if(duration > 0 AND duration <= 7200, duration, NULL)
    FROM (SELECT *, duration: {seconds("gt_fceextracttm", "gt_dczdotm")} FROM {LATEST_TRACKING})
    WHERE gt_fceextracttm >= '2024-02-26'
"""

COILS_TO_SCORE_FOR_THICKNESS = f"""
    SELECT coil_id: c_coilid, target_thickness: {positive("f_fmdelthktarg")},
           measured_thickness: {positive("f_fmdelthkave")}
    FROM {LATEST_CONVERSION}
    WHERE gt_historykeytm >= '2024-03-01' AND target_thickness IS NOT NULL
      AND c_coilid IN (SELECT features.coil_id FROM ({COIL_SIGNAL_FEATURES}) features)
"""

MINUTES_TO_FORECAST = f"""
    SELECT device_id, signal_id, event_time_minute, actual_value: avg_value,
           previous_value: lag(avg_value) OVER series
    FROM {MINUTE_MEANS}
    WINDOW series AS (PARTITION BY device_id, signal_id ORDER BY event_time_minute)
    QUALIFY event_time_minute >= '2024-03-01'
        AND count(*) OVER (series RANGE INTERVAL 5 MINUTES PRECEDING) = 6
"""

_POINTS = f"""(
    SELECT device_id, event_time_minute, x: t.avg_value, y: p.avg_value
    FROM {MINUTE_MEANS} t JOIN {MINUTE_MEANS} p USING (device_id, event_time_minute)
    WHERE t.signal_id = 'temperature' AND p.signal_id = 'pressure'
)"""

# Clustering input rows and features only; the cluster assignments depend on the estimator.
STANDARDIZED_POINTS = f"""
    SELECT device_id, event_time_minute,
           temperature_z: if(stddev_pop(x) OVER device < 1e-6, 0,
                             (x - avg(x) OVER device) / stddev_pop(x) OVER device),
           pressure_z: if(stddev_pop(y) OVER device < 1e-6, 0,
                          (y - avg(y) OVER device) / stddev_pop(y) OVER device)
    FROM {_POINTS} WINDOW device AS (PARTITION BY device_id) QUALIFY count(*) OVER device >= 10
"""

DEVICE_ANOMALY_SCORES = f"""
    WITH fits AS (
        SELECT device_id, mean_x: avg(x), mean_y: avg(y),
               xx: var_samp(x), yy: var_samp(y), xy: covar_samp(x, y)
        FROM {_POINTS} GROUP BY ALL
        HAVING count(*) >= 20 AND sqrt(least(xx, yy)) >= 1e-6 AND pow(corr(x, y), 2) <= 0.999
    )
    SELECT device_id, event_time_minute,
           score: (yy * pow(x - mean_x, 2) - 2 * xy * (x - mean_x) * (y - mean_y)
                   + xx * pow(y - mean_y, 2)) / (xx * yy - xy * xy),
           is_anomaly: score > 9.21
    FROM {_POINTS} JOIN fits USING (device_id)
"""
