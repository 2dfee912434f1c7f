"""DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from millspark.warehouse.sql import (
    ATTRIBUTION_TIMESTAMP,
    COIL_FACTS,
    HOURLY_PRODUCTION,
    LATEST_CONVERSION,
    LATEST_PLANS,
    LATEST_TRACKING,
    WORKED_SHIFTS,
    normalize_category,
    null_if_epoch,
    positive,
    seconds,
    build_station_visits_query,
)

_COMPLETIONS = f"(FROM {COIL_FACTS} WHERE NOT rejected)"

SHIFT_PRODUCTION = f"""
    SELECT shift_id, group_name,
           completed_count: count(*) FILTER (NOT rejected),
           rejected_count: count(*) FILTER (rejected),
           completed_weight: (sum(coil_weight) FILTER (NOT rejected))::DECIMAL(22, 4),
           rejected_weight: (sum(coil_weight) FILTER (rejected))::DECIMAL(22, 4),
           reject_rate: rejected_count / count(*),
           tonnes_per_hour: completed_weight * 3.6
               / min({seconds("shift_start_timestamp_utc", "shift_end_timestamp_utc")})
    FROM {COIL_FACTS} GROUP BY shift_id, group_name
"""

PRODUCTION_ROLLUP = f"""
    SELECT rolled_up: grouping(production_date, group_name, thickness_mm)::INT,
           production_date, group_name, thickness_mm, coil_count: count(*),
           coil_weight: sum(c.coil_weight)::DECIMAL(22, 4),
           coil_length: sum(c.coil_length)::DECIMAL(22, 4)
    FROM (SELECT *, production_date: coil_completion_timestamp::DATE,
                 thickness_mm: floor(coil_thickness)::INT FROM {_COMPLETIONS}) c
    GROUP BY CUBE (production_date, group_name, thickness_mm) HAVING count(*) > 0
"""

HOURLY_TREND = f"""
    WITH dense AS (
        SELECT hour, coils: coalesce(coil_count, 0), weight: coalesce(coil_weight, 0)
        FROM range(TIMESTAMP '2024-01-29', TIMESTAMP '2024-03-04', to_hours(1)) grid(hour)
        LEFT JOIN ({HOURLY_PRODUCTION}) USING (hour)
    )
    SELECT hour, coil_count: coils, coil_weight: weight,
           weight_24h: (sum(weight) OVER (ORDER BY hour ROWS 23 PRECEDING))::DECIMAL(22, 4),
           weight_day_to_date:
               (sum(weight) OVER (PARTITION BY hour::DATE ORDER BY hour))::DECIMAL(22, 4),
           weight_week_before: lag(weight, 168) OVER (ORDER BY hour)
    FROM dense QUALIFY hour >= '2024-02-05'
"""

BASE_SHIFT = f"SELECT hour, shift_id, group_name FROM ({HOURLY_PRODUCTION}) WHERE hour IS NOT NULL"

BASE_SHIFT_SPILLOVER = f"""
    SELECT report.hour, base_shift_id: report.shift_id, actual_shift_id: c.shift_id,
           count(*) AS coil_count, sum(c.coil_weight)::DECIMAL(22, 4) AS coil_weight
    FROM {_COMPLETIONS} c
    JOIN ({HOURLY_PRODUCTION}) report ON report.hour = date_trunc('hour', coil_completion_timestamp)
    WHERE report.shift_id IS DISTINCT FROM c.shift_id GROUP BY ALL
"""

SLOWEST_COILS = f"""
    WITH coils AS (
        SELECT shift_id, coil_id, duration_seconds: max(coil_completion_duration)
        FROM {_COMPLETIONS}
        WHERE coil_id IS NOT NULL AND shift_key IS NOT NULL
          AND coil_completion_duration > 0 AND coil_completion_duration <= 86400
        GROUP BY ALL
    )
    SELECT shift_id,
           place: (row_number() OVER (
               PARTITION BY shift_id ORDER BY duration_seconds DESC, coil_id))::INT,
           coil_id, duration_seconds,
           seconds_over_standard: (duration_seconds - 2100)::DECIMAL(18, 6)
    FROM coils QUALIFY place <= 5
"""

LINE_STOPPAGES = f"""
    WITH arrivals AS (
        SELECT line_id: c_lineid, coiled_at: gt_dczputm, coil: min(c_coilid) FROM r_trkact
        WHERE c_lineid IS NOT NULL AND {null_if_epoch("gt_dczputm")} IS NOT NULL GROUP BY ALL
    )
    SELECT line_id, stopped_at: lag(coiled_at) OVER line, resumed_at: coiled_at,
           gap_seconds: {seconds("stopped_at", "resumed_at")},
           coil_before: lag(coil) OVER line, coil_after: coil
    FROM arrivals WINDOW line AS (PARTITION BY line_id ORDER BY coiled_at) QUALIFY gap_seconds > 600
"""

WORK_IN_PROGRESS = f"""
    WITH spans AS (
        SELECT c_coilid, line_id: c_lineid, entered: {null_if_epoch("gt_fceextracttm")},
               exited: {null_if_epoch("gt_dczdotm")}
        FROM {LATEST_TRACKING}
        WHERE c_lineid IS NOT NULL AND entered < exited AND exited <= entered + to_hours(24)
    ), stays AS MATERIALIZED (
        SELECT c_coilid, line_id, hour, since: greatest(entered, hour),
               until: least(exited, hour + to_hours(1))
        FROM (SELECT *, unnest(range(date_trunc('hour', entered), exited, to_hours(1))) AS hour
              FROM spans)
    )
    SELECT line_id, hour, coil_count: count(*),
           peak_coils: max((
               SELECT count(*) FROM stays other
               WHERE other.line_id = own.line_id AND other.hour = own.hour
                 AND other.since <= own.since AND own.since < other.until)),
           mean_coils: sum({seconds("since", "until")}) / 3600
    FROM stays own GROUP BY line_id, hour
"""

STATION_UTILIZATION = f"""
    WITH days AS (
        SELECT c_lineid, station, on_at, off_at,
               midnight: unnest(range(on_at::DATE::TIMESTAMP, off_at, to_days(1)))
        FROM {build_station_visits_query("r_trkact")}
        WHERE c_lineid IS NOT NULL AND on_at < off_at AND off_at <= on_at + to_hours(24)
    ), moves AS (
        SELECT c_lineid, station, midnight, change: unnest([1, -1]),
               moment: unnest([greatest(on_at, midnight), least(off_at, midnight + to_days(1))])
        FROM days
    ), levels AS (
        SELECT *, occupants: sum(change) OVER timeline, until: lead(moment) OVER timeline FROM moves
        WINDOW timeline AS (PARTITION BY c_lineid, station, midnight ORDER BY moment)
    ), busy AS (
        SELECT line_id: c_lineid, station, production_date: midnight::DATE,
               busy_seconds: sum({seconds("moment", "until")})::DECIMAL(18, 6)
        FROM levels WHERE occupants > 0 GROUP BY ALL
    )
    SELECT *, utilization: busy_seconds / 86400,
           is_bottleneck:
               busy_seconds = max(busy_seconds) OVER (PARTITION BY line_id, production_date)
    FROM busy
"""

ROLLING_CAMPAIGNS = f"""
    WITH coils AS (
        SELECT c_coilid, line_id: c_lineid, coiled_at: gt_dczputm,
               grade: {normalize_category("c_gradename")}, width_target: f_fmdelwidtarg
        FROM {LATEST_TRACKING} JOIN {LATEST_PLANS} USING (c_coilid)
        WHERE c_lineid IS NOT NULL AND {null_if_epoch("gt_dczputm")} IS NOT NULL
    ), marked AS (
        SELECT *, opens: (grade, width_target) IS DISTINCT FROM
            lag((grade, width_target)) OVER (PARTITION BY line_id ORDER BY coiled_at, c_coilid)
        FROM coils
    ), campaigns AS (
        SELECT line_id, campaign_no, grade, width_target,
               started_at: min(coiled_at), ended_at: max(coiled_at), coil_count: count(*)
        FROM (SELECT *, campaign_no:
                  (sum(opens::INT) OVER (PARTITION BY line_id ORDER BY coiled_at, c_coilid))::INT
              FROM marked)
        GROUP BY ALL
    )
    SELECT *, changeover_seconds: {seconds("lag(ended_at) OVER line", "started_at")}
    FROM campaigns WINDOW line AS (PARTITION BY line_id ORDER BY campaign_no)
"""

LINE_EFFECTIVENESS = f"""
    WITH cycles AS (
        SELECT line_id: c_lineid, coiled_at: gt_dczputm, b_isrejected,
               next_at: lead(gt_dczputm) OVER (PARTITION BY c_lineid ORDER BY gt_dczputm)
        FROM {LATEST_TRACKING} LEFT JOIN {LATEST_CONVERSION} USING (c_coilid)
        WHERE c_lineid IS NOT NULL AND {null_if_epoch("gt_dczputm")} IS NOT NULL
    ), line_shifts AS (
        SELECT line_id, shift_id, shift_start, shift_end
        FROM (SELECT line_id, since: min(coiled_at), until: max(coiled_at) FROM cycles GROUP BY ALL)
        JOIN {WORKED_SHIFTS} ON since < shift_end AND shift_start <= until
        WHERE shift_start < shift_end
    )
    SELECT s.line_id, shift_id, shift_start, shift_end, coil_count: count(coiled_at),
           rejected_count: count(*) FILTER (b_isrejected = 1),
           running_seconds: coalesce(sum(
               {seconds("coiled_at", "least(next_at, coiled_at + to_minutes(10), shift_end)")}
           ), 0)::DECIMAL(18, 6),
           availability: running_seconds / {seconds("shift_start", "shift_end")},
           performance: coil_count * 165 / nullif(running_seconds, 0),
           quality: 1 - rejected_count / nullif(coil_count, 0),
           effectiveness: coalesce(availability * performance * quality, 0)
    FROM line_shifts s
    LEFT JOIN cycles c
        ON c.line_id = s.line_id AND shift_start <= coiled_at AND coiled_at < shift_end
    GROUP BY s.line_id, shift_id, shift_start, shift_end
"""

REJECT_PARETO = f"""
    WITH causes AS (
        SELECT reject_area: {normalize_category("c_rejectarea")},
               reason_code: {normalize_category("c_rejectreasoncode")},
               coil_count: count(*), rejected_weight: coalesce(sum({positive("f_coilactwt")}), 0)
        FROM {LATEST_CONVERSION} WHERE b_isrejected = 1 GROUP BY ALL
    )
    SELECT *, place: (row_number() OVER ranking)::INT,
           cumulative_share: sum(coil_count) OVER ranking / sum(coil_count) OVER ()
    FROM causes WINDOW ranking AS (ORDER BY coil_count DESC, reject_area, reason_code)
"""

REJECT_NEIGHBOURS = f"""
    WITH coils AS MATERIALIZED (
        SELECT coil_id: c_coilid, line_id: c_lineid, coiled_at: {null_if_epoch("gt_dczputm")},
               rejected: b_isrejected IS NOT DISTINCT FROM 1,
               inspected: b_inspectcomp IS NOT DISTINCT FROM 1
        FROM {LATEST_CONVERSION} JOIN {LATEST_TRACKING} USING (c_coilid)
    ), pairs AS (
        SELECT good.coil_id, line_id, reject_id: bad.coil_id,
               distance: abs({seconds("good.coiled_at", "bad.coiled_at")})
        FROM coils good JOIN coils bad USING (line_id)
        WHERE NOT good.rejected AND NOT good.inspected AND bad.rejected
          AND abs(epoch_us(good.coiled_at) - epoch_us(bad.coiled_at)) <= 600000000
    )
    SELECT coil_id, line_id, rejected_nearby: count(*),
           nearest_coil_id: first(reject_id ORDER BY distance, reject_id),
           seconds_apart: min(distance)
    FROM pairs GROUP BY ALL
"""

GRADE_YIELD = f"""
    SELECT grade: {normalize_category("c_gradename")},
           week_start: date_trunc('week', c.gt_historykeytm)::DATE,
           coil_count: count(*), rejected_count: count(*) FILTER (b_isrejected = 1),
           slab_weight: sum(f_slabwt), good_weight: sum(if(b_isrejected = 1, 0, weight)),
           yield_ratio: good_weight / slab_weight
    FROM (SELECT *, weight: coalesce({positive("f_coilactwt")}, {positive("f_coilcalwt")})
          FROM {LATEST_CONVERSION}) c
    JOIN {LATEST_PLANS} USING (c_coilid)
    WHERE weight IS NOT NULL AND {positive("f_slabwt")} IS NOT NULL GROUP BY 1, 2
"""

GAUGE_CONTROL_CHART = f"""
    WITH coils AS (
        SELECT line_id: c_lineid, production_date: c.gt_historykeytm::DATE,
               ratio: {positive("f_fmdelthkave")} / {positive("f_fmdelthktarg")}
        FROM {LATEST_CONVERSION} c JOIN {LATEST_TRACKING} USING (c_coilid)
        WHERE production_date IS NOT NULL AND ratio IS NOT NULL
    ), lines AS (
        SELECT line_id, center_line: avg(ratio), spread: stddev_pop(ratio) FROM coils GROUP BY ALL
    ), days AS (
        SELECT line_id, production_date, coil_count: count(*), mean_ratio: avg(ratio)
        FROM coils GROUP BY ALL
    )
    SELECT days.*, center_line,
           lower_limit: center_line - 3 * spread / sqrt(coil_count),
           upper_limit: center_line + 3 * spread / sqrt(coil_count),
           out_of_control: mean_ratio NOT BETWEEN lower_limit - 1e-9 AND upper_limit + 1e-9
    FROM days JOIN lines USING (line_id)
"""

STANDARD_TIME_CHECK = f"""
    SELECT grade: {normalize_category("c_gradename")}, coil_count: count(*),
           p10_seconds: quantile_cont(duration, 0.1), median_seconds: quantile_cont(duration, 0.5),
           p90_seconds: quantile_cont(duration, 0.9),
           share_near_standard: avg((duration BETWEEN 1920 AND 2280)::INT),
           wrong_hour_count: count(*) FILTER (
               date_trunc('hour', gt_fceextracttm + to_minutes(35))
               <> date_trunc('hour', gt_dczdotm))
    FROM (SELECT *, duration: {seconds(null_if_epoch("gt_fceextracttm"), null_if_epoch("gt_dczdotm"))}::DOUBLE
          FROM {LATEST_TRACKING})
    LEFT JOIN {LATEST_PLANS} USING (c_coilid)
    WHERE duration > 0 GROUP BY 1
"""

PROXY_ATTRIBUTION_RISK = f"""
    SELECT shift_id, shift_start, shift_end, coil_count: count(*),
           proxy_count: count(*) - count(eject_timestamp_utc),
           checked_count: count(proxy) FILTER (eject_timestamp_utc IS NOT NULL),
           misplaced_count: count(*) FILTER (proxy < shift_start OR proxy >= shift_end),
           expected_misplaced: proxy_count * misplaced_count / nullif(checked_count, 0)
    FROM (SELECT *, proxy: {null_if_epoch("fce_extract_timestamp_utc")} + to_minutes(35)
          FROM ({ATTRIBUTION_TIMESTAMP}))
    JOIN {WORKED_SHIFTS} ON shift_start <= shift_attribution_timestamp_utc
                        AND shift_attribution_timestamp_utc < shift_end
    GROUP BY shift_id, shift_start, shift_end
"""

WEIGHT_CALIBRATION = f"""
    WITH coils AS (
        SELECT line_id: c_lineid, dc_no: c.i_dcno, x: f_coilcalwt, y: f_coilactwt
        FROM {LATEST_CONVERSION} c JOIN {LATEST_TRACKING} USING (c_coilid)
        WHERE line_id IS NOT NULL AND dc_no IS NOT NULL
          AND isfinite(x) AND isfinite(y) AND x >= 1 AND y >= 1
    ), fits AS (
        SELECT line_id, dc_no, slope: regr_slope(y, x), intercept: regr_intercept(y, x)
        FROM coils GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT x) > 1
    )
    SELECT line_id, dc_no, coil_count: count(*), slope, intercept,
           rmse: sqrt(avg(pow(y - intercept - slope * x, 2))), weight_ratio: sum(y) / sum(x)
    FROM coils LEFT JOIN fits USING (line_id, dc_no) GROUP BY ALL
"""
