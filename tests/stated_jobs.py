"""Mapping of jobs to the reference SQL that defines their expected results."""

from millspark.audits import ingestion, plant_data
from millspark.audits import sql as audits_sql
from millspark.learning import device_states
from millspark.learning import sql as learning_sql
from millspark.plans import (
    coil_records,
    database_export,
    file_ingestion,
    lake_upkeep,
    mart_refresh,
    minute_tables,
    shift_snapshot,
    warehouse_build,
)
from millspark.plans import sql as plans_sql
from millspark.reports import line_flow, process_control, production, rejects
from millspark.reports import sql as reports_sql
from millspark.signals import (
    anomalies,
    baselines,
    coil_conditions,
    correlation,
    manifest,
    minutes,
    resampling,
    volume,
)
from millspark.signals import sql as signals_sql
from millspark.streaming import live_coils, live_sensors, signal_intake
from millspark.streaming import sql as streaming_sql
from millspark.warehouse import coils, production_plans, quality, staging
from millspark.warehouse import sql as warehouse_sql

REFERENCE_SQL_BY_JOB = {
    staging.run_stage_conversion: warehouse_sql.STAGE_CONVERSION,
    staging.run_stage_tracking: warehouse_sql.STAGE_TRACKING,
    staging.run_stage_shift: warehouse_sql.STAGE_SHIFT,
    staging.run_stage_production_input: warehouse_sql.STAGE_PRODUCTION_INPUT,
    coils.run_coil_length: warehouse_sql.COIL_LENGTH,
    coils.run_process_duration: warehouse_sql.PROCESS_DURATION,
    coils.run_station_durations: warehouse_sql.STATION_DURATIONS,
    coils.run_attribution_timestamp: warehouse_sql.ATTRIBUTION_TIMESTAMP,
    coils.run_attribute_shift: warehouse_sql.ATTRIBUTE_SHIFT,
    coils.run_enrich_coils: warehouse_sql.ENRICHED_COILS,
    quality.run_quality_report: warehouse_sql.QUALITY_REPORT,
    quality.run_duplicate_key_violations: warehouse_sql.DUPLICATE_KEY_VIOLATIONS,
    quality.run_row_rule_violations: warehouse_sql.ROW_RULE_VIOLATIONS,
    production_plans.run_plan_history: warehouse_sql.PLAN_HISTORY,
    production_plans.run_remake_lineage: warehouse_sql.REMAKE_LINEAGE,
    warehouse_build.run_build_warehouse: plans_sql.WAREHOUSE_INVENTORY,
    warehouse_build.run_hourly_production: warehouse_sql.HOURLY_PRODUCTION,
    warehouse_build.run_coil_completions: warehouse_sql.COIL_COMPLETIONS,
    warehouse_build.run_coil_rejections: warehouse_sql.COIL_REJECTIONS,
    warehouse_build.run_split_unmatched: plans_sql.UNMATCHED_COILS,
    warehouse_build.run_build_matched_marts: plans_sql.MATCHED_HOURLY_PRODUCTION,
    shift_snapshot.run_snapshot_shifts: plans_sql.SHIFT_HISTORY,
    shift_snapshot.run_shift_dimension: plans_sql.SHIFT_DIMENSION,
    shift_snapshot.run_lookup_shift_key: plans_sql.LOOKUP_SHIFT_KEY,
    mart_refresh.run_refresh_marts_incrementally: plans_sql.REFRESHED_HOURLY_PRODUCTION,
    mart_refresh.run_refresh_marts_for_roster: plans_sql.RECREDITED_HOURLY_PRODUCTION,
    coil_records.run_upsert_coil_records: plans_sql.CURRENT_COIL_RECORDS,
    minute_tables.run_refresh_minutes: plans_sql.MINUTE_EXTREMES,
    minute_tables.run_refresh_minutes_by_batch: plans_sql.MINUTE_EXTREMES_AFTER_RETRY,
    minute_tables.run_refresh_lookback: plans_sql.MINUTE_STATISTICS_AFTER_LOOKBACK,
    minute_tables.run_repair_minutes: plans_sql.REPAIRED_MINUTES,
    minute_tables.run_apply_corrections: plans_sql.CORRECTED_MINUTES,
    minute_tables.run_map_signals: plans_sql.SIGNAL_FACT,
    minute_tables.run_signal_hour_day_rollup: plans_sql.SIGNAL_HOUR_DAY_ROLLUP,
    file_ingestion.run_ingest_pending_files: plans_sql.MANIFEST_AFTER_RESUMING,
    lake_upkeep.run_read_signal_lake: plans_sql.SIGNAL_LAKE_RANGE,
    database_export.run_export_minutes_to_database: plans_sql.EXPORTED_MINUTES,
    signal_intake.run_stream_deduplicate_readings: streaming_sql.DISTINCT_READINGS,
    live_sensors.run_stream_sliding_statistics: streaming_sql.SLIDING_STATISTICS,
    live_sensors.run_stream_device_sessions: streaming_sql.DEVICE_SESSIONS,
    live_sensors.run_stream_latest_values: streaming_sql.LATEST_VALUES,
    live_sensors.run_stream_limit_alarms: streaming_sql.LIMIT_ALARMS,
    live_coils.run_stream_coil_join: streaming_sql.MATCHED_COILS,
    live_coils.run_stream_hourly_output: streaming_sql.HOURLY_OUTPUT,
    production.run_shift_production: reports_sql.SHIFT_PRODUCTION,
    production.run_production_rollup: reports_sql.PRODUCTION_ROLLUP,
    production.run_hourly_trend: reports_sql.HOURLY_TREND,
    production.run_base_shift: reports_sql.BASE_SHIFT,
    production.run_base_shift_spillover: reports_sql.BASE_SHIFT_SPILLOVER,
    production.run_slowest_coils: reports_sql.SLOWEST_COILS,
    line_flow.run_line_stoppages: reports_sql.LINE_STOPPAGES,
    line_flow.run_work_in_progress: reports_sql.WORK_IN_PROGRESS,
    line_flow.run_station_utilization: reports_sql.STATION_UTILIZATION,
    line_flow.run_rolling_campaigns: reports_sql.ROLLING_CAMPAIGNS,
    line_flow.run_line_effectiveness: reports_sql.LINE_EFFECTIVENESS,
    rejects.run_reject_pareto: reports_sql.REJECT_PARETO,
    rejects.run_reject_neighbours: reports_sql.REJECT_NEIGHBOURS,
    process_control.run_grade_yield: reports_sql.GRADE_YIELD,
    process_control.run_gauge_control_chart: reports_sql.GAUGE_CONTROL_CHART,
    process_control.run_standard_time_check: reports_sql.STANDARD_TIME_CHECK,
    process_control.run_proxy_attribution_risk: reports_sql.PROXY_ATTRIBUTION_RISK,
    process_control.run_calibrate_coil_weights: reports_sql.WEIGHT_CALIBRATION,
    plant_data.run_source_profile: audits_sql.SOURCE_PROFILE,
    plant_data.run_source_reconciliation: audits_sql.SOURCE_RECONCILIATION,
    plant_data.run_tracking_order_violations: audits_sql.TRACKING_ORDER_VIOLATIONS,
    plant_data.run_roster_coverage: audits_sql.ROSTER_COVERAGE,
    ingestion.run_late_arrivals: audits_sql.LATE_ARRIVALS,
    ingestion.run_device_clock_faults: audits_sql.DEVICE_CLOCK_FAULTS,
    ingestion.run_lookback_tuning: audits_sql.LOOKBACK_TUNING,
    ingestion.run_unmapped_signals: audits_sql.UNMAPPED_SIGNALS,
    ingestion.run_manifest_reconciliation: audits_sql.MANIFEST_RECONCILIATION,
    ingestion.run_ingestion_metrics: audits_sql.INGESTION_METRICS,
    manifest.run_detect_files: signals_sql.DETECT_FILES,
    minutes.run_minute_statistics: signals_sql.MINUTE_STATISTICS,
    minutes.run_affected_readings: signals_sql.READINGS_BESIDE_FAILED_BATCHES,
    minutes.run_device_minute_pivot: signals_sql.DEVICE_MINUTE_PIVOT,
    resampling.run_signal_gap_fill: signals_sql.SIGNAL_GAP_FILL,
    resampling.run_align_signals_asof: signals_sql.ALIGN_SIGNALS_ASOF,
    resampling.run_signal_shift_summary: signals_sql.SIGNAL_SHIFT_SUMMARY,
    anomalies.run_limit_excursions: signals_sql.LIMIT_EXCURSIONS,
    anomalies.run_stuck_sensors: signals_sql.STUCK_SENSORS,
    anomalies.run_rolling_anomalies: signals_sql.ROLLING_ANOMALIES,
    anomalies.run_dominant_cycle: signals_sql.DOMINANT_CYCLE,
    baselines.run_clipped_baselines: signals_sql.CLIPPED_BASELINES,
    correlation.run_signal_correlation: signals_sql.SIGNAL_CORRELATION,
    correlation.run_correlated_signal_groups: signals_sql.CORRELATED_SIGNAL_GROUPS,
    volume.run_approx_heavy_devices: signals_sql.HEAVY_DEVICES,
    coil_conditions.run_coil_signal_features: signals_sql.COIL_SIGNAL_FEATURES,
    coil_conditions.run_temperature_compliance: signals_sql.TEMPERATURE_COMPLIANCE,
    device_states.run_score_device_anomalies: learning_sql.DEVICE_ANOMALY_SCORES,
}
