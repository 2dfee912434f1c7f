"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, when

from millspark import defaults
from millspark.audits.ingestion import find_device_clock_faults
from millspark.operators.joins import lookup_join
from millspark.plans.file_ingestion import run_ingest_pending_files
from millspark.plans.minute_tables import run_refresh_minutes_by_batch
from millspark.plans.warehouse_build import run_build_warehouse
from millspark.reports.production import run_slowest_coils
from millspark.signals.anomalies import (
    run_limit_excursions,
    run_rolling_anomalies,
    run_stuck_sensors,
)
from millspark.signals.coil_conditions import run_coil_signal_features
from millspark.signals.minutes import (
    affected_buckets,
    affected_keys,
    corrected_minutes,
    minute_extremes,
)
from millspark.signals.readings import filter_arrived_by
from millspark.signals.resampling import run_signal_shift_summary
from millspark.sources.files import materialize
from millspark.sources.plant import Plant
from millspark.streaming import live_coils, live_sensors, signal_intake
from millspark.warehouse.models import CoilModels
from millspark.warehouse.records import get_latest_records
from tests.rows import at
from tests.written_plans import recording_writes, get_recorded_write_plans


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, excluding AQE's initial plans."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@pytest.fixture
def without_broadcasts(spark):
    """A session with auto-broadcast disabled and low AQE thresholds to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


def test_lookup_join_to_own_aggregate_splits_skewed_partition(without_broadcasts):
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    df = without_broadcasts.range(60_000, numPartitions=8).select("id", key)
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_warehouse_requires_no_broadcast_or_cartesian_join(
    without_broadcasts, tiny_plant
):
    models = CoilModels.of(Plant(without_broadcasts, tiny_plant))
    plan = get_final_plan(models.agg_hourly_coil_production)
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_facts_scan_each_coil_table_once_with_column_pruning(spark, tiny_plant):
    plan = get_final_plan(CoilModels.of(Plant(spark, tiny_plant)).fact_coil_completion)
    scans = re.findall(
        r"FileScan parquet \[(c_coilid[^\]]*)\]", re.sub(r"#\d+", "", plan)
    )
    # Ignore the additional c_coilid-only scans used for hot key detection.
    assert sorted(
        len(columns.split(",")) for columns in scans if columns != "c_coilid"
    ) == [3, 7]


def test_get_latest_records_prunes_unused_columns(spark, tiny_plant):
    plan = get_final_plan(
        get_latest_records(Plant(spark, tiny_plant).tracking, "c_lineid")
    )
    assert "partial_max" in plan and "i_fceno" not in plan


def test_affected_bucket_semi_join_is_pushed_below_aggregation(spark, tiny_plant):
    signals_df = Plant(spark, tiny_plant).signals
    plan = get_final_plan(
        affected_buckets(
            minute_extremes(signals_df), materialize(affected_keys(signals_df))
        )
    )
    assert plan.index("partial_max") < plan.index("LeftSemi")


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_plant):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_final_plan(run_slowest_coils(spark, tiny_plant)),
    )


def test_rolling_anomalies_scan_readings_once(spark, tiny_plant):
    assert (
        get_final_plan(run_rolling_anomalies(spark, tiny_plant)).count("FileScan") == 1
    )


def collect_job_plans(job, spark, source) -> str:
    """Run a job and return the physical plans of all its writes and its result."""
    with recording_writes():
        session = spark.newSession()
        plans = get_recorded_write_plans(session)
        result_df = job(session, source)
    return "\n".join([*plans, get_final_plan(result_df)])


@pytest.mark.parametrize(
    "job",
    [
        run_limit_excursions,
        run_stuck_sensors,
        run_rolling_anomalies,
        run_signal_shift_summary,
    ],
)
def test_raw_readings_are_shuffled_once(spark, tiny_plant, job):
    plans = collect_job_plans(job, spark, tiny_plant)
    shuffles = re.findall(r"- Exchange hashpartitioning\((device_id.*)", plans)
    assert sum("REPARTITION_BY_COL" in shuffle for shuffle in shuffles) == 1
    assert not any("event_timestamp" in shuffle for shuffle in shuffles)
    assert len(shuffles) <= 3


def test_coil_features_scan_tracking_table_once(spark, tiny_plant):
    plans = collect_job_plans(run_coil_signal_features, spark, tiny_plant)
    assert len(re.findall(r"FileScan .*gt_icdputm", plans)) == 1


def test_warehouse_build_joins_conversion_to_tracking_once(spark, tiny_plant):
    plans = collect_job_plans(run_build_warehouse, spark, tiny_plant)
    assert len(re.findall(r"Join \[coil_id#\d+, _salt", plans)) == 1


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (run_refresh_minutes_by_batch, ["batch_id", "event_timestamp"]),
        (run_ingest_pending_files, ["batch_id", "event_timestamp"]),
        (signal_intake.run_stream_deduplicate_readings, ["minute_no"]),
        (live_sensors.run_stream_limit_alarms, ["minute_no"]),
        (live_sensors.run_stream_device_sessions, ["last_minute"]),
        (live_coils.run_stream_coil_join, ["minute_no"]),
    ],
)
def test_incremental_jobs_push_down_range_filters(spark, tiny_plant, job, columns):
    plans = collect_job_plans(job, spark, tiny_plant)
    for column in columns:
        assert re.search(
            rf"PushedFilters: \[[^\]]*GreaterThanOrEqual\({column},", plans
        )


def uploads(spark, num_batches):
    """Create two readings and one file record per batch, with event time an hour after arrival."""
    signals_df = spark.range(2 * num_batches).selectExpr(
        "'pump' device_id",
        "'pressure' signal_id",
        "timestamp_ntz '2024-01-01 11:00:00' event_timestamp",
        "id div 2 batch_id",
    )
    arrival_expr = "timestamp_ntz '2024-01-01 10:00:00' file_modified_at"
    return signals_df, spark.range(num_batches).selectExpr("id batch_id", arrival_expr)


@pytest.mark.parametrize("batches", [10, 150_000])
def test_clock_fault_check_joins_arrival_times_without_sorting(
    without_broadcasts, batches
):
    faults_df = find_device_clock_faults(*uploads(without_broadcasts, batches))
    assert "Sort" not in get_final_plan(faults_df)
    assert [(row.fault, row.reading_count) for row in faults_df.collect()] == [
        ("ahead", 2 * batches)
    ]


def test_corrections_shuffle_readings_once(spark, sample_plant):
    corrected_df = corrected_minutes(
        Plant(spark, sample_plant).signals, defaults.RUN_TIME
    )
    assert get_final_plan(corrected_df).count("- Exchange") == 1


@pytest.mark.parametrize("batches", [10, 150_000])
def test_filter_arrived_by_does_not_sort(without_broadcasts, batches):
    count_df = (
        filter_arrived_by(*uploads(without_broadcasts, batches), at("10:00"))
        .groupBy()
        .count()
    )
    assert "Sort" not in get_final_plan(count_df)
    assert count_df.first()[0] == 2 * batches
