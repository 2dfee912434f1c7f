"""Tests for signal lake reads, ingestion and compaction using real Parquet files."""

import os
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millspark.plans.file_ingestion import (
    SignalIngestion,
    load_signal_lake,
    refresh_lake_lookback,
    run_ingest_pending_files,
)
from millspark.plans.lake_upkeep import LakeCompaction, compact_signal_lake
from millspark.signals.minutes import minute_statistics
from millspark.sources.lake import SignalLake, read_signals
from millspark.sources.schemas import SIGNALS_SCHEMA
from millspark.streaming.runtime import Pace
from millspark.streaming.signal_intake import start_signal_ingestion
from tests.faults import stopping_at, fail_before_write
from tests.rows import (
    EPOCH,
    at,
    to_multiset,
    create_df,
    make_reading,
    write_file,
    write_plant,
)
from tests.written_plans import recording_writes, get_recorded_write_plans

UPLOADS = {
    "hour=10/good": [
        make_reading(at("10:00:01"), 1, batch=1),
        make_reading(None, 1, batch=1),
    ],
    "hour=10/cut": [make_reading(at("10:00:02"), 2, batch=2)],
    "hour=11/rotten": [
        make_reading(at(f"11:00:{second:02}"), second, batch=3) for second in range(40)
    ],
    "hour=11/empty": [],
}


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "signal lake")


def upload(lake, name, readings):
    return write_file(
        f"{lake}/dt=2024-01-01/{name}.parquet",
        SIGNALS_SCHEMA,
        readings,
        row_group_size=20,
    )


def upload_corrupt_files(lake):
    """Upload the sample files, then truncate one and corrupt the second row group of another."""
    files = {
        name.partition("/")[2]: upload(lake, name, rows)
        for name, rows in UPLOADS.items()
    }
    content = files["cut"].read_bytes()
    files["cut"].write_bytes(content[: len(content) // 2])
    page_offset = (
        pq.ParquetFile(files["rotten"]).metadata.row_group(1).column(3).data_page_offset
    )
    content = files["rotten"].read_bytes()
    files["rotten"].write_bytes(
        content[:page_offset] + b"\xff" * 24 + content[page_offset + 24 :]
    )


def outcomes(ingestion, *columns):
    rows = ingestion.manifest.read().select("source_file", *columns).collect()
    return {Path(row[0]).stem: tuple(row[1:]) for row in rows}


def assert_minutes_match_readings(ingestion, readings):
    expected_df = minute_statistics(
        create_df(ingestion.spark, SIGNALS_SCHEMA, readings), at("00:00")
    )
    assert to_multiset(ingestion.minutes.read().drop("updated_at")) == to_multiset(
        expected_df.drop("updated_at")
    )


def test_range_read_and_lookback_prune_hour_partitions(spark, lake, target):
    times = [
        at("09:59:59"),
        at("10:29:59"),
        at("10:30"),
        at("11:59:59"),
        at("12:00"),
        None,
    ]
    SignalLake(spark, lake).append(
        create_df(spark, SIGNALS_SCHEMA, [make_reading(time, 1) for time in times])
    )
    # Add corrupt files to the adjacent hour partitions to verify that they are never read.
    for hour in ("09", "12"):
        Path(f"{lake}/dt=2024-01-01/hour={hour}/trap.parquet").write_text("not parquet")
    readings_df = read_signals(spark, lake, at("10:30"), at("12:00"))
    assert to_multiset(readings_df, "event_timestamp", "hour") == to_multiset(
        [(at("10:30"), 10), (at("11:59:59"), 11)]
    )
    refreshed_df = refresh_lake_lookback(spark, lake, target, now=at("10:44:40"))
    assert to_multiset(refreshed_df, "event_time_minute") == to_multiset(
        [(at("10:29"),), (at("10:30"),)]
    )


@pytest.fixture
def ingestion(spark, target):
    return SignalIngestion(spark, target, files_per_load=3)


@pytest.fixture(params=["batch", "streamed"])
def load(request, spark, lake, target, ingestion):
    if request.param == "batch":
        return lambda: ingestion.load_lake(SignalLake(spark, lake))
    return lambda: start_signal_ingestion(spark, lake, target).awaitTermination()


def test_corrupt_files_fail_in_isolation_and_load_after_repair(lake, ingestion, load):
    upload_corrupt_files(lake)
    load()
    assert outcomes(ingestion, "status", "row_count") == {
        "good": ("loaded", 2),
        "cut": ("failed", None),
        "rotten": ("failed", None),
        "empty": ("skipped", 0),
    }
    assert ingestion.failed_files().filter("length(error_message) > 10").count() == 2
    assert_minutes_match_readings(ingestion, UPLOADS["hour=10/good"])
    first_loaded_at = outcomes(ingestion, "loaded_at")["good"]

    for name in ("hour=10/cut", "hour=11/rotten"):
        upload(lake, name, UPLOADS[name])
    load()
    repaired_entry = outcomes(ingestion, "status", "row_count", "error_message")[
        "rotten"
    ]
    assert repaired_entry == ("loaded", 40, None)
    assert outcomes(ingestion, "loaded_at")["good"] == first_loaded_at
    assert_minutes_match_readings(
        ingestion, [row for rows in UPLOADS.values() for row in rows]
    )


def test_empty_parquet_is_skipped_and_invalid_files_fail_at_any_size(
    lake, ingestion, load
):
    upload(lake, "hour=10/empty", [])
    load()
    assert outcomes(ingestion, "status", "row_count") == {"empty": ("skipped", 0)}
    # Create two invalid files: one with zero bytes and one zero-padded to 65 MiB.
    os.truncate(upload(lake, "hour=10/nothing", []), 0)
    os.truncate(upload(lake, "hour=10/large", []), 65 << 20)
    load()
    entries = outcomes(ingestion, "status", "file_size", "error_message")
    assert (
        entries["nothing"][:2] == ("failed", 0) and "0 bytes" in entries["nothing"][2]
    )
    assert (
        entries["large"][:2] == ("failed", 65 << 20)
        and "magic bytes" in entries["large"][2]
    )


def test_overwritten_file_lowers_max_and_removes_stale_buckets(lake, ingestion, load):
    unchanged = [make_reading(at("10:00"), 1), make_reading(at("10:30"), 1)]
    corrected = [make_reading(at("10:00"), 2)]
    upload(lake, "hour=10/kept", unchanged)
    upload(
        lake,
        "hour=10/wrong",
        [make_reading(at(time), 999) for time in ("10:00", "10:01", "03:00")],
    )
    load()
    unaffected_row = (
        ingestion.minutes.read().filter("minute(event_time_minute) = 30").first()
    )
    file_size = upload(lake, "hour=10/wrong", corrected).stat().st_size
    load()
    assert_minutes_match_readings(ingestion, unchanged + corrected)
    assert unaffected_row in ingestion.minutes.read().collect()
    assert outcomes(ingestion, "file_size", "row_count")["wrong"] == (file_size, 1)


def test_late_arrival_preserves_readings_from_files_deleted_after_compaction(
    spark, lake, target, ingestion, load
):
    readings = [make_reading(at(f"10:00:0{n}"), 100 + n) for n in range(3)] + [
        make_reading(at("10:00"), 1)
    ]
    files = [upload(lake, f"hour=10/{n}", [readings[n]]) for n in range(3)]
    load()
    upload(lake, "hour=10/late", readings[3:])
    compaction = LakeCompaction(spark, lake, target)
    compaction.compact()
    deletable_files = compaction.releasable_files().collect()
    assert {Path(row.source_file).name for row in deletable_files} == {
        file.name for file in files
    }
    for file in files:
        file.unlink()
    load()
    assert_minutes_match_readings(ingestion, readings)


def test_loaded_files_are_not_reread_with_new_checkpoint(spark, lake, target):
    readings = [make_reading(at("10:00:01"), 1), make_reading(at("10:00:02"), 2)]
    earlier_file = upload(lake, "hour=10/earlier", readings[:1])
    start_signal_ingestion(spark, lake, target).awaitTermination()
    # Corrupt the loaded file while preserving its size and modification time.
    file_stat = earlier_file.stat()
    earlier_file.write_bytes(b"x" * file_stat.st_size)
    os.utime(earlier_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    upload(lake, "hour=10/later", readings[1:])
    start_signal_ingestion(spark, lake, target, f"{target}/another").awaitTermination()
    assert_minutes_match_readings(SignalIngestion(spark, target), readings)


def test_lookback_tolerates_failed_files_and_preserves_loaded_readings(
    spark, lake, target
):
    upload_corrupt_files(lake)
    upload(lake, "hour=15/misfiled", [make_reading(at("10:00:30"), 99)])
    load_signal_lake(spark, lake, target)
    upload(lake, "hour=10/new", [make_reading(at("10:00:40"), 5)])
    refreshed_df = refresh_lake_lookback(spark, lake, target, now=at("10:10"))
    assert to_multiset(refreshed_df, "record_count", "max_value") == to_multiset(
        [(3, 99)]
    )


def test_hour_partition_lost_in_failed_write_is_rebuilt(spark, lake, ingestion):
    readings = [make_reading(at("10:00"), 1), make_reading(at("10:30"), 2)]
    signal_lake = SignalLake(spark, lake)
    upload(lake, "hour=10/first", readings[:1])
    ingestion.load_lake(signal_lake)
    upload(lake, "hour=10/second", readings[1:])
    with fail_before_write("signal_minutes"):
        ingestion.load_lake(signal_lake)
    for file in Path(ingestion.minutes.path).rglob("*.parquet"):
        file.unlink()
    ingestion.load_lake(signal_lake)
    assert_minutes_match_readings(ingestion, readings)


def test_manifest_tracks_file_status_across_stream_failure(
    spark, lake, target, ingestion
):
    for age, name in enumerate(("second", "first")):
        os.utime(
            upload(lake, f"hour=10/{name}", [make_reading(at("10:00"), 1)]),
            (0, 1_000_000 - age),
        )
    with fail_before_write("signal_minutes"):
        start_signal_ingestion(
            spark, lake, target, pace=Pace(max_files=1)
        ).awaitTermination()
    assert outcomes(ingestion, "status") == {
        "first": ("processing",),
        "second": ("detected",),
    }
    start_signal_ingestion(spark, lake, target).awaitTermination()
    assert set(outcomes(ingestion, "status", "row_count").values()) == {("loaded", 1)}
    assert_minutes_match_readings(ingestion, [make_reading(at("10:00"), 1)] * 2)


def test_failing_file_is_retried_with_backoff(spark, lake, target):
    os.truncate(upload(lake, "hour=10/cut", []), 5)
    attempt_minutes = set()
    for minute in (0, 2, 3, 4):
        ingestion = SignalIngestion(spark, target, clock=lambda: at(f"12:0{minute}"))
        ingestion.load_arrived(SignalLake(spark, lake), until=None)
        attempt_minutes.add(ingestion.failed_files().first().started_at.minute)
    assert attempt_minutes == {0, 2, 4}


def test_late_reading_rewrites_only_its_device_bucket(spark, lake, target):
    session = spark.newSession()
    session.conf.set("spark.millspark.deviceBuckets", 4)
    ingestion = SignalIngestion(session, target)
    readings = [make_reading(at("10:00"), 1, device=f"pump {n}") for n in range(20)]
    files_by_run = []
    for name, rows in (("all", readings), ("late", readings[:1])):
        upload(lake, f"hour=10/{name}", rows)
        ingestion.load_lake(SignalLake(session, lake))
        files_by_run.append(set(Path(ingestion.minutes.path).rglob("*.parquet")))
    assert (len(files_by_run[0]), len(files_by_run[1] - files_by_run[0])) == (4, 1)
    assert_minutes_match_readings(ingestion, readings + readings[:1])


def test_readings_in_wrong_hour_partition_are_ingested(spark, lake, target):
    misplaced = [make_reading(at("10:00:01"), 1)]
    on_time = [make_reading(at("10:00:02"), 2)]
    for name, readings in (("hour=15/late", misplaced), ("hour=10/on time", on_time)):
        upload(lake, name, readings)
        start_signal_ingestion(spark, lake, target).awaitTermination()
    assert_minutes_match_readings(SignalIngestion(spark, target), misplaced + on_time)


def test_stream_failure_before_manifest_write_does_not_double_count(
    spark, lake, target
):
    names = ("hour=10/good", "hour=10/cut")
    for name in names:
        upload(lake, name, UPLOADS[name])
    with fail_before_write("file_manifest"):
        start_signal_ingestion(
            spark, lake, target, pace=Pace(max_files=1)
        ).awaitTermination()
    start_signal_ingestion(
        spark, lake, target, pace=Pace(max_files=1)
    ).awaitTermination()

    ingestion = SignalIngestion(spark, target)
    assert outcomes(ingestion, "status", "batch_id") == {
        "good": ("loaded", 1),
        "cut": ("loaded", 2),
    }
    assert_minutes_match_readings(
        ingestion, [row for name in names for row in UPLOADS[name]]
    )


def test_load_and_compaction_handle_empty_lake(spark, lake, target):
    assert load_signal_lake(spark, lake, target).isEmpty()
    Path(lake).mkdir()
    assert load_signal_lake(spark, lake, target).isEmpty()
    assert compact_signal_lake(spark, lake, target).isEmpty()


def test_file_hash_identifies_duplicate_files(spark, lake):
    for name, value in (("a", 1), ("copy of a", 1), ("b", 2)):
        upload(lake, f"hour=10/{name}", [make_reading(at("10:00"), value)])
    hash_counts = to_multiset(
        SignalLake(spark, lake).list_files(with_hash=True), "file_hash"
    )
    assert sorted(hash_counts.values()) == [1, 2]


def test_file_is_marked_loaded_only_after_buckets_are_written(spark, tmp_path, target):
    affected_readings = [
        make_reading(at("10:00:01"), 1, batch=1),
        make_reading(at("10:00:02"), 2, batch=2),
    ]
    source = write_plant(
        tmp_path,
        signals=[*affected_readings, make_reading(at("11:00"), 3, batch=1)],
        lake_files=[("new", 900, at("10:01"), None, 2)],
    )
    with fail_before_write("signal_minutes"):
        run_ingest_pending_files(spark, source, target, now=at("12:00"))
    ingestion = SignalIngestion(spark, target)
    assert outcomes(ingestion, "status") == {"new": ("processing",)}

    for now in ("13:00", "14:00"):
        run_ingest_pending_files(spark, source, target, now=at(now))
        entries = outcomes(ingestion, "status", "detected_at", "loaded_at")
        assert entries == {"new": ("loaded", at("12:00"), at("13:00"))}
    assert_minutes_match_readings(ingestion, affected_readings)


def test_compaction_tolerates_failures_and_source_file_deletion(spark, lake, target):
    reading = make_reading(at("10:00"), 1)
    old_files = [upload(lake, f"hour=10/{name}", [reading]) for name in "abc"]
    compaction = LakeCompaction(spark, lake, target)
    with fail_before_write("signals"):
        compaction.compact()
    assert compaction.releasable_files().isEmpty()
    with stopping_at(LakeCompaction, "_verify"):
        compaction.compact()
    compaction.compact()
    assert to_multiset(
        compaction.report(), "row_count", "files_before", "files_after"
    ) == to_multiset([(3, 3, 1)])
    assert compaction.releasable_files().count() == 3

    for file in old_files[:2]:
        file.unlink()
    upload(lake, "hour=10/late", [reading])
    compaction.compact()
    assert to_multiset(compaction.compacted.read()) == {reading: 4}
    assert to_multiset(
        compaction.report(), "files_before", "files_after"
    ) == to_multiset([(4, 1)])


def test_compaction_partitions_by_event_time_and_retains_overwritten_file(
    spark, lake, target
):
    original = [make_reading(at("10:00"), 1), make_reading(at("03:00"), 2)]
    replacement = [make_reading(None, 3)]
    compaction = LakeCompaction(spark, lake, target)
    for readings in (original, replacement):
        upload(lake, "hour=10/reused name", readings)
        assert compaction.releasable_files().isEmpty()
        compaction.compact()
        assert compaction.releasable_files().count() == 1
    assert to_multiset(compaction.report(), "hour", "row_count") == to_multiset(
        [(3, 1), (10, 1), (None, 1)]
    )


def test_large_partition_is_compacted_into_multiple_files(spark, lake, target):
    readings = [make_reading(at(f"10:{minute:02}"), minute) for minute in range(60)]
    file_sizes = [
        upload(lake, f"hour=10/{n}", readings[n::6]).stat().st_size for n in range(6)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    compaction = LakeCompaction(session, lake, target)
    compaction.compact(file_bytes=sum(file_sizes) // 4 + 1)
    assert 1 < compaction.report().first().files_after <= 4
    assert to_multiset(compaction.compacted.read()) == to_multiset(readings)


def test_compaction_does_not_group_or_join_readings_by_file_path(spark, lake, target):
    readings = [make_reading(at("10:00"), value) for value in range(3)]
    for index, row in enumerate(readings):
        upload(lake, f"hour=10/{index}", [row])
    compaction = LakeCompaction(spark.newSession(), lake, target)
    with recording_writes():
        plans = get_recorded_write_plans(compaction.spark)
        compaction.compact()
    assert not re.search(r"\[source_file.*(partial_count|LeftSemi)", "\n".join(plans))
    assert to_multiset(compaction.compacted.read()) == to_multiset(readings)


def ingest_and_get_aggregation_plan(spark, lake, target, readings):
    """Ingest one file, verify the result, and return the query plan that aggregated its readings."""
    upload(lake, "hour=10/only", readings)
    ingestion = SignalIngestion(spark.newSession(), target)
    with recording_writes():
        plans = get_recorded_write_plans(ingestion.spark)
        ingestion.load_lake(SignalLake(ingestion.spark, lake))
    assert_minutes_match_readings(ingestion, readings)
    assert outcomes(ingestion, "row_count") == {"only": (len(readings),)}
    return next(plan for plan in plans if "partial_sum(value#" in plan)


def test_minute_bucketing_avoids_interval_arithmetic(spark, lake, target):
    times = (None, EPOCH, EPOCH - timedelta(microseconds=1), at("10:00:59"))
    readings = [make_reading(time, 1) for time in times]
    assert "INTERVAL" not in ingest_and_get_aggregation_plan(
        spark, lake, target, readings
    )


def test_ingestion_does_not_group_readings_by_file_path(spark, lake, target):
    plan = ingest_and_get_aggregation_plan(spark, lake, target, UPLOADS["hour=10/good"])
    assert "keys=[source_file" not in plan
