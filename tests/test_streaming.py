"""Test streaming queries with late data, restarts and replayed micro-batches."""

import time
from datetime import timedelta
from pathlib import Path

import pytest

from millspark.functions.timestamps import utc_now
from millspark.sources import schemas
from millspark.streaming import live_coils, live_sensors, signal_intake, sql
from millspark.streaming.runtime import Pace, split_into_batches
from tests.comparison import assert_same_rows, run_sql
from tests.faults import fail_before_write
from tests.rows import (
    EPOCH,
    at,
    to_multiset,
    create_df,
    make_reading,
    write_file,
    write_plant,
)
from tests.small_mill import make_coil, make_tracking_record
from tests.written_plans import recording_writes, get_recorded_write_plans


class FileStreamSource:
    def __init__(self, folder: Path, schema):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.schema = schema

    def land(self, *rows):
        write_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.schema,
            rows,
        )


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path / "signals", schemas.SIGNALS_SCHEMA)


def run_and_replay(start_query, target):
    """Run a streaming query, then restart it as if it had crashed before its last batch commit."""
    start_query().awaitTermination()
    (commits_dir,) = Path(target).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].batchId == last_batch_id


def test_split_into_batches_assigns_each_row_to_one_batch(spark):
    df = create_df(spark, "n long", [(n,) for n in [*range(20), 5, 5, None]])
    batches = [to_multiset(batch_df) for batch_df in split_into_batches(df, "n")]
    assert len(batches) == 3 and all(batches)
    assert batches[0] + batches[1] + batches[2] == to_multiset(df)


@pytest.mark.parametrize("plant", ["tiny_plant", "hostile_plant", "empty_plant"])
def test_streaming_minute_aggregates_match_reference_sql(request, spark, plant):
    source = request.getfixturevalue(plant)
    minutes_df = signal_intake.run_ingest_signals(spark, source)
    assert_same_rows(
        minutes_df.drop("updated_at"), run_sql(sql.INGESTED_MINUTES, source)
    )
    assert minutes_df.filter("updated_at IS NULL").isEmpty()


def test_duplicates_are_dropped_regardless_of_lateness(spark, inbox, target):
    def start_query():
        return signal_intake.start_reading_deduplication(spark, inbox.path, target)

    incomplete = make_reading(None, 1)
    inbox.land(
        make_reading(EPOCH, None),
        make_reading(EPOCH, None),
        make_reading(at("10:00", 30), 1),
        incomplete,
    )
    run_and_replay(start_query, target)
    inbox.land(
        make_reading(EPOCH, None, batch=2), make_reading(EPOCH, 5, batch=2), incomplete
    )
    run_and_replay(start_query, target)
    assert to_multiset(signal_intake.cleaned_lake(spark, target).read()) == to_multiset(
        [
            make_reading(EPOCH, None),
            make_reading(EPOCH, 5, batch=2),
            make_reading(at("10:00", 30), 1),
        ]
    )
    assert to_multiset(signal_intake.incomplete_readings(spark, target).read()) == {
        incomplete: 2
    }


def test_deduplication_handles_special_values_in_one_shuffle(spark, inbox, target):
    session = spark.newSession()
    values = (None, float("nan"), -0.0, 1.0)
    inbox.land(*(make_reading(at("10:00"), value) for value in values))
    signal_intake.start_reading_deduplication(
        session, inbox.path, target
    ).awaitTermination()
    resent_readings = [
        make_reading(at("10:00"), value, batch=2) for value in (*values, 0.0, 2.0, 2.0)
    ]
    fan_readings = [
        make_reading(at("10:00") + timedelta(seconds=n), 1, device="fan")
        for n in range(60_000)
    ]
    inbox.land(*resent_readings, *fan_readings, *fan_readings)
    with recording_writes():
        plans = get_recorded_write_plans(session)
        signal_intake.start_reading_deduplication(
            session, inbox.path, target
        ).awaitTermination()
    shuffles = [
        line for plan in plans for line in plan.splitlines() if "- Exchange" in line
    ]
    assert sum("hour_start" not in shuffle for shuffle in shuffles) == 1
    cleaned_df = signal_intake.cleaned_lake(spark, target).read()
    pump_df = cleaned_df.filter("device_id = 'pump'").selectExpr(
        "string(value)", "batch_id"
    )
    assert to_multiset(pump_df) == to_multiset(
        [(None, 1), ("NaN", 1), ("-0.0", 1), ("1.0", 1), ("2.0", 2)]
    )
    assert cleaned_df.filter("device_id = 'fan'").count() == len(fan_readings)


def test_sliding_windows_do_not_double_count_replayed_batch(spark, inbox, target):
    for row in (make_reading(at("10:05"), 1), make_reading(at("10:04:59"), 3)):
        inbox.land(row)
        run_and_replay(
            lambda: live_sensors.start_sliding_statistics(spark, inbox.path, target),
            target,
        )
    windows_df = live_sensors.sliding_statistics_table(spark, target).read()
    assert to_multiset(
        windows_df, "window_start", "reading_count", "value_sum"
    ) == to_multiset(
        [
            (at("09:50"), 1, 3),
            (at("09:55"), 2, 4),
            (at("10:00"), 2, 4),
            (at("10:05"), 1, 1),
        ]
    )


def test_late_reading_merges_sessions_across_midnight(spark, inbox, target):
    def run_and_read_sessions():
        run_and_replay(
            lambda: live_sensors.start_device_sessions(spark, inbox.path, target),
            target,
        )
        sessions_df = live_sensors.device_sessions(spark, target).read()
        return to_multiset(
            sessions_df.selectExpr(
                "session_start", "session_end", "reading_count", "size(signals)"
            )
        )

    before, after = at("23:58"), at("00:02", day=2)
    inbox.land(
        make_reading(before, 1),
        make_reading(before, 1, signal="flow"),
        make_reading(after, 1, signal=None),
    )
    assert run_and_read_sessions() == to_multiset(
        [(before, before, 2, 2), (after, after, 1, 0)]
    )
    inbox.land(make_reading(at("00:00", day=2), None))
    assert run_and_read_sessions() == to_multiset([(before, after, 4, 2)])


def test_latest_values_ignore_stale_and_future_readings(spark, inbox, target):
    future_time = utc_now() + timedelta(hours=2)
    for rows in (
        [make_reading(at("10:00"), 1)],
        [make_reading(at("09:00"), 2, batch=2), make_reading(future_time, 3)],
    ):
        inbox.land(*rows)
        run_and_replay(
            lambda: live_sensors.start_latest_values(spark, inbox.path, target), target
        )
    assert to_multiset(
        live_sensors.latest_readings(spark, target).read()
    ) == to_multiset([make_reading(at("10:00"), 1)])


def test_limit_breaches_accumulate_across_batches_excluding_duplicates(
    spark, tmp_path, inbox, target
):
    limits = [
        {
            "device_id": "pump",
            "signal_id": "pressure",
            "low_limit": 0.0,
            "high_limit": 10.0,
        }
    ]
    source = write_plant(tmp_path, signal_catalog=limits)

    def ingest_and_read_alarms(*readings):
        inbox.land(
            *(make_reading(at(time_of_day), value) for time_of_day, value in readings)
        )
        run_and_replay(
            lambda: live_sensors.start_limit_alarms(spark, inbox.path, source, target),
            target,
        )
        return to_multiset(live_sensors.limit_alarms(spark, target).read())

    assert not ingest_and_read_alarms(
        ("10:00:10", 11), ("10:00:10", 12), ("10:00:20", 11), ("10:00:30", 10)
    )
    expected_alarm = ("pump", "pressure", at("10:00"), 3, at("10:00:05"), -1, 12)
    assert ingest_and_read_alarms(("10:00:05", -1)) == to_multiset([expected_alarm])


def test_unmatched_measurement_is_published_then_updated_with_tracking(
    spark, tmp_path, target
):
    measurements = FileStreamSource(tmp_path / "conversion", schemas.CONVERSION_SCHEMA)
    tracking = FileStreamSource(tmp_path / "tracking", schemas.TRACKING_SCHEMA)

    def run_and_read_matches():
        run_and_replay(
            lambda: live_coils.start_coil_join(
                spark, measurements.path, tracking.path, target
            ),
            target,
        )
        matched_df = live_coils.matched_coils(spark, target).read()
        return to_multiset(
            matched_df, "coil_id", "attribution_time", "duration_seconds"
        )

    measurements.land(make_coil("C1", EPOCH, 1, 1, gt_historykeytm=at("23:30")))
    tracking.land(make_tracking_record("C2", at("19:00"), at("19:30")))
    assert run_and_read_matches() == to_multiset([("C1", None, None)])
    measurements.land(make_coil("C2", at("19:40"), 1, 1))
    tracking.land(
        make_tracking_record(
            "C1", at("22:00"), at("22:10"), gt_historykeytm=at("00:30", day=2)
        ),
        make_tracking_record(
            "C1", at("01:00"), at("02:00"), gt_historykeytm=at("00:30:01", day=2)
        ),
    )
    assert run_and_read_matches() == to_multiset(
        [("C1", at("22:35"), 600), ("C2", at("19:40"), 1800)]
    )


def test_correction_removes_coil_from_previous_hour_despite_write_failure(
    spark, tmp_path, target
):
    measurements = FileStreamSource(tmp_path / "conversion", schemas.CONVERSION_SCHEMA)

    def start_query():
        return live_coils.start_hourly_output(spark, measurements.path, target)

    measurements.land(make_coil("C1", at("08:10"), 5, 0), make_coil("C2", EPOCH, 0, 7))
    start_query().awaitTermination()
    measurements.land(
        make_coil(
            "C1", at("09:10", day=2), 5, 0, rejected=1, gt_historykeytm=at("21:00")
        )
    )
    with fail_before_write("hourly_output"):
        start_query().awaitTermination()
    run_and_replay(start_query, target)
    totals_df = live_coils.hourly_totals_table(spark, target).read()
    assert to_multiset(totals_df) == to_multiset(
        [(at("09:00", day=2), 0, 1, 0), (None, 1, 0, 7)]
    )


def test_processing_time_trigger_picks_up_new_files(spark, inbox, target):
    query = signal_intake.start_reading_deduplication(
        spark, inbox.path, target, Pace("1 second")
    )
    try:
        time.sleep(1.5)
        inbox.land(make_reading(at("10:00"), 1))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert signal_intake.cleaned_lake(spark, target).read().count() == 1
