"""Tests that incrementally updated coil tables match a full rebuild."""

from pathlib import Path

import pytest

from millspark.plans.coil_records import CoilRecords, run_upsert_coil_records
from millspark.plans.mart_refresh import (
    run_refresh_marts_for_roster,
    run_refresh_marts_incrementally,
)
from millspark.sources import schemas
from millspark.sources.plant import Plant
from millspark.warehouse.models import CoilModels
from tests.faults import fail_before_write
from tests.rows import at, to_multiset, create_df, write_plant
from tests.small_mill import (
    CONVERSION,
    ROSTER,
    TABLES,
    TRACKING,
    make_coil,
    make_shift,
    make_tracking_record,
)

SINCE = at("00:00", day=2)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the small mill dataset plus a late C6 tracking record and two coils with null IDs."""
    return write_plant(
        tmp_path_factory.mktemp("mill"),
        r_cnvact=[
            *CONVERSION,
            make_coil(None, at("09:40"), 54, 0),
            make_coil(None, at("08:50"), 54, 0, gt_historykeytm=None),
        ],
        r_trkact=[
            *TRACKING,
            make_tracking_record("C6", at("11:00"), at("11:30"), gt_historykeytm=SINCE),
        ],
        r_shift=ROSTER,
    )


def assert_matches_full_rebuild(spark, source, target):
    rebuilt_models = CoilModels.of(Plant(spark, source))
    for table in (
        "marts/fact_coil_completion",
        "marts/fact_coil_rejection",
        "aggregates/agg_hourly_coil_production",
    ):
        expected_df = getattr(rebuilt_models, table.partition("/")[2])
        assert to_multiset(
            spark.read.parquet(f"{target}/{table}"), *expected_df.columns
        ) == to_multiset(expected_df)


def test_late_record_reassigns_coil_and_removes_empty_hour(spark, source, target):
    report_df = run_refresh_marts_incrementally(spark, source, target, SINCE)
    change_kinds = {
        "08:00": "changed",
        "09:00": "same",
        "11:00": "new",
        "16:00": "same",
    }
    assert to_multiset(report_df, "hour", "change_kind") == to_multiset(
        (at(h), kind) for h, kind in change_kinds.items()
    )

    rerun_df = run_refresh_marts_incrementally(spark, source, target, SINCE)
    assert to_multiset(rerun_df, "change_kind") == {("same",): 4}
    assert_matches_full_rebuild(spark, source, target)


@pytest.mark.parametrize(
    "table", ["agg_hourly_coil_production", "fact_coil_completion"]
)
def test_interrupted_refresh_completes_on_retry(spark, source, target, table):
    with fail_before_write(table, nth=2):
        run_refresh_marts_incrementally(spark, source, target, SINCE)
    run_refresh_marts_incrementally(spark, source, target, SINCE)
    assert_matches_full_rebuild(spark, source, target)


def test_shift_boundary_correction_reassigns_coils_on_retry(spark, tmp_path, target):
    planned_shifts = [
        make_shift("S1", at("00:30"), at("09:30"), "A"),
        make_shift("S2", at("09:30"), at("16:30"), "B"),
    ]
    extracts = [{"extracted_at": at("00:00"), **row} for row in planned_shifts]
    source = write_plant(tmp_path, shift_extracts=extracts, **TABLES)
    with fail_before_write("agg_hourly_coil_production", nth=2):
        run_refresh_marts_for_roster(spark, source, target)
    stored_df = spark.read.parquet(f"{target}/aggregates/agg_hourly_coil_production")
    assert (at("09:00"), "S1") in to_multiset(stored_df, "hour", "shift_id")

    report_df = run_refresh_marts_for_roster(spark, source, target)
    assert (at("09:00"), "S2") in to_multiset(report_df, "hour", "shift_id")
    assert_matches_full_rebuild(spark, source, target)


def test_upsert_ignores_stale_and_replayed_records(spark, target):
    newer = [
        make_coil("C1", None, None, 2, gt_historykeytm=at("00:00", day=5)),
        make_coil(None, None, 3, 3),
    ]
    older = [
        make_coil("C1", at("08:00"), 1, 1),
        make_coil("C2", at("09:00"), 4, 4, gt_historykeytm=None),
    ]
    records = CoilRecords(spark, target)
    for batch in (newer, older, newer):
        records.upsert(create_df(spark, schemas.CONVERSION_SCHEMA, batch))
    assert to_multiset(records.table.read()) == to_multiset(
        create_df(spark, schemas.CONVERSION_SCHEMA, [newer[0], older[1]])
    )
    assert to_multiset(records.quarantine.read(), "f_coilactwt") == to_multiset([(3,)])


def data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_late_coil_rewrites_only_its_bucket_and_prunes_other_dates(
    spark, tmp_path, target
):
    coils = [make_coil(f"C{n}", at("08:10", day=1 + n % 2), 54, 0) for n in range(60)]
    coils.append(make_coil(None, at("08:20"), 54, 0))
    initial_source = write_plant(tmp_path / "first", r_cnvact=coils, r_shift=ROSTER)
    run_refresh_marts_incrementally(spark, initial_source, target, SINCE)
    fact_path = f"{target}/marts/fact_coil_completion"
    # Corrupt the other date partition to verify that it is never read.
    for file in data_files(f"{fact_path}/dt=2024-01-02"):
        file.write_text("not parquet")
    files_before = data_files(fact_path)

    late_records = [
        make_tracking_record(coil_id, at("07:00"), at("07:30"), gt_historykeytm=SINCE)
        for coil_id in ("C0", None)
    ]
    updated_source = write_plant(
        tmp_path / "second", r_cnvact=coils, r_trkact=late_records, r_shift=ROSTER
    )
    report_df = run_refresh_marts_incrementally(spark, updated_source, target, SINCE)
    assert to_multiset(report_df, "coil_completion_process_duration") == to_multiset(
        [(1800,), (None,)]
    )
    assert len(files_before) > 10
    assert (
        len(files_before - data_files(fact_path))
        == len(data_files(fact_path) - files_before)
        == 1
    )


def test_upsert_reads_only_affected_partitions(spark, target):
    def make_record(coil_id, day):
        return make_coil(coil_id, None, 1, 1, gt_historykeytm=at("20:00", day))

    records = CoilRecords(spark, target)
    records.upsert(
        create_df(
            spark,
            schemas.CONVERSION_SCHEMA,
            [make_record("C1", 1), make_record("C2", 2)],
        )
    )
    # Corrupt the unaffected partition to verify that it is never read.
    for file in data_files(f"{records.table.path}/dt=2024-01-02"):
        file.write_text("not parquet")
    records.upsert(create_df(spark, schemas.CONVERSION_SCHEMA, [make_record("C1", 3)]))
    stored_df = records.table.read({"dt=2024-01-01", "dt=2024-01-03"})
    assert to_multiset(stored_df, "c_coilid", "gt_historykeytm") == to_multiset(
        [("C1", at("20:00", 3))]
    )


def test_quarantine_retains_rows_from_previous_runs(spark, tmp_path, target):
    for run, weights in enumerate(([1, 1], [2], [2])):
        records = [make_coil(None, None, weight, 0) for weight in weights]
        source = write_plant(tmp_path / str(run), r_cnvact=records)
        run_upsert_coil_records(spark, source, target)
    assert to_multiset(CoilRecords(spark, target).quarantine.read(), "f_coilactwt") == {
        (1,): 2,
        (2,): 1,
    }
