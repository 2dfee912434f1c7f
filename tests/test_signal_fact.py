"""Test that the signal fact table stays in sync with ingested data and catalog changes."""

import re

import pytest

from millspark.operators.checks import DataTestError
from millspark.plans.file_ingestion import SignalIngestion
from millspark.plans.signal_fact import SignalFact
from millspark.sources.schemas import SIGNAL_CATALOG_SCHEMA, SIGNALS_SCHEMA
from millspark.streaming.signal_intake import (
    run_refresh_signal_fact,
    start_signal_fact_refresh,
)
from millspark.streaming.sql import INGESTED_SIGNAL_FACT
from tests.comparison import assert_same_rows, run_sql
from tests.faults import fail_before_write
from tests.rows import at, to_multiset, make_reading, write_file
from tests.written_plans import recording_writes, get_recorded_write_plans

MANY_PUMPS = [f"pump {n}" for n in range(6_000)]


class SignalFactHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.target = str(folder / "target")

    def upload(self, name, *devices):
        readings = [make_reading(at("10:00"), 1, device=device) for device in devices]
        write_file(
            self.folder / f"lake/dt=2024-01-01/hour=10/{name}.parquet",
            SIGNALS_SCHEMA,
            readings,
        )

    def run(self, *device_units):
        """Refresh with a catalog of (device, unit) pairs and return fact rows keyed by device."""
        rows = [
            {"device_id": d, "signal_id": "pressure", "unit": unit}
            for d, unit in device_units
        ]
        catalog_path = str(
            write_file(self.folder / "catalog.parquet", SIGNAL_CATALOG_SCHEMA, rows)
        )
        start_signal_fact_refresh(
            self.spark, str(self.folder / "lake"), catalog_path, self.target
        )
        fact_df = SignalFact(self.spark, self.target).table.read()
        return {row.device_id: row for row in fact_df.collect()}


@pytest.fixture
def flow(spark, tmp_path):
    return SignalFactHarness(spark, tmp_path)


@pytest.mark.parametrize("plant", ["hostile_plant", "empty_plant"])
def test_replayed_fact_matches_full_rebuild(request, spark, plant):
    source = request.getfixturevalue(plant)
    fact_df = run_refresh_signal_fact(spark, source)
    assert_same_rows(fact_df.drop("updated_at"), run_sql(INGESTED_SIGNAL_FACT, source))
    assert fact_df.filter("updated_at IS NULL").isEmpty()


def test_refreshes_only_rows_with_new_readings_or_mappings(flow):
    flow.upload("first", "pump", "fan", "valve")
    before = flow.run(("pump", "bar"), ("fan", "bar"))
    flow.upload("second", "pump")
    after = flow.run(("pump", "bar"), ("fan", "bar"), ("valve", "kPa"))
    assert after["fan"] == before["fan"]
    assert (after["pump"].record_count, after["valve"].unit) == (2, "kPa")
    assert all(
        after[device].updated_at > before[device].updated_at
        for device in ("pump", "valve")
    )


def test_failed_refresh_preserves_ingested_data_and_recovers_without_new_files(
    spark, flow
):
    flow.upload("first", "pump")
    with pytest.raises(DataTestError, match="signal_catalog unique"):
        flow.run(("pump", "bar"), ("pump", "kPa"))
    ingestion = SignalIngestion(spark, flow.target)
    assert to_multiset(ingestion.manifest.read(), "status") == to_multiset(
        [("loaded",)]
    )
    assert to_multiset(ingestion.minutes.read(), "record_count") == to_multiset([(1,)])
    assert flow.run(("pump", "bar"))["pump"].unit == "bar"


def test_reverting_catalog_after_interrupted_refresh_restores_mapping(flow):
    flow.upload("first", "pump")
    flow.run(("pump", "bar"))
    with fail_before_write("fact_signal_mapping", nth=2):
        flow.run(("pump", "kPa"))
    assert flow.run(("pump", "bar"))["pump"].unit == "bar"


def test_late_reading_in_large_partition_does_not_shuffle_unaffected_buckets(
    spark, tmp_path
):
    harness = SignalFactHarness(spark.newSession(), tmp_path)
    harness.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    harness.upload("first", "fan", *MANY_PUMPS)
    before = harness.run(("fan", "bar"))
    harness.upload("late", "fan", "valve")
    with recording_writes():
        plans = get_recorded_write_plans(harness.spark)
        after = harness.run(("fan", "bar"))
    plans_above_anti_join = [
        plan.partition("LeftAnti")[0] for plan in plans if "LeftAnti" in plan
    ]
    bucket_plans = [
        plan
        for plan in plans_above_anti_join
        if re.search(r"Join \[device_id.*$", plan)
    ]
    assert len(bucket_plans) == 2 and not any(
        "Exchange" in plan for plan in bucket_plans
    )
    assert all(after[device] == before[device] for device in MANY_PUMPS)
    assert (after["fan"].record_count, after["fan"].unit) == (2, "bar")
    assert (
        after["fan"].updated_at > before["fan"].updated_at
        and not after["valve"].is_mapped
    )


def test_large_partition_refresh_deletes_stale_buckets_and_restores_missing_rows(
    spark, flow
):
    flow.upload("first", *MANY_PUMPS)
    flow.upload("wrong", "fan")
    flow.run()
    fact_table = SignalFact(spark, flow.target).table
    fact_table.replace(fact_table.read().filter("device_id <> 'pump 7'"))
    flow.upload("wrong", "valve")
    assert set(flow.run()) == {"valve", *MANY_PUMPS}
