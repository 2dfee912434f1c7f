import hashlib
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, lit

from millspark.operators.checks import DataTestError
from millspark.plans.database_export import embedded_database_url
from millspark.plans.warehouse_build import (
    build_warehouse,
    run_build_matched_marts,
    run_build_warehouse,
    run_hourly_production,
    run_split_unmatched,
)
from millspark.sources import schemas
from millspark.sources.database import export_jdbc
from millspark.sources.plant import Plant, SchemaError
from millspark.warehouse import staging
from millspark.warehouse.models import CoilModels
from millspark.warehouse.quality import run_quality_report
from tests.faults import fail_before_write
from tests.rows import EPOCH, at, to_multiset, create_df, write_file, write_plant
from tests.small_mill import (
    CONVERSION,
    ROSTER,
    TABLES,
    TRACKING,
    make_coil,
    make_shift,
    make_tracking_record,
)

BUILT_AT = at("00:00", day=2)
S1, S2 = (
    hashlib.md5(f"{code}-2024-01-02 00:00:00".encode()).hexdigest()
    for code in ("S1", "S2")
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_plant(tmp_path_factory.mktemp("mill"), **TABLES)


@pytest.fixture(scope="module")
def build(spark, source, tmp_path_factory):
    return build_warehouse(
        spark, source, str(tmp_path_factory.mktemp("warehouse")), BUILT_AT
    )


def test_completion_fact_has_expected_rows(build):
    assert to_multiset(build.relations["fact_coil_completion"]) == to_multiset(
        [
            ("C1", S1, at("08:10"), 5400, 1000, 1000, 2, 2070.5),
            ("C2", S2, at("08:30"), 2700, 500, 1000, 2, 2040),
            ("C3", S2, at("09:15"), 1000, Decimal("185.1852"), 1000, 2, None),
            ("C5", None, at("16:30"), None, None, 1000, 2, 2040),
            ("C6", None, None, 5400, 1000, 1000, 2, None),
        ]
    )


def test_unweighed_rejected_coil_has_length_and_null_weight(build):
    expected = [("C4", S2, at("09:20"), None, 1000, 1000, 2, 2040)]
    assert to_multiset(build.relations["fact_coil_rejection"]) == to_multiset(expected)


def test_hourly_production_is_attributed_to_shift_of_first_coil(build):
    assert to_multiset(build.relations["agg_hourly_coil_production"]) == to_multiset(
        [
            (at("08:00"), "S1", "A", 2, 8100, 1500, 4110.5),
            (at("09:00"), "S2", "B", 1, 1000, Decimal("185.1852"), None),
            (at("16:00"), None, None, 1, None, None, 2040),
            (None, None, None, 1, 5400, 1000, None),
        ]
    )


def test_build_reports_expected_data_quality_failures(build):
    assert build.quality.report.count() == 26
    assert build.quality.failures == [
        "agg_hourly_coil_production not_null:hour (1)",
        "fact_coil_completion not_null:coil_completion_timestamp (1)",
        "int_coil_process_duration not_null:process_duration_seconds (1)",
        "int_coil_shift_attribution not_null:shift_id (2)",
        "int_shift_attribution_timestamp not_null:shift_attribution_timestamp_utc (1)",
    ]
    with pytest.raises(DataTestError):
        build.quality.raise_if_failed()


def test_valid_coils_pass_strict_quality_checks(spark, tmp_path, target):
    source = write_plant(
        tmp_path, r_cnvact=CONVERSION[:2], r_trkact=TRACKING[:2], r_shift=ROSTER
    )
    assert (
        run_quality_report(spark, source, target, strict=True).filter("passed").count()
        == 26
    )
    (status_file,) = Path(target).glob("quality/runs/*.json")
    assert json.loads(status_file.read_text()) == {"status": "passed", "failures": []}


def test_rerun_after_failed_build_preserves_surrogate_keys(
    spark, source, build, target
):
    with fail_before_write("fact_coil_rejection"):
        build_warehouse(spark, source, target, BUILT_AT)
    rerun = build_warehouse(spark, source, target, at("00:00", day=9))
    for name in (
        "snap_shift",
        "dim_shift",
        "fact_coil_completion",
        "fact_coil_rejection",
    ):
        assert to_multiset(rerun.relations[name]) == to_multiset(build.relations[name])
    report_df = spark.sql(
        "SELECT sum(coil_count) FROM aggregates_agg_hourly_coil_production"
    )
    assert report_df.first()[0] == 5


def test_warehouse_builds_from_jdbc_source(spark, source, build, target):
    url = embedded_database_url(spark, target)
    plant = Plant(spark, source)
    varied_history_time = coalesce("gt_ejecttm", "gt_historykeytm")
    tables = {
        "history.r_cnvact": plant.conversion.withColumn(
            "gt_historykeytm", varied_history_time
        ),
        "history.r_trkact": plant.tracking.withColumn(
            "i_dcno", lit(1).cast("decimal(3,0)")
        ),
        "operations.r_shift": plant.roster,
    }
    for name, df in tables.items():
        export_jdbc(df.toDF(*map(str.upper, df.columns)), url, name)
    report_df = run_hourly_production(spark, url, target, BUILT_AT)
    assert to_multiset(report_df) == to_multiset(
        build.relations["agg_hourly_coil_production"]
    )


def test_invalid_source_schema_fails_before_any_write(spark, tmp_path, target):
    source = write_plant(tmp_path, **TABLES)
    write_file(tmp_path / "r_trkact.parquet", schemas.ROSTER_SCHEMA, [])
    with pytest.raises(SchemaError, match="c_coilid is missing"):
        build_warehouse(spark, source, target, BUILT_AT)
    assert not Path(target).exists()


def test_fact_tables_retain_anomalous_coils(spark, tmp_path):
    source = write_plant(
        tmp_path,
        r_cnvact=[
            make_coil("flat", at("00:10"), 10, 0, f_fmdelthkave=0.0),
            make_coil("backwards", at("00:40"), 54, 0),
            make_coil("overlap", at("08:20"), 54, 0),
        ],
        r_trkact=[
            make_tracking_record("backwards", at("00:05"), at("00:04")),
            make_tracking_record("flat", EPOCH, at("00:00")),
        ],
        r_shift=[*ROSTER, make_shift("S0", at("08:00"), at("09:00"), "Z")],
    )
    models = CoilModels.of(Plant(spark, source))
    assert to_multiset(models.agg_hourly_coil_production) == to_multiset(
        [
            (at("00:00"), None, None, 2, 64, 10, 1_704_067_200 - 60),
            (at("08:00"), "S0", "Z", 2, 108, 20, None),
        ]
    )


def test_coils_are_split_by_shift_match(spark, source, target):
    assert to_multiset(run_split_unmatched(spark, source, target)) == to_multiset(
        [("C5", at("16:30"), False, "no_shift"), ("C6", None, False, "no_time")]
    )
    matched_df = spark.read.parquet(f"{target}/intermediate/matched_coils")
    expected_shifts = [("C1", "S1"), ("C2", "S2"), ("C3", "S2"), ("C4", "S2")]
    assert to_multiset(matched_df, "coil_id", "shift_id") == to_multiset(
        expected_shifts
    )


def test_matched_marts_report_withheld_row_counts(spark, source, target):
    count_cols = ("coil_count", "completion_rows", "rejection_rows", "withheld_rows")
    assert to_multiset(
        run_build_matched_marts(spark, source, target), "hour", "shift_id", *count_cols
    ) == to_multiset(
        [
            (at("08:00"), "S1", 2, 2, 0, 0),
            (at("09:00"), "S2", 1, 1, 1, 0),
            (at("16:00"), None, 0, 0, 0, 1),
            (None, None, 0, 0, 0, 1),
        ]
    )


def test_catalog_reflects_latest_shift_snapshot(spark, tmp_path, target):
    for day, crew in ((2, "A"), (3, "Z")):
        source = write_plant(
            tmp_path / crew, r_shift=[make_shift("S1", at("00:30"), at("08:30"), crew)]
        )
        run_build_warehouse(spark, source, target, at("00:00", day), register=True)
    assert to_multiset(
        spark.newSession().table("snapshot.snap_shift"), "group_name"
    ) == to_multiset(["A", "Z"])


def test_stage_production_input_applies_column_mapping(spark):
    raw_df = create_df(spark, "id string, kg double", [("C1", 0.0)])
    mapping = {
        "coil_id": ("id", staging.passthrough),
        "slab_weight": ("kg", staging.weight),
    }
    assert to_multiset(staging.stage_production_input(raw_df, mapping)) == to_multiset(
        [("C1", None)]
    )
    with pytest.raises(SchemaError, match="alloy"):
        staging.stage_production_input(
            raw_df, mapping | {"grade_name": ("alloy", staging.passthrough)}
        )
