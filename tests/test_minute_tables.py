from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from millspark.operators.checks import DataTestError
from millspark.plans import minute_tables
from millspark.plans.database_export import (
    embedded_database_url,
    run_export_minutes_to_database,
)
from millspark.signals.minutes import affected_keys, minute_statistics
from millspark.sources.database import ExportError, export_jdbc, read_jdbc
from millspark.sources.schemas import SIGNAL_CATALOG_SCHEMA, SIGNALS_SCHEMA
from tests.faults import fail_before_write
from tests.rows import at, to_multiset, create_df, make_reading, write_plant

READINGS = [
    make_reading(at("10:00:05"), 80, batch=1),
    make_reading(at("10:00:59.999999"), 82, batch=1),
    make_reading(at("10:01:00"), 81, batch=1),
    make_reading(at("10:00:30"), 79, batch=2),
    make_reading(at("10:00:31"), 0, batch=2, device=None),
    make_reading(at("10:02:10"), None, batch=3),
]


def test_batch_refresh_fully_recomputes_only_affected_buckets(spark, target):
    table = minute_tables.extremes_table(spark, target)

    def refresh(readings, batch_id):
        signals_df = create_df(spark, SIGNALS_SCHEMA, readings)
        minute_tables.refresh_minutes(
            table, signals_df, affected_keys(signals_df, [batch_id])
        )
        return to_multiset(
            table.read(), "event_time_minute", "min_value", "max_value", "batch_id"
        )

    second_minute = (at("10:01"), 81, 81, 1)
    assert refresh(READINGS[:3], 1) == to_multiset(
        [(at("10:00"), 80, 82, 1), second_minute]
    )
    for _ in range(2):
        assert refresh(READINGS, 2) == to_multiset(
            [(at("10:00"), 79, 82, 2), second_minute]
        )
    assert (at("10:02"), None, None, 3) in refresh(READINGS, 3)
    # Aggregates are overwritten rather than merged, so deleting a reading can lower the maximum.
    assert (at("10:00"), 79, 79, 2) in refresh(READINGS[2:], 2)


def test_lookback_recomputes_whole_buckets_and_repair_backfills_missing_ones(
    spark, target
):
    table = minute_tables.statistics_table(spark, target)
    signals_df = create_df(
        spark,
        SIGNALS_SCHEMA,
        [*READINGS[:2], make_reading(at("09:59:59"), 1), make_reading(at("10:16"), 1)],
    )
    minute_tables.refresh_lookback(table, signals_df, at("10:15:40"))
    columns = ("event_time_minute", "min_value", "updated_at")
    assert to_multiset(table.read(), *columns) == to_multiset(
        [(at("10:00"), 80, at("10:15:40"))]
    )

    repaired_df = minute_tables.repair_minutes(table, signals_df, at("23:00"))
    assert to_multiset(repaired_df, "event_time_minute") == to_multiset(
        [(at("09:59"),), (at("10:16"),)]
    )
    assert to_multiset(table.read(), "updated_at") == {
        (at("10:15:40"),): 1,
        (at("23:00"),): 2,
    }
    assert minute_tables.repair_minutes(table, signals_df, at("23:30")).isEmpty()


def test_failed_fact_build_preserves_minute_table(spark, tmp_path, target):
    with fail_before_write("fact_signal_minute"):
        minute_tables.run_map_signals(
            spark, write_plant(tmp_path, signals=READINGS), target
        )
    assert minute_tables.statistics_table(spark, target).read().count() == 3


def test_duplicate_catalog_key_fails_fact_uniqueness_check(spark, target):
    catalog_rows = [
        {"device_id": "pump", "signal_id": "pressure", "unit": unit}
        for unit in ("bar", "psi")
    ]
    minute_stats_df = minute_statistics(
        create_df(spark, SIGNALS_SCHEMA, READINGS), at("12:00")
    )
    with pytest.raises(DataTestError, match="unique"):
        minute_tables.publish_signal_fact(
            minute_stats_df,
            create_df(spark, SIGNAL_CATALOG_SCHEMA, catalog_rows),
            target,
        )


def test_database_export_is_idempotent(spark, tmp_path):
    long_name = "ポンプ" * 100 + " "
    source = write_plant(
        tmp_path, signals=[*READINGS, make_reading(at("10:00"), 1, device=long_name)]
    )
    first_export = to_multiset(run_export_minutes_to_database(spark, source))
    assert to_multiset(run_export_minutes_to_database(spark, source)) == first_export
    assert sorted(row[0] for row in first_export.elements()) == [
        "pump",
        "pump",
        "pump",
        long_name,
    ]


def test_export_reloads_table_when_task_retry_inserts_duplicates(spark, target):
    url = embedded_database_url(spark, target)
    df = spark.range(5)
    original_jdbc = DataFrameWriter.jdbc
    should_duplicate = [True, False, True]

    def write_with_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if should_duplicate.pop(0):
            original_jdbc(writer, url, table, "append", properties)

    with patch.object(DataFrameWriter, "jdbc", write_with_retry):
        export_jdbc(df, url, "numbers")
        assert to_multiset(
            read_jdbc(spark, url, "numbers", split_by='"id"', cuts=[1, 3])
        ) == to_multiset(df)
        with pytest.raises(ExportError, match="10 rows instead of 5"):
            export_jdbc(df, url, "numbers", attempts=1)
