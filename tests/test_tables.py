from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from millspark.sources import schemas
from millspark.sources.files import (
    Folder,
    IterationCheckpointer,
    scratch_folder,
    scratch_root,
)
from millspark.sources.journal import Journal, get_bucket_count
from millspark.sources.partitions import TimeLayout
from millspark.sources.plant import SchemaError, read_catalog_source, read_source
from millspark.sources.publishing import publish_table, publish_view, register_table
from millspark.sources.schemas import INT, TEXT, TIME, schema_of
from millspark.sources.tables import LoadLog, StoredTable
from tests.faults import stopping_at, fail_before_write
from tests.rows import at, to_multiset, create_df, write_file
from tests.written_plans import recording_writes, get_recorded_write_plans

SCHEMA = schema_of(key=TEXT, time=TIME, size=INT)
HOURLY_LAYOUT = TimeLayout("time", hourly=True)
ROWS = [
    ("a", at("09:10"), 1),
    ("b", at("09:20"), 2),
    ("c", at("10:00"), 3),
    ("d", None, 4),
]


@pytest.fixture
def table(spark, target):
    stored_table = StoredTable(spark, target, SCHEMA, HOURLY_LAYOUT)
    stored_table.replace(create_df(spark, SCHEMA, ROWS))
    return stored_table


def data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_unwritten_table_reads_as_empty(spark, target):
    assert StoredTable(spark, target, SCHEMA, HOURLY_LAYOUT).read().collect() == []


def test_partition_paths_are_derived_without_per_row_formatting(spark, table):
    df = table.read()
    assert dict(df.withColumns(HOURLY_LAYOUT.values()).dtypes)["dt"] == "date"
    null_partition = "dt=__HIVE_DEFAULT_PARTITION__/hour=__HIVE_DEFAULT_PARTITION__"
    expected = {"dt=2024-01-01/hour=09", "dt=2024-01-01/hour=10", null_partition}
    assert HOURLY_LAYOUT.folders(df) == table.stored_folders() == expected


def test_upsert_preserves_unaffected_rows_and_partitions(spark, table):
    unaffected_files = data_files(f"{table.path}/dt=2024-01-01/hour=10")
    updates = [("a", at("09:10"), None), ("e", at("11:00"), 5)]
    table.upsert(create_df(spark, SCHEMA, updates), ["key", "time"])
    assert to_multiset(table.read()) == to_multiset([*updates, *ROWS[1:]])
    assert unaffected_files and unaffected_files < data_files(table.path)
    assert not data_files(f"{table.path}.changes")


def test_upsert_with_time_key_shuffles_existing_rows_once(spark, table):
    session = spark.newSession()
    updates = [("a", at("09:10"), 7), ("d", None, 8), ("d", None, 9)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table.append(create_df(spark, SCHEMA, ROWS[:2]))
    with recording_writes():
        plans = get_recorded_write_plans(session)
        reopened_table = StoredTable(session, table.path, SCHEMA, HOURLY_LAYOUT)
        reopened_table.upsert(create_df(session, SCHEMA, updates), ["key", "time"])
    assert "".join(plans).count("- Exchange") == 1
    assert to_multiset(table.read()) == to_multiset(
        [*updates, ROWS[1], ROWS[1], ROWS[2]]
    )


def test_upsert_moves_rows_across_partitions_and_clears_emptied_partitions(
    spark, table
):
    moved_rows = [("c", at("09:30"), 3), ("d", at("12:00", day=2), 4)]
    table.upsert(
        create_df(spark, SCHEMA, moved_rows),
        ["key"],
        delete=create_df(spark, "key string", [("a",)]),
    )
    assert to_multiset(table.read()) == to_multiset([ROWS[1], *moved_rows])
    assert to_multiset(spark.read.parquet(table.path), *SCHEMA.names) == to_multiset(
        [ROWS[1], *moved_rows]
    )


def test_replace_accepts_dataframe_derived_from_same_table(table):
    table.replace(table.read().filter("size > 2"))
    assert to_multiset(table.read()) == to_multiset(ROWS[2:])


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("size", raise_error("broken").cast("int"))
        )
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_merge_is_not_published_when_validation_fails(spark, table):
    def fail_validation(staged_df):
        raise ValueError(f"{staged_df.count()} rows")

    with pytest.raises(ValueError, match="3 rows"):
        table.merge(
            create_df(spark, SCHEMA, ROWS[:1]),
            lambda old, new: old.unionByName(new),
            fail_validation,
        )
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_interrupted_publish_is_recovered_exactly_once(spark, table):
    with fail_before_write("target"):
        table.upsert(create_df(spark, SCHEMA, [("a", at("09:10"), 7)]), ["key"])
    # Simulate the worst case: a crash after deleting the old partition but before replacing it.
    for file in data_files(f"{table.path}/dt=2024-01-01/hour=09"):
        file.unlink()

    reopened_table = StoredTable(spark, table.path, SCHEMA, HOURLY_LAYOUT)
    assert to_multiset(reopened_table.read()) == to_multiset(
        ROWS[2:]
    ), "a reader must never publish"
    assert to_multiset(reopened_table.recover().read()) == to_multiset(
        [("a", at("09:10"), 7), *ROWS[1:]]
    )
    reopened_table.upsert(create_df(spark, SCHEMA, [("a", at("09:10"), 8)]), ["key"])
    assert to_multiset(reopened_table.read()) == to_multiset(
        [("a", at("09:10"), 8), *ROWS[1:]]
    )


def test_replace_does_not_overwrite_unmanaged_files(spark, target):
    unmanaged_file = write_file(f"{target}/precious.parquet", SCHEMA, ROWS)
    with pytest.raises(FileExistsError):
        StoredTable(spark, target, SCHEMA).replace(create_df(spark, SCHEMA))
    assert unmanaged_file.exists()


def test_load_log_append_is_idempotent_per_load_id(spark, target):
    log = LoadLog(spark, target, SCHEMA, HOURLY_LAYOUT)
    for rows, load_id in ((ROWS[:1], 0), (ROWS[1:], 1), (ROWS[1:], 1), ([], 2)):
        log.append(create_df(spark, SCHEMA, rows), load_id)
    assert to_multiset(log.read()) == to_multiset(ROWS)


def test_load_log_compacts_small_files(spark, target):
    log = LoadLog(spark, target, SCHEMA, HOURLY_LAYOUT)
    with patch("millspark.sources.tables._MOST_SMALL_FILES", 2):
        for load_id in (0, 1, 2, 2, 3):
            log.append(create_df(spark, SCHEMA, ROWS[:1]), load_id)
    assert to_multiset(log.read()) == {ROWS[0]: 4}
    assert len(data_files(f"{target}/dt=2024-01-01")) == 2


def test_interrupted_append_is_recovered_exactly_once(spark, table):
    with stopping_at(Folder, "adopt", lambda *_: len(data_files(table.path)) > 3):
        table.append(create_df(spark, SCHEMA, ROWS))
    assert to_multiset(table.recover().recover().read()) == to_multiset(ROWS + ROWS)


def test_rebuild_skips_staging_and_clears_stale_partitions(spark, table):
    with patch.object(StoredTable, "_staging", side_effect=AssertionError):
        table.rebuild(create_df(spark, SCHEMA, ROWS[:1]))
    assert to_multiset(table.read()) == to_multiset(ROWS[:1])


def test_journal_redelivers_entries_until_consumer_succeeds(spark, target):
    journal = Journal(spark, target)
    assert [journal.append(n * n) for n in range(9)] == list(range(9))
    with pytest.raises(ZeroDivisionError), journal.unread_by("test") as entries:
        entries[1] /= entries[0]
    for expected in ([n * n for n in range(9)], []):
        with journal.unread_by("test") as entries:
            assert entries == expected


def test_target_keeps_initial_bucket_count(spark, target):
    session = spark.newSession()
    for bucket_count in (3, 5):
        session.conf.set("spark.millspark.coilBuckets", bucket_count)
        assert get_bucket_count(session, target, "coilBuckets", 8) == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.keep(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert checkpointer.keep(first_df.filter("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)


def test_published_relations_are_queryable_by_layer_prefixed_name(spark, target):
    publish_view(create_df(spark, SCHEMA, ROWS[:1]), "staging", "sizes")
    publish_table(create_df(spark, SCHEMA, ROWS[:1]), target, "marts", "sizes")
    publish_table(create_df(spark, SCHEMA, ROWS[1:]), target, "marts", "sizes")
    assert to_multiset(
        spark.sql("FROM staging_sizes UNION ALL FROM marts_sizes")
    ) == to_multiset(ROWS)
    assert to_multiset(
        read_catalog_source(spark, "marts_sizes", SCHEMA)
    ) == to_multiset(ROWS[1:])
    assert to_multiset(spark.read.parquet(f"{target}/marts/sizes")) == to_multiset(
        ROWS[1:]
    )


def test_registered_table_reflects_rebuilds(spark, target):
    for rows in (ROWS, [("e", at("00:00", day=2), 5)]):
        publish_table(
            create_df(spark, SCHEMA, rows), target, "marts", "sizes", TimeLayout("time")
        )
        register_table(spark, target, "marts", "sizes", TimeLayout("time"))
        assert to_multiset(
            spark.newSession().table("marts.sizes"), *SCHEMA.names
        ) == to_multiset(rows)


def test_read_source_selects_declared_columns_in_schema_order(spark, tmp_path):
    path = str(write_file(tmp_path / "t.parquet", SCHEMA, ROWS[:1]))
    assert to_multiset(
        read_source(spark, path, schema_of(size=INT, key=TEXT))
    ) == to_multiset([(1, "a")])


def test_read_source_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    path = str(write_file(tmp_path / "t.parquet", SCHEMA, ROWS))
    with pytest.raises(SchemaError, match="size is int, not double; weight is missing"):
        read_source(spark, path, schema_of(key=TEXT, size=schemas.NUMBER, weight=INT))


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path.startswith(scratch_root(spark))
    assert not scratch.exists()


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
    )
    assert scratch_root(configured_session) == "hdfs:///x/millspark-app"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
