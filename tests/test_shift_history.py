from hashlib import md5

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from millspark.functions.timestamps import instant
from millspark.operators.history import snapshot_scd2
from millspark.plans import sql
from millspark.plans.shift_snapshot import (
    ShiftSnapshot,
    StaleRunError,
    run_snapshot_shifts,
)
from millspark.sources import schemas
from millspark.sources.journal import Journal
from millspark.sources.plant import Plant
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopping_at, fail_before_write
from tests.rows import at, to_multiset, create_df, write_plant

T1, T2, T3 = (at("00:00", day) for day in (1, 2, 3))
FIRST_EXTRACT = [(T1, "S1", "A"), (T1, "S2", None), (T1, "S3", "C")]
SECOND_EXTRACT = [(T2, "S1", "A"), (T2, "S1", "A"), (T2, "S2", "B"), (T2, "S4", "D")]
HISTORY_AFTER_SECOND_EXTRACT = [
    ("S1", "A", T1, None),
    ("S2", None, T1, T2),
    ("S2", "B", T2, None),
    ("S3", "C", T1, None),
    ("S4", "D", T2, None),
]


def create_extracts_df(spark, rows):
    columns = ("extracted_at", "c_shiftcode", "c_groupname")
    return create_df(
        spark,
        schemas.ROSTER_EXTRACTS_SCHEMA,
        [dict(zip(columns, r, strict=True)) for r in rows],
    )


def read_shift_versions(snapshot):
    return to_multiset(
        snapshot.history.read(), "shift_id", "group_name", "valid_from", "valid_to"
    )


@pytest.fixture
def snapshot(spark, target):
    shift_snapshot = ShiftSnapshot(spark, target)
    shift_snapshot.merge(create_extracts_df(spark, FIRST_EXTRACT))
    return shift_snapshot


def test_merge_creates_versions_only_for_changes(spark, snapshot):
    for extract in (
        SECOND_EXTRACT,
        SECOND_EXTRACT,
        [(T3, *row[1:]) for row in SECOND_EXTRACT],
    ):
        snapshot.merge(create_extracts_df(spark, extract))
        assert read_shift_versions(snapshot) == to_multiset(
            HISTORY_AFTER_SECOND_EXTRACT
        )
    with pytest.raises(StaleRunError):
        snapshot.merge(create_extracts_df(spark, FIRST_EXTRACT))


def test_ambiguous_shifts_are_quarantined_without_changing_history(spark, snapshot):
    before = read_shift_versions(snapshot)
    ambiguous_rows = [(T2, "S1", "X"), (T2, "S1", "Y"), (T2, None, "Z")]
    for _ in range(2):
        snapshot.merge(create_extracts_df(spark, ambiguous_rows))
    assert read_shift_versions(snapshot) == before
    assert to_multiset(snapshot.quarantine.read()) == to_multiset(
        create_extracts_df(spark, ambiguous_rows)
    )


def test_interrupted_run_preserves_history_and_recovers_on_retry(
    spark, snapshot, target
):
    before = read_shift_versions(snapshot)
    with fail_before_write("ambiguous_shifts"):
        snapshot.catch_up(create_extracts_df(spark, FIRST_EXTRACT + SECOND_EXTRACT))
    assert read_shift_versions(snapshot) == before
    ShiftSnapshot(spark, target).catch_up(
        create_extracts_df(spark, FIRST_EXTRACT + SECOND_EXTRACT)
    )
    assert read_shift_versions(snapshot) == to_multiset(HISTORY_AFTER_SECOND_EXTRACT)


def test_history_remains_readable_after_interrupted_write(spark, snapshot, target):
    before = read_shift_versions(snapshot)
    with stopping_at(Journal, "append"):
        snapshot.merge(create_extracts_df(spark, SECOND_EXTRACT))
    with pytest.raises(PySparkException, match="half written"):
        failing_df = snapshot.history.read().withColumn(
            "scd_id", raise_error("half written")
        )
        snapshot.history.replace(snapshot.history.read().unionByName(failing_df))
    assert read_shift_versions(ShiftSnapshot(spark, target)) == before
    snapshot.catch_up(create_extracts_df(spark, FIRST_EXTRACT + SECOND_EXTRACT))
    assert read_shift_versions(snapshot) == to_multiset(HISTORY_AFTER_SECOND_EXTRACT)


def test_job_rejects_stale_extract_after_no_op_run(spark, tmp_path, target):
    def run_job(*extracts):
        rows = [
            {"extracted_at": t, "c_shiftcode": "S1", "c_groupname": crew}
            for t, crew in extracts
        ]
        return run_snapshot_shifts(
            spark, write_plant(tmp_path, shift_extracts=rows), target
        )

    run_job((T1, "A"), (T3, "A"))
    with pytest.raises(StaleRunError, match="2024-01-02"):
        run_job((T1, "A"), (T3, "A"), (T2, "B"))
    assert to_multiset(
        run_job((T1, "A"), (T3, "A")), "group_name", "valid_to"
    ) == to_multiset([("A", None)])


def test_versions_within_same_second_have_distinct_surrogate_keys(spark, snapshot):
    snapshot.merge(create_extracts_df(spark, [(at("00:00:00.025"), "S1", "B")]))
    hash_inputs = (b"S1-2024-01-01 00:00:00", b"S1-2024-01-01 00:00:00.025")
    keys = to_multiset(
        snapshot.publish_dimension().filter("shift_id = 'S1'"), "shift_key"
    )
    assert keys == to_multiset(
        (md5(hash_input).hexdigest(),) for hash_input in hash_inputs
    )


def test_incremental_merges_match_full_backlog_merge(spark, hostile_plant, target):
    backlog_df = Plant(spark, hostile_plant).roster_extracts
    snapshot = ShiftSnapshot(spark, target)
    for (extracted_at,) in sorted(to_multiset(backlog_df, "extracted_at")):
        snapshot.merge(backlog_df.filter(col("extracted_at") == instant(extracted_at)))
    assert_same_rows(snapshot.history.read(), run_sql(sql.SHIFT_HISTORY, hostile_plant))


@pytest.mark.parametrize(
    ("rows", "as_of", "complaint"),
    [
        ([(None, 1)], T3, "is null"),
        ([("b", 1), ("b", 2)], T3, "two states"),
        ([("a", 2)], T2, "two states"),
        ([("a", 2)], T1, "before its open version"),
    ],
)
def test_scd2_rejects_rows_that_would_corrupt_history(spark, rows, as_of, complaint):
    history_df = snapshot_scd2(
        None, create_df(spark, "id string, v int", [("a", 1)]), "id", T2
    )
    with pytest.raises(PySparkException, match=complaint):
        snapshot_scd2(
            history_df, create_df(spark, "id string, v int", rows), "id", as_of
        ).collect()
