import hashlib
import math
import statistics
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from millspark.functions import cleaning, timestamps
from millspark.functions.keys import surrogate_key
from millspark.functions.statistics import weighted_sum_of_squares
from millspark.functions.timestamps import HOUR, MINUTE, instant
from tests.rows import EPOCH, at, create_df

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15)


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, input_type, expected_by_input):
        df = create_df(
            spark, f"x {input_type}", [(value,) for value in expected_by_input]
        )
        assert [row[0] for row in df.select(column_fn("x")).collect()] == list(
            expected_by_input.values()
        )

    return assert_outputs


def test_measure_rounds_half_away_from_zero_and_nulls_unrepresentable_values(check):
    rounded = {
        1.00005: Decimal("1.0001"),
        -1.00005: Decimal("-1.0001"),
        0.0: Decimal(0),
    }
    check(
        cleaning.measure,
        "double",
        rounded | dict.fromkeys([1e8, math.nan, math.inf, None]),
    )


def test_weight_is_null_when_rounded_to_zero(check):
    check(
        cleaning.weight, "double", {0.00004: None, 0.00005: Decimal("0.0001"), -2.0: -2}
    )


def test_flag_accepts_only_one_and_zero(check):
    check(cleaning.flag, "int", {1: True, 0: False, 2: None, -1: None, None: None})


def test_known_time_nulls_only_exact_epoch_sentinel(check):
    after_epoch = EPOCH + timedelta(microseconds=1)
    check(cleaning.known_time, "timestamp_ntz", {EPOCH: None, after_epoch: after_epoch})


def test_local_time_parses_only_valid_timestamps(check):
    malformed = [
        "",
        "20230229000000",
        "20240101240000",
        "20240101235960",
        "00000101000000",
    ]
    wrong_format = [
        " 20240101000000",
        "20240101000000\n",
        "2024010100000",
        "２0240101000000",
    ]
    valid = {
        "20240310023015": DST_GAP_TIMESTAMP,
        "20240229235959": datetime(2024, 2, 29, 23, 59, 59),
    }
    check(
        cleaning.local_time, "string", valid | dict.fromkeys(malformed + wrong_format)
    )


def test_category_normalizes_case_whitespace_and_missing_values(check):
    check(
        cleaning.category, "string", {" f11 ": "F11", "  ": "UNKNOWN", None: "UNKNOWN"}
    )


def test_timestamp_rounding_handles_pre_epoch_and_dst_gap(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    floors = {
        DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
        None: None,
    }
    check(
        lambda time_col: timestamps.floor_time(time_col, HOUR), "timestamp_ntz", floors
    )
    ceilings = {
        at("10:00"): at("10:00"),
        at("10:00:00.000001"): at("10:01"),
        pre_epoch: EPOCH,
    }
    check(
        lambda time_col: timestamps.ceil_time(time_col, MINUTE),
        "timestamp_ntz",
        ceilings,
    )


def test_with_period_matches_floor_time(spark):
    df = create_df(
        spark,
        "t timestamp_ntz",
        [(DST_GAP_TIMESTAMP,), (datetime(1969, 1, 1, 0, 7),), (None,)],
    )
    periods_df = timestamps.with_period(df, "p", "t", 5 * MINUTE)
    comparison_df = periods_df.select(
        col("p") == timestamps.floor_time("t", 5 * MINUTE)
    )
    assert [row[0] for row in comparison_df.collect()] == [True, True]


def test_seconds_between_preserves_fractions_and_ignores_dst(check):
    start = instant(datetime(2024, 3, 10, 1))
    expected_seconds = {
        datetime(2024, 3, 10, 4, 0, 0, 5): Decimal("10800.000005"),
        datetime(2024, 3, 10): -3600,
    }
    check(
        lambda end: timestamps.seconds_between(start, end),
        "timestamp_ntz",
        expected_seconds,
    )


def test_weeks_start_on_monday(check):
    mondays = {
        at("23:59", day=7): date(2024, 1, 1),
        at("00:00", day=8): date(2024, 1, 8),
    }
    check(timestamps.week_start, "timestamp_ntz", mondays)


def test_timezone_aware_timestamps_convert_to_utc(spark):
    tokyo_time = at("09:00").replace(tzinfo=timezone(timedelta(hours=9)))
    tz_aware_col = lit(DST_GAP_TIMESTAMP.replace(tzinfo=UTC))
    row = (
        spark.range(1)
        .select(instant(tokyo_time), timestamps.to_utc(tz_aware_col))
        .first()
    )
    assert tuple(row) == (at("00:00"), DST_GAP_TIMESTAMP)


def test_surrogate_key_distinguishes_null_positions_and_empty_strings(spark):
    df = create_df(
        spark, "a string, b string", [("x", "y"), ("x", None), (None, "x"), ("x", "")]
    )
    keys = [row[0] for row in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == hashlib.md5(b"x-y").hexdigest()
    assert len(set(keys)) == 4


def test_weighted_sum_of_squares_is_numerically_stable_for_large_values(spark):
    weighted_values = [(1e7 + 0.01, 3), (1e7 + 0.02, 1), (1e7 + 0.07, 5)]
    df = create_df(spark, "x double, w long", weighted_values)
    expected = 9 * statistics.pvariance(
        [x for x, weight in weighted_values for _ in range(weight)]
    )
    actual = df.agg(weighted_sum_of_squares(col("x"), col("w"))).first()[0]
    assert actual == pytest.approx(expected, rel=1e-5)
