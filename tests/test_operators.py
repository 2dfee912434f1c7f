"""Compare the generic operators with brute-force Python implementations on generated data."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, hour, lit

from millspark.functions.timestamps import DAY, HOUR, MINUTE
from millspark.operators.graphs import connected_components, find_roots
from millspark.operators.intervals import join_intervals, split_intervals
from millspark.operators.joins import salted_left_join
from millspark.operators.keyed import max_row_per_key, upsert
from millspark.operators.sequences import (
    OverlappingSlices,
    find_runs,
    add_window_columns,
)
from tests.rows import EPOCH, at, to_multiset, create_df

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

NEAR_TIMES = st.builds(
    lambda days, steps: at("00:00") + days * DAY + steps * 30 * MINUTE,
    st.sampled_from([0, 0, 16, 100]),
    st.integers(0, 12),
)
FAR_TIMES = st.sampled_from(
    [None, EPOCH, datetime(1960, 5, 1), datetime(2001, 1, 1), datetime(2200, 1, 1)]
)
TIMES = st.one_of(NEAR_TIMES, NEAR_TIMES, FAR_TIMES)
KEYS = st.sampled_from(["a", "a", "b", None])


@few_examples
@given(
    points=st.lists(st.tuples(KEYS, TIMES), min_size=25, max_size=40),
    intervals=st.lists(st.tuples(KEYS, TIMES, TIMES), min_size=8, max_size=25),
    how=st.sampled_from(["inner", "left"]),
)
def test_interval_join_matches_nested_loop_join(spark, points, intervals, how):
    points = [*points, ("a", datetime(1985, 7, 7, 7)), ("a", datetime(2024, 3, 1))]
    expected = []
    for key, time in points:
        matches = [
            (key, time, start, end)
            for interval_key, start, end in intervals
            if None not in (key, time, start, end)
            and key == interval_key
            and start <= time < end
        ]
        expected += matches or ([(key, time, None, None)] if how == "left" else [])
    joined_df = join_intervals(
        create_df(spark, "key string, time timestamp_ntz", points),
        create_df(
            spark, "key string, start timestamp_ntz, end timestamp_ntz", intervals
        ),
        *("time", "start", "end"),
        on=["key"],
        how=how,
    )
    assert to_multiset(joined_df) == to_multiset(expected)


def test_interval_join_handles_very_long_intervals_with_minute_bins(spark):
    points_df = create_df(
        spark, "time timestamp_ntz", [(at("10:00"),), (datetime(5000, 1, 1),), (EPOCH,)]
    )
    intervals = [
        (at("09:00") + n * MINUTE, datetime(3000 + 100 * n, 1, 1)) for n in range(60)
    ]
    intervals_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals)
    joined_df = join_intervals(
        points_df, intervals_df, "time", "a", "b", bin_width=MINUTE
    )
    assert to_multiset(joined_df, "time") == {
        (at("10:00"),): 60,
        (datetime(5000, 1, 1),): 39,
    }


def test_intervals_are_split_at_period_boundaries(spark):
    intervals = [
        (at("09:40"), at("11:00")),
        (at("12:00"), at("12:00")),
        (at("14:00"), at("13:00")),
    ]
    split_df = split_intervals(
        create_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals),
        "a",
        "b",
        HOUR,
        "h",
    )
    assert to_multiset(split_df) == to_multiset(
        [
            (at("09:40"), at("10:00"), at("09:00")),
            (at("10:00"), at("11:00"), at("10:00")),
        ]
    )


@pytest.fixture(scope="module")
def timeline():
    """Sorted (key, time, state) rows in which some runs of a state span several time slices."""
    rng, rows = Random(1), []
    for key in ("a", "b", None):
        time, state = at("00:00"), 0
        for _ in range(300):
            time += timedelta(minutes=rng.choice((1, 1, 1, 2, 3, 4, 25)))
            state = rng.choice((0, 1, None)) if rng.random() < 0.25 else state
            rows.append((key, time, state))
    return rows


TIMELINE_SCHEMA = "key string, time timestamp_ntz, state int"


@pytest.mark.parametrize("max_gap", [None, 3 * MINUTE])
@pytest.mark.parametrize("slice_width", [MINUTE, 20 * MINUTE])
def test_find_runs_is_independent_of_slice_width(spark, timeline, max_gap, slice_width):
    expected = []
    for key, time, state in timeline:
        last_run = expected[-1] if expected else None
        if (
            last_run
            and last_run[:2] == [key, state]
            and (max_gap is None or time - last_run[3] <= max_gap)
        ):
            last_run[3:] = time, last_run[4] + 1
        else:
            expected.append([key, state, time, time, 1])
    runs_df = find_runs(
        create_df(spark, TIMELINE_SCHEMA, timeline),
        *(["key"], "time", ["state"]),
        max_gap=max_gap,
        keep=col("row_count") >= 3,
        slice_width=slice_width,
    )
    assert to_multiset(runs_df.drop("start_order")) == to_multiset(
        run for run in expected if run[4] >= 3
    )


def test_add_window_columns_matches_single_window_per_key(spark, timeline):
    expected = []
    for _, rows in groupby(timeline, lambda row: row[0]):
        rows = list(rows)
        states = [None, *(row[2] for row in rows), None]
        for i, row in enumerate(rows, 1):
            running_sum = sum(filter(None, states[: i + 1]))
            expected.append(
                (*row, running_sum, len(rows), states[i - 1], states[i + 1])
            )
    windowed_df = add_window_columns(
        create_df(spark, TIMELINE_SCHEMA, timeline),
        *(["key"], ["time"], dayofmonth("time") * 24 + hour("time")),
        running={"so_far": "state"},
        total={"size": lit(1)},
        previous={"before": "state"},
        following={"after": "state"},
    )
    assert to_multiset(windowed_df) == to_multiset(expected)


def test_overlapping_slices_preserve_full_window_frames(spark, timeline):
    lookback, lookahead = 4 * MINUTE, 3 * MINUTE
    slices = OverlappingSlices(["key"], "time", 10 * MINUTE, lookback, lookahead)
    window = slices.window.orderBy("minute").rangeBetween(-4, 3)
    minute = (dayofmonth("time") * 24 + hour("time")) * 60 + F.minute("time")
    sliced_df = slices.spread(
        create_df(spark, TIMELINE_SCHEMA, timeline).withColumn("minute", minute)
    )
    counts_df = slices.trim(sliced_df.withColumn("near", count("*").over(window)))
    assert to_multiset(counts_df, "key", "time", "near") == to_multiset(
        (
            key,
            time,
            sum(
                k == key and time - lookback <= t <= time + lookahead
                for k, t, _ in timeline
            ),
        )
        for key, time, _ in timeline
    )


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "k int, a int, b int",
        [(1, None, 9), (1, 0, None), (1, 0, -1), (2, None, None)],
    )
    assert to_multiset(max_row_per_key(df, ["k"], ["a", "b"])) == to_multiset(
        [(1, 0, -1), (2, None, None)]
    )


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark):
    existing_df = create_df(spark, "k int, v int", [(1, 1), (2, 2), (2, 3), (None, 4)])
    updates_df = create_df(spark, "k int, v int", [(2, None), (None, 5), (3, 6)])
    assert to_multiset(upsert(existing_df, updates_df, ["k"])) == to_multiset(
        [(1, 1), (2, None), (None, 5), (3, 6)]
    )


def test_salted_left_join_matches_unsalted_join(spark):
    left_df = create_df(
        spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (None, 5)]
    )
    skewed_rows = (
        [(1, 0)] * 9
        + [(2, n) for n in range(5)]
        + [(3, None), (9, 9)]
        + [(None, 0)] * 9
    )
    right_df = create_df(spark, "k int, b int", skewed_rows).repartition(3)
    salted_df = salted_left_join(left_df, right_df, "k", hot_rows=3, salts=16)
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "k", "left"))


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    cycles = [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1003, 1000),
        (2000, 2001),
        (2001, 2000),
    ]
    roots_df = find_roots(
        create_df(spark, "node int, parent int", [*chain, *cycles, (3000, 4000)])
    )
    assert to_multiset(roots_df) == to_multiset(
        [
            *((node, 0, node) for node, _ in chain),
            *((node, None, None) for node, _ in cycles),
            (3000, 4000, 1),
        ]
    )


def test_connected_components_match_naive_union_find(spark):
    rng = Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(200, 400), rng.randrange(400, 600)) for _ in range(190)),
        *((999, leaf) for leaf in range(600, 700)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert to_multiset(components_df) == Counter(
        (node, min(members)) for node, members in components.items()
    )
