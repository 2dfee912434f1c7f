"""Test sketch error bounds and edge cases that the generated plant data is unlikely to cover."""

import math
from datetime import timedelta

import numpy as np
import pytest

from millspark.signals import sql, volume
from millspark.signals.anomalies import dominant_cycle
from millspark.signals.baselines import clipped_baselines
from millspark.signals.correlation import signal_correlation
from millspark.sources.plant import Plant
from millspark.sources.schemas import SIGNAL_CATALOG_SCHEMA, SIGNALS_SCHEMA
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, to_multiset, create_df, make_reading

parametrize_all_plants = pytest.mark.parametrize(
    "plant", ["sample_plant", "hostile_plant", "empty_plant"]
)


@parametrize_all_plants
def test_approx_quantiles_are_observed_values_within_rank_error(request, spark, plant):
    source = request.getfixturevalue(plant)
    values_sql = f"SELECT device_id, signal_id, v: list(value) FROM {sql.FINITE_READINGS} GROUP BY ALL"
    series = {
        (r["device_id"], r["signal_id"]): r["v"]
        for r in run_sql(values_sql, source).to_pylist()
    }
    actual = volume.run_approx_signal_quantiles(spark, source).collect()
    assert len(actual) == len(series)
    for row in actual:
        values = np.array(series[row.device_id, row.signal_id])
        assert row[2:5] == (len(values), values.min(), values.max())
        for estimate, probability in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


@parametrize_all_plants
def test_merged_sketches_estimate_distinct_counts(request, spark, plant):
    source = request.getfixturevalue(plant)
    period_starts = {
        "day": "event_timestamp",
        "week": "date_trunc('week', event_timestamp)",
        "all": "NULL",
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT (device_id, signal_id)),
                   count(DISTINCT (device_id, signal_id, event_timestamp))
            FROM {sql.READINGS} GROUP BY 1, 2"""
        for grain, start in period_starts.items()
    )
    exact_counts = {
        row[:2]: row[2:]
        for row in (tuple(r.values()) for r in run_sql(counts_sql, source).to_pylist())
    }
    actual = volume.run_approx_distinct_activity(spark, source).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        key: row[0] for key, row in exact_counts.items()
    }
    for row in actual:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_blockwise_correlation_matches_reference_sql(spark, hostile_plant):
    plant = Plant(spark, hostile_plant)
    correlations_df = signal_correlation(plant.signals, plant.catalog, block_size=3)
    assert_same_rows(correlations_df, run_sql(sql.SIGNAL_CORRELATION, hostile_plant))


def test_constant_series_has_null_correlation(spark):
    value_fns = {"down": lambda n: -n, "flat": lambda n: 3, "up": lambda n: 2 * n}
    readings = [
        make_reading(at(f"10:{n:02}"), value_fn(n), signal=name)
        for name, value_fn in value_fns.items()
        for n in range(40, 60)
    ]
    catalog_rows = [
        {"device_id": "pump", "signal_id": name, "line_id": "L1"} for name in value_fns
    ]
    correlations_df = signal_correlation(
        create_df(spark, SIGNALS_SCHEMA, readings),
        create_df(spark, SIGNAL_CATALOG_SCHEMA, catalog_rows),
    )
    assert to_multiset(
        correlations_df.selectExpr("signal_a", "signal_b", "round(correlation, 9)")
    ) == to_multiset([("down", "flat", None), ("down", "up", -1), ("flat", "up", None)])


def test_sigma_clipping_removes_outliers_iteratively_up_to_max_passes(spark):
    values = {
        "peeled": [0.1] * 50 + [1e3, 1e9],
        "endless": [0.0] * 50 + [1e3, 1e6, 1e9, 1e12],
    }
    readings = [
        make_reading(at("10:00"), v, signal=name)
        for name in values
        for v in values[name]
    ]
    baselines_df = clipped_baselines(
        create_df(spark, SIGNALS_SCHEMA, readings), max_passes=3
    )
    actual = {row.signal_id: row[2:] for row in baselines_df.collect()}
    assert actual["peeled"] == (2, 50, 2, 0.1, 0.0)
    retained_values = np.array(values["endless"][:51])
    assert actual["endless"] == pytest.approx(
        (3, 51, 3, retained_values.mean(), retained_values.std())
    )


def test_detects_dominant_cycle_with_irregular_sampling(spark):
    seconds = [7 * n + n % 5 for n in range(600) if not 200 < n < 260]
    readings = [
        make_reading(
            at("10:00") + timedelta(seconds=t), 400 + 3 * math.sin(math.tau * t / 150)
        )
        for t in seconds
    ]
    cycle = dominant_cycle(create_df(spark, SIGNALS_SCHEMA, readings)).first()
    assert (cycle.period_seconds, cycle.amplitude) == (150, pytest.approx(3, abs=0.1))
