"""Held-out accuracy of the models, measured here rather than taken from their own records."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from millspark import defaults
from millspark.learning import sql
from millspark.learning.coil_outcomes import (
    run_predict_process_duration,
    run_predict_reject_risk,
    run_predict_thickness_from_signals,
)
from millspark.learning.device_states import run_cluster_operating_states
from millspark.learning.forecast import run_forecast_signals
from millspark.learning.reject_causes import run_explain_rejections
from millspark.warehouse.sql import LATEST_CONVERSION
from tests.background import started_for_module
from tests.comparison import assert_same_rows, run_sql
from tests.rows import PLANT_SCHEMAS, at, write_plant

# Each model's job, the column that it learns, and the SQL for all its other columns.
MODELS = {
    run_predict_reject_risk: ("risk", sql.COILS_TO_SCORE_FOR_RISK),
    run_predict_process_duration: (
        "predicted_seconds",
        sql.COILS_TO_SCORE_FOR_DURATION,
    ),
    run_predict_thickness_from_signals: (
        "predicted_thickness",
        sql.COILS_TO_SCORE_FOR_THICKNESS,
    ),
    run_forecast_signals: ("forecast", sql.MINUTES_TO_FORECAST),
    run_cluster_operating_states: ("state_no", sql.STANDARDIZED_POINTS),
}
PLANTS = ("sample_plant", "hostile_plant", "empty_plant")
SPIKED_MINUTE = 30


def parametrize_job(job, *plants):
    return pytest.mark.parametrize(("job", "plant"), [(job, plant) for plant in plants])


def read_plant_tables(plant):
    return {
        name: pq.read_table(f"{plant}/{name}.parquet").to_pylist()
        for name in PLANT_SCHEMAS
    }


def since(rows, column, split):
    return [row for row in rows if row[column] and row[column] >= split]


@pytest.fixture(scope="module")
def altered_plant(sample_plant, tmp_path_factory):
    """The sample plant with other outcomes for the coils that the models are scored on."""
    tables = read_plant_tables(sample_plant)
    for row in since(
        tables["r_cnvact"], "gt_historykeytm", defaults.COIL_MODELS_TRAINED_UNTIL
    ):
        row["b_isrejected"] = {0: 1, 1: 0}.get(row["b_isrejected"])
    for row in since(
        tables["r_cnvact"], "gt_historykeytm", defaults.SIGNAL_MODELS_TRAINED_UNTIL
    ):
        row["f_fmdelthkave"] = 99.0
    return write_plant(tmp_path_factory.mktemp("altered"), **tables)


@pytest.fixture(scope="module")
def hurried_plant(sample_plant, tmp_path_factory):
    """The sample plant with other process times for the coils that the models are scored on."""
    tables = read_plant_tables(sample_plant)
    for row in since(
        tables["r_trkact"], "gt_fceextracttm", defaults.COIL_MODELS_TRAINED_UNTIL
    ):
        row["gt_dczdotm"] = row["gt_fceextracttm"] + timedelta(minutes=1)
    return write_plant(tmp_path_factory.mktemp("hurried"), **tables)


@pytest.fixture(scope="module")
def spiked_plant(sample_plant, tmp_path_factory):
    """The sample plant with other values in one minute of every hour that is forecast."""
    tables = read_plant_tables(sample_plant)
    for row in since(
        tables["signals"], "event_timestamp", defaults.SIGNAL_MODELS_TRAINED_UNTIL
    ):
        if row["event_timestamp"].minute == SPIKED_MINUTE and row["value"]:
            row["value"] += 1000
    return write_plant(tmp_path_factory.mktemp("spiked"), **tables)


@pytest.fixture(scope="module")
def stalled_plant(tmp_path_factory):
    """A plant whose coils are rejected exactly when they stall at the finishing entry."""
    conversion, tracking = [], []
    for number in range(300):
        coil, stalled = f"C{number}", number % 10 == 0
        conversion.append({"c_coilid": coil, "b_isrejected": int(stalled)})
        off = {
            "gt_fetdotm": 60 + 90 * stalled + number % 7,
            "gt_t1dotm": 20 + number % 11,
        }
        times = {
            name: at("10:00") + timedelta(seconds=stay) for name, stay in off.items()
        }
        tracking.append(
            {
                "c_coilid": coil,
                "gt_fetputm": at("10:00"),
                "gt_t1putm": at("10:00"),
                **times,
            }
        )
    return write_plant(
        tmp_path_factory.mktemp("stalled"), r_cnvact=conversion, r_trkact=tracking
    )


@pytest.fixture(scope="module")
def trained(request, spark, tmp_path_factory):
    """Gives the rows and the target folder of a job on a plant."""
    names = (*PLANTS, "altered_plant", "hurried_plant", "spiked_plant", "stalled_plant")
    sources = {name: request.getfixturevalue(name) for name in names}
    folder = tmp_path_factory.mktemp("models")

    def run(job, plant):
        target = folder / plant / job.__name__
        return job(spark.newSession(), sources[plant], str(target)).toArrow(), target

    with started_for_module(request, run, "job", "plant") as futures:
        yield lambda *key: futures[key].result() if key in futures else run(*key)


@pytest.fixture
def result(trained, job, plant):
    return trained(job, plant)[0].to_pandas()


@pytest.mark.parametrize("job", MODELS)
@pytest.mark.parametrize("plant", PLANTS)
def test_every_row_is_scored_and_the_run_is_recorded(request, trained, job, plant):
    (rows, target), (learned, others) = trained(job, plant), MODELS[job]
    assert_same_rows(
        rows.drop_columns(learned), run_sql(others, request.getfixturevalue(plant))
    )
    assert np.isfinite(rows[learned].to_numpy()).all()

    (record,) = Path(target).glob("models/*/*/run.json")
    run = json.loads(record.read_text())
    assert run["parameters"]["learner"] and run["quality"]
    assert (record.parent / "pipeline" / "metadata").exists()


@pytest.mark.parametrize(
    ("job", "plant"),
    [
        (run_predict_reject_risk, "altered_plant"),
        (run_predict_thickness_from_signals, "altered_plant"),
        (run_predict_process_duration, "hurried_plant"),
    ],
)
def test_the_outcomes_of_scored_coils_influence_no_prediction(trained, job, plant):
    altered = trained(job, plant)[0]
    original = trained(job, "sample_plant")[0]
    with pytest.raises(AssertionError):
        assert_same_rows(altered, original)
    columns = ["coil_id", MODELS[job][0]]
    assert_same_rows(altered.select(columns), original.select(columns))


@parametrize_job(run_forecast_signals, "spiked_plant")
def test_a_minute_does_not_influence_its_own_forecast(trained, job, plant):
    def forecasts(rows):
        minutes = rows["event_time_minute"].to_pandas().dt.minute
        return rows.filter((minutes == SPIKED_MINUTE).to_numpy()).drop_columns(
            "actual_value"
        )

    altered = forecasts(trained(job, plant)[0])
    assert len(altered)
    assert_same_rows(altered, forecasts(trained(job, "sample_plant")[0]))


@parametrize_job(run_predict_reject_risk, "sample_plant")
def test_risk_ranks_rejects_first_and_matches_their_rate(result):
    rejected, good = (
        result.risk[result.is_rejected == verdict].to_numpy()
        for verdict in (True, False)
    )
    assert np.mean(rejected[:, None] > good) >= 0.72
    assert result.risk.between(0, 1).all()
    assert result.risk.mean() == pytest.approx(result.is_rejected.mean(), abs=0.05)


@parametrize_job(run_predict_process_duration, "sample_plant")
def test_predicted_durations_beat_the_standard_time(result):
    actual = result.actual_seconds.astype(float)
    assert (actual - result.predicted_seconds).abs().mean() <= 0.6 * (
        actual - 2100
    ).abs().mean()


@parametrize_job(run_predict_thickness_from_signals, "sample_plant")
def test_predicted_thickness_beats_the_target(result):
    def error(estimate):
        return (
            (result.measured_thickness - estimate).abs() / result.target_thickness
        ).mean()

    assert error(result.predicted_thickness) <= 0.8 * error(result.target_thickness)


@parametrize_job(run_forecast_signals, "sample_plant")
def test_the_forecast_beats_repeating_the_last_value(result):
    def error(estimate):
        return np.sqrt(((result.actual_value - estimate) ** 2).mean())

    assert error(result.forecast) <= 0.95 * error(result.previous_value)


@parametrize_job(run_cluster_operating_states, "sample_plant")
def test_four_states_explain_most_of_the_scatter(result):
    points = result[["temperature_z", "pressure_z"]]
    within = (
        ((points - points.groupby(result.state_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(result.state_no) == {0, 1, 2, 3}
    assert within <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()


@parametrize_job(run_explain_rejections, *PLANTS)
def test_every_rejected_coil_gets_ranked_causes(request, plant, result):
    rejected = f"SELECT c_coilid FROM {LATEST_CONVERSION} WHERE b_isrejected = 1"
    expected = run_sql(rejected, request.getfixturevalue(plant))[0].to_pylist()
    assert set(result.coil_id) == set(expected)
    for _, causes in result.sort_values("place").groupby("coil_id"):
        assert list(causes.place) == [1, 2, 3][: len(causes)]
        assert (
            causes.odds_ratio.is_monotonic_decreasing and causes.odds_ratio.min() >= 1
        )


@parametrize_job(run_explain_rejections, "stalled_plant")
def test_a_planted_cause_is_named(result):
    assert len(result) == 30
    assert set(result.factor) == {"fet_duration"}
    assert (result.observed > result.typical).all()


def test_a_rare_flag_and_a_sensor_of_any_name_can_be_the_cause(spark, tmp_path):
    recharged = range(3)
    flooded = range(10, 40)
    signal = "coolant `flow`.rate"
    conversion = []
    tracking = []
    plans = []
    signals = []
    for number in range(4000):
        coil = {"c_coilid": f"C{number}"}
        time = at("00:00") + timedelta(minutes=number)
        conversion.append(
            coil | {"b_isrejected": int(number in recharged or number in flooded)}
        )
        plans.append(coil | {"b_recharged": int(number in recharged)})
        stay = {
            "c_lineid": "L1",
            "gt_t1putm": time,
            "gt_t1dotm": time + timedelta(seconds=30),
        }
        tracking.append(coil | stay)
        signals.append(
            ("valve", signal, time, 10.0 + number % 3 + 20 * (number in flooded), 1)
        )
    catalog = [
        {"device_id": "valve", "signal_id": signal, "line_id": "L1", "station": "t1"}
    ]
    tables = {
        "r_cnvact": conversion,
        "r_trkact": tracking,
        "r_pdi": plans,
        "signals": signals,
    }
    causes = run_explain_rejections(
        spark, write_plant(tmp_path, signal_catalog=catalog, **tables)
    )
    expected = {f"C{n}": "is_recharged" for n in recharged}
    expected |= {f"C{n}": f"t1_{signal}" for n in flooded}
    assert {
        row.coil_id: row.factor for row in causes.where("place = 1").collect()
    } == expected
