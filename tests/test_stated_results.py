"""Verify that each job matches its reference SQL on realistic, edge-case and empty datasets."""

import pytest

from tests.background import started_for_module
from tests.comparison import assert_same_rows, run_sql
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.written_plans import recording_writes, get_recorded_write_plans

PLANTS = ("sample_plant", "hostile_plant", "empty_plant")
parametrize_all_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def results(request, spark):
    sources = {plant: request.getfixturevalue(plant) for plant in PLANTS}

    def run_job(job, plant):
        session = spark.newSession()
        write_plans = get_recorded_write_plans(session) if plant == PLANTS[0] else []
        result_df = job(session, sources[plant])
        rows = result_df.toArrow()
        return rows, "\n".join(
            [*write_plans, result_df._jdf.queryExecution().executedPlan().toString()]
        )

    with recording_writes(), started_for_module(
        request, run_job, "job", "plant"
    ) as futures:
        yield futures


@parametrize_all_jobs
@pytest.mark.parametrize("plant", PLANTS)
def test_job_matches_reference_sql(request, results, job, plant):
    rows, _ = results[job, plant].result()
    assert_same_rows(
        rows, run_sql(REFERENCE_SQL_BY_JOB[job], request.getfixturevalue(plant))
    )
    assert len(rows) or plant == "empty_plant", "the data does not exercise this job"


@parametrize_all_jobs
@pytest.mark.parametrize("plant", PLANTS[:1])
def test_physical_plans_have_no_nested_loop_joins_or_python_udfs(results, job, plant):
    _, plan = results[job, plant].result()
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan
