from decimal import Decimal

import pytest

from tests.background import started_for_module
from tests.rows import to_multiset, write_plant
from tests.worked_cases import WORKED_CASES


def to_rounded_multiset(rows):
    return to_multiset(
        [
            round(float(value), 7) if isinstance(value, float | Decimal) else value
            for value in row
        ]
        for row in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_case(name):
        case = WORKED_CASES[name]
        result_df = case.job(
            spark.newSession(), write_plant(base_dir / name, **case.tables)
        )
        return result_df.filter(case.where).selectExpr(case.columns.split()).collect()

    with started_for_module(request, run_case, "name") as futures:
        yield futures


@pytest.mark.parametrize("name", WORKED_CASES)
def test_job_matches_hand_computed_results(results, name):
    assert to_rounded_multiset(results[name,].result()) == to_rounded_multiset(
        WORKED_CASES[name].expected
    )
