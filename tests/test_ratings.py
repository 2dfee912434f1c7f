import pytest

from millspark.reports.ratings import (
    RATING,
    run_coil_quality_rating,
    run_rated_coil_facts,
)
from millspark.warehouse.sql import NAMED_COIL_FACTS
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, to_multiset, write_plant
from tests.small_mill import make_coil, make_tracking_record


def inspected(coil_id, **overrides):
    targets = {"f_fmdelthktarg": 2.0, "f_fmdelwidtarg": 995.0}
    inspection_results = {"c_coilshape": "OK", "c_stripsurface": " ok"}
    return make_coil(coil_id, None, 0, 0, **(targets | inspection_results | overrides))


def test_rating_uses_worst_inspection_results_and_product_tolerances(spark, tmp_path):
    cases = [
        (inspected("on the limit", f_fmdelthkave=2.02), "A"),
        (inspected("thick", f_fmdelthkave=2.03), "B"),
        (inspected("thick plate", f_fmdelthkave=2.03), "A"),
        (inspected("narrow", f_fmdelwidave=990.0), "C"),
        (inspected("scrap", c_coilshape="NG", c_stripsurface="NG"), "D"),
        (inspected("unmeasured", f_fmdelthkave=float("nan")), "U"),
        (inspected("corrected", c_coilshape="NG"), "C"),
        (inspected("corrected", gt_historykeytm=at("21:00")), "A"),
        (inspected(None, c_coilshape="NG", c_stripsurface=None), "C"),
    ]
    source = write_plant(
        tmp_path,
        r_cnvact=[record for record, _ in cases],
        r_pdi=[{"c_coilid": "thick plate", "c_producttype": "PLATE"}],
        product_tolerances=[("PLATE", 1.5, None, None)],
    )
    assert to_multiset(
        run_coil_quality_rating(spark, source), "coil_id", "recorded_at", RATING
    ) == to_multiset(
        (record["c_coilid"], record["gt_historykeytm"], rating)
        for record, rating in cases
    )


def test_duplicate_fact_rows_keep_source_record_ratings(spark, tmp_path):
    records = [
        inspected("C1"),
        inspected("C1", c_coilshape="NG"),
        inspected(None, rejected=1),
    ]
    source = write_plant(
        tmp_path,
        r_cnvact=records,
        r_trkact=[make_tracking_record("C1", None, None)] * 2,
    )
    run_rated_coil_facts(spark, source)
    assert to_multiset(
        spark.table("marts_rated_coil_facts"), "fact_name", "coil_id", RATING
    ) == {
        ("completion", "C1", "A"): 2,
        ("completion", "C1", "C"): 2,
        ("rejection", None, "A"): 1,
    }


@pytest.mark.parametrize("plant", ["sample_plant", "hostile_plant", "empty_plant"])
def test_rating_does_not_add_or_drop_fact_rows(request, spark, plant):
    source = request.getfixturevalue(plant)
    facts = run_rated_coil_facts(spark, source).toArrow().drop_columns(RATING)
    assert_same_rows(facts, run_sql(NAMED_COIL_FACTS, source))
