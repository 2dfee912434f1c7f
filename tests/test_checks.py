import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from millspark.operators import checks
from tests.rows import to_multiset, create_df

ROWS = [
    ("a", "x", -1),
    ("a", "x", 0),
    ("A", None, 5),
    (None, None, None),
    (None, None, 9),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "id string, part string, size int", ROWS)


def test_nulls_fail_only_not_null_check(rows):
    assert checks.check_not_null(rows, "size").count() == 1
    assert to_multiset(checks.check_non_negative(rows, "size"), "size") == to_multiset(
        [(-1,)]
    )
    assert to_multiset(
        checks.check_expression(rows, col("size") < 9), "size"
    ) == to_multiset([(9,)])


@pytest.mark.parametrize(
    ("bounds", "outside"),
    [
        ({"min_value": 0, "inclusive": False}, [-1, 0]),
        ({"min_value": 0, "max_value": 5}, [-1, 9]),
        ({"max_value": 5, "inclusive": False}, [5, 9]),
    ],
)
def test_range_check(rows, bounds, outside):
    violations = checks.check_range(rows, "size", **bounds).collect()
    assert sorted(row.size for row in violations) == outside


def test_nulls_count_as_duplicates_only_in_composite_keys(rows):
    assert to_multiset(checks.check_unique(rows, "id")) == to_multiset([("a", 2)])
    duplicates_df = checks.check_unique_combination(rows, ["id", "part"])
    assert to_multiset(duplicates_df) == to_multiset([("a", "x", 2), (None, None, 2)])


def test_quality_report_counts_match_rule_violations(rows):
    rules = [
        checks.unique("id"),
        checks.unique("size"),
        checks.unique("part", "id"),
        checks.required("part"),
        checks.positive("size"),
    ]
    report_df = checks.quality_report(
        {"t": rows, "none": rows.limit(0)}, {"t": rules, "none": rules}
    )
    expected = [("t", rule.name, rule.violations(rows).count()) for rule in rules]
    expected += [("none", rule.name, 0) for rule in rules]
    assert to_multiset(report_df, "relation", "rule", "violations") == to_multiset(
        expected
    )
    assert checks.describe_failed_rules(report_df)[0] == "t not_null:part (3)"


def test_enforce_rule_passes_valid_rows_and_raises_with_invalid_row(rows):
    rule = checks.non_negative("size")
    assert checks.enforce_rule(rows.filter("id IS NULL"), rule).count() == 2
    with pytest.raises(
        PySparkException, match='non_negative:size is violated by .*"size":-1'
    ):
        checks.enforce_rule(rows, rule).count()
