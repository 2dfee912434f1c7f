"""Data quality tests for the warehouse.

Invalid rows are reported but never dropped, because dropping a coil would silently distort the
production figures.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millspark.functions.timestamps import utc_now
from millspark.operators.checks import (
    DataTestError,
    RowRule,
    Rules,
    UniqueRule,
    positive,
    describe_failed_rules,
    non_negative,
    quality_report,
    required,
    find_row_violations,
    unique,
)
from millspark.sources.files import Folder, materialize, resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table
from millspark.warehouse.coils import ATTRIBUTION_TIME, MASS_BALANCE
from millspark.warehouse.models import CoilModels

log = logging.getLogger(__name__)

# The 26 tests that a build must pass, by relation.
WAREHOUSE_RULES: Rules = {
    "int_coil_shift_attribution": [
        required("shift_id"),
        required("coil_id"),
        unique("coil_id"),
        unique("shift_id", "coil_id"),
    ],
    "int_shift_attribution_timestamp": [
        required("coil_id"),
        required(ATTRIBUTION_TIME),
    ],
    "int_coil_length": [
        required("coil_id"),
        required("thickness"),
        unique("coil_id"),
        non_negative("thickness"),
        MASS_BALANCE,
    ],
    "int_coil_process_duration": [
        required("coil_id"),
        required("process_duration_name"),
        required("process_duration_seconds"),
        unique("coil_id", "process_duration_name"),
        non_negative("process_duration_seconds"),
    ],
    "fact_coil_completion": [
        required("coil_id"),
        required("coil_completion_timestamp"),
        unique("coil_id"),
        positive("coil_weight"),
        positive("coil_completion_duration"),
    ],
    "fact_coil_rejection": [
        required("coil_id"),
        required("shift_key"),
        unique("coil_id"),
        positive("coil_completion_duration"),
    ],
    "agg_hourly_coil_production": [required("hour")],
}

# A zero cross-section silently produces a null length. These rules identify the affected coils.
CROSS_SECTION_RULES: Rules = {
    "int_coil_length": [positive("thickness"), positive("width")]
}


@dataclass(frozen=True)
class QualityResult:
    """Violation counts for all rules, and a description of each failed rule."""

    report: DataFrame
    failures: list[str]

    @property
    def passed(self) -> bool:
        return not self.failures

    def raise_if_failed(self) -> None:
        if self.failures:
            raise DataTestError(f"data tests failed: {'; '.join(self.failures)}")


def assess_quality(
    relations: Mapping[str, DataFrame], target: str, rules: Rules = WAREHOUSE_RULES
) -> QualityResult:
    """Evaluate `rules` and write the violation counts and run status under `target`."""
    report = publish_table(
        quality_report(relations, rules), target, "quality", "test_results"
    )
    result = QualityResult(report, describe_failed_rules(report))
    status = {
        "status": "passed" if result.passed else "failed",
        "failures": result.failures,
    }
    runs_folder = Folder(report.sparkSession, f"{target}/quality/runs")
    runs_folder.write_marker(
        f"{utc_now():%Y%m%dT%H%M%S.%f}.json", json.dumps(status, indent=2)
    )
    if result.passed:
        log.info("data tests passed")
    else:
        log.warning("data tests FAILED: %s", "; ".join(result.failures))
    return result


def find_duplicate_key_violations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys per uniqueness rule. `second_value` is the non-`coil_id` key value."""
    violations = []
    for relation, rules in WAREHOUSE_RULES.items():
        for rule in rules:
            if isinstance(rule, UniqueRule):
                other_key_columns = [
                    col(name) for name in rule.columns if name != "coil_id"
                ]
                second_value = (
                    other_key_columns[0]
                    if other_key_columns
                    else lit(None).cast("string")
                )
                violations.append(
                    rule.violations(relations[relation]).select(
                        lit(relation).alias("relation"),
                        lit(rule.name).alias("rule"),
                        "coil_id",
                        second_value.alias("second_value"),
                        "record_count",
                    )
                )
    return reduce(DataFrame.unionByName, violations)


def find_row_rule_violations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row-level rule violation with its coil id and the offending value."""
    violations = []
    for relation, rules in WAREHOUSE_RULES.items():
        df = relations[relation]
        row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
        row_rules += CROSS_SECTION_RULES.get(relation, [])
        coil_id = (
            col("coil_id") if "coil_id" in df.columns else lit(None).cast("string")
        )
        violations.append(
            find_row_violations(df, row_rules, "decimal(18,6)").select(
                lit(relation).alias("relation"),
                "rule",
                coil_id.alias("coil_id"),
                "bad_value",
            )
        )
    return reduce(DataFrame.unionByName, violations)


def _build_relations_to_validate(
    spark: SparkSession, source: str, rules: Rules
) -> dict[str, DataFrame]:
    models = CoilModels.of(Plant(spark, source)).joined_once(materialize)
    return {relation: getattr(models, relation) for relation in rules}


def run_quality_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    rules: Rules = WAREHOUSE_RULES,
) -> DataFrame:
    """Count the violations of every declared data test. If `strict`, raise on any violation."""
    relations = _build_relations_to_validate(spark, source, rules)
    result = assess_quality(relations, resolve_target(spark, target), rules)
    if strict:
        result.raise_if_failed()
    return result.report


def run_duplicate_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the keys that fail the uniqueness tests."""
    return find_duplicate_key_violations(
        _build_relations_to_validate(spark, source, WAREHOUSE_RULES)
    )


def run_row_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the coils that fail the not-null, sign and mass-balance tests."""
    return find_row_rule_violations(
        _build_relations_to_validate(spark, source, WAREHOUSE_RULES)
    )
