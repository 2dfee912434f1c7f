"""Data quality checks. Each check returns the violating rows, so an empty result is a pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from millspark.functions.columns import any_of, is_true


class DataTestError(RuntimeError):
    """Raised when a table violates a rule that must hold for the job to continue."""


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. A row fails if the SQL `condition` is false; a null result passes."""

    kind: str
    column: str
    condition: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"

    def fails(self) -> Column:
        return is_true(~expr(self.condition))

    def violations(self, df: DataFrame) -> DataFrame:
        return check_expression(df, expr(self.condition))


@dataclass(frozen=True)
class UniqueRule:
    """A unique constraint. Single-column keys ignore nulls; composite keys treat nulls as equal."""

    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"unique:{'+'.join(self.columns)}"

    def applies(self) -> Column:
        return col(self.columns[0]).isNotNull() if len(self.columns) == 1 else lit(True)

    def violations(self, df: DataFrame) -> DataFrame:
        grouped = df.filter(self.applies()).groupBy(*self.columns)
        return grouped.agg(count("*").alias("record_count")).filter(
            col("record_count") > 1
        )


Rule = RowRule | UniqueRule
Rules = Mapping[str, Sequence[Rule]]


def required(column: str) -> RowRule:
    return RowRule("not_null", column, f"`{column}` IS NOT NULL")


def non_negative(column: str) -> RowRule:
    return RowRule("non_negative", column, f"`{column}` >= 0")


def positive(column: str) -> RowRule:
    return RowRule("positive", column, f"`{column}` > 0")


def unique(*columns: str) -> UniqueRule:
    return UniqueRule(columns)


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(~condition)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return required(column).violations(df)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    return non_negative(column).violations(df)


def check_range(
    df: DataFrame,
    column: str,
    min_value: object = None,
    max_value: object = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows where `column` is out of range. A bound of None leaves that side unbounded."""
    value = col(column)
    low = lit(min_value)
    high = lit(max_value)
    in_range = (
        (value >= low) & (value <= high)
        if inclusive
        else (value > low) & (value < high)
    )
    return check_expression(df, in_range)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of `column` with their `record_count`."""
    return unique(column).violations(df)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their `record_count`."""
    return unique(*columns).violations(df)


def enforce_rule(df: DataFrame, rule: RowRule) -> DataFrame:
    """Add a lazy assertion to `df` that fails the query on the first row violating `rule`."""
    message = concat(lit(f"{rule.name} is violated by "), to_json(struct(*df.columns)))
    return df.filter(assert_true(~rule.fails(), message).isNull())


def quality_report(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return one row per relation and rule: `relation`, `rule`, `violations`, `passed`."""
    counts = _union(
        _count_violations(tables[relation], relation_rules).select(
            lit(relation).alias("relation"), "*"
        )
        for relation, relation_rules in rules.items()
    )
    return counts.withColumn("passed", col("violations") == 0)


def describe_failed_rules(report: DataFrame) -> list[str]:
    """Return a summary line for each failed rule in a `quality_report`."""
    failed = report.filter(~col("passed")).collect()
    return sorted(f"{row.relation} {row.rule} ({row.violations})" for row in failed)


def validate_primary_key(df: DataFrame, relation: str, key_cols: Sequence[str]) -> None:
    """Raise `DataTestError` unless `key_cols` are all non-null and unique in combination."""
    rules = {relation: [*map(required, key_cols), unique(*key_cols)]}
    if failures := describe_failed_rules(quality_report({relation: df}, rules)):
        raise DataTestError("; ".join(failures))


def find_row_violations(
    df: DataFrame, rules: Sequence[RowRule], value_type: str
) -> DataFrame:
    """Return each invalid row once per violated rule, adding `rule` and `bad_value` columns."""
    violations = []
    for rule in rules:
        value = lit(None) if rule.kind == "not_null" else col(rule.column)
        violation = struct(
            lit(rule.name).alias("rule"), value.try_cast(value_type).alias("bad_value")
        )
        violations.append(when(rule.fails(), violation))
    invalid_df = df.filter(any_of(rule.fails() for rule in rules))
    return invalid_df.select("*", inline(array_compact(array(*violations))))


def _count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations of all rules in a single scan, with one grouping set per unique key."""
    flag_cols = {
        rule: f"_fails_{i}" for i, rule in enumerate(rules) if isinstance(rule, RowRule)
    }
    unique_keys = {
        frozenset(rule.columns) for rule in rules if isinstance(rule, UniqueRule)
    }
    columns = sorted(set().union(*unique_keys))

    failure_counts = [count_if(name).alias(name) for name in flag_cols.values()]
    flagged_df = df.withColumns(
        {name: rule.fails() for rule, name in flag_cols.items()}
    )
    if unique_keys:
        grouped_df = flagged_df.groupingSets(
            [*sorted(map(sorted, unique_keys)), []], *columns
        ).agg(
            grouping_id().alias("_level"), count("*").alias("_copies"), *failure_counts
        )
    else:
        grouped_df = flagged_df.agg(lit(0).alias("_level"), *failure_counts)

    def is_grouped_by(key_cols: Sequence[str]) -> Column:
        excluded_bits = (
            bit
            for bit, column in enumerate(reversed(columns))
            if column not in key_cols
        )
        return col("_level") == sum(1 << bit for bit in excluded_bits)

    def count_rule_violations(rule: Rule) -> Column:
        if isinstance(rule, UniqueRule):
            return count_if(
                is_grouped_by(rule.columns) & rule.applies() & (col("_copies") > 1)
            )
        return coalesce(F.sum(when(is_grouped_by(()), col(flag_cols[rule]))), lit(0))

    counts = (
        struct(
            lit(rule.name).alias("rule"),
            count_rule_violations(rule).alias("violations"),
        )
        for rule in rules
    )
    return grouped_df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
