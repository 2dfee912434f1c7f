"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_true(condition: ColumnOrName) -> Column:
    """Return whether the condition is true, treating null as false."""
    return as_column(condition).eqNullSafe(True)
