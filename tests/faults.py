"""Fault injection helpers that simulate an application crash at a chosen step of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from millspark.sources.tables import ParquetTable


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Fail the first `owner.method` call that satisfies `when` and assert that the block raises."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_before_write(table_name: str, nth: int = 1):
    """Inject a failure just before the `nth` write to the named table."""
    writes = []

    def should_fail(table: ParquetTable, *_) -> bool:
        writes.append(table.path.rpartition("/")[2])
        return writes[-1] == table_name and writes.count(table_name) == nth

    return stopping_at(ParquetTable, "_writer", should_fail)
