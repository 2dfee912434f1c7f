"""Run the selected tests' jobs concurrently, since on small data a job mostly waits for Spark."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_for_module(
    request: pytest.FixtureRequest, work: Callable, *parameters: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `work` once per combination of `parameters` values in the module's selected tests."""
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in parameters)
        for item in request.session.items
        if item.module is request.module
        and hasattr(item, "callspec")
        and set(parameters) <= set(item.callspec.params)
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {case: pool.submit(work, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
