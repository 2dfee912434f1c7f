"""Array expressions that run in near-linear time in the length of the text or array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

_PAGE_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a Hillis-Steele prefix scan of an integer array. `combine` must be associative."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: coalesce(combine(get(totals, i - stride), total), total),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(initial))) - 1), initial, scan_step
        )

    return let(values.cast("array<int>"), scan)


def split_into_pages(text: Column) -> Column:
    """Split text into pages for `paged_substring`, as plain `substring` scans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`) from `split_into_pages` output. Requires `start` >= 0."""
    first_page, last_page = (
        floor(pos / _PAGE_SIZE).cast("int") for pos in (start, greatest(start, end))
    )
    page_text = array_join(
        transform(sequence(first_page, last_page), lambda i: get(pages, i)), ""
    )
    return substring(page_text, start % _PAGE_SIZE + 1, end - start)
