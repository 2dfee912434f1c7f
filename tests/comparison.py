"""Compare results as multisets of rows: floats within a tolerance, other types exactly."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, source: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-8, 1e-8, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.fill_null(pc.equal(actual, expected), True).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    columns = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]}, expected {columns[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names if len(actual) else ():
        mismatches = np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: {actual.take(mismatches[:2]).to_pylist()}, "
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )
