"""Helpers for building small test inputs. Columns omitted from a row default to null."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millspark.sources import schemas

EPOCH = datetime(1970, 1, 1)

PLANT_SCHEMAS = {
    "r_cnvact": schemas.CONVERSION_SCHEMA,
    "r_trkact": schemas.TRACKING_SCHEMA,
    "r_pdi": schemas.PLANS_SCHEMA,
    "r_shift": schemas.ROSTER_SCHEMA,
    "shift_extracts": schemas.ROSTER_EXTRACTS_SCHEMA,
    "signals": schemas.SIGNALS_SCHEMA,
    "signal_catalog": schemas.SIGNAL_CATALOG_SCHEMA,
    "lake_files": schemas.LAKE_FILES_SCHEMA,
    "file_manifest": schemas.MANIFEST_SCHEMA,
    "product_tolerances": schemas.PRODUCT_TOLERANCES_SCHEMA,
}

Rows = Iterable[Mapping | tuple]


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a datetime for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02} {time_of_day}")


def create_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Rows = ()
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_file(
    path: str | Path, schema: StructType, rows: Rows, **options: object
) -> Path:
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path, **options)
    return path


def write_plant(folder: Path, **tables: Rows) -> str:
    """Write the plant source tables as Parquet files. Omitted tables are written empty."""
    for name, schema in PLANT_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", schema, tables.pop(name, ()))
    assert not tables, f"no such tables: {set(tables)}"
    return str(folder)


def make_reading(
    event_time: datetime | None,
    value: float | None,
    batch=1,
    device="pump",
    signal="pressure",
):
    return (device, signal, event_time, value, batch)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))
