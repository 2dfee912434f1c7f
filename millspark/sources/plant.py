"""Readers for the raw source tables delivered by the plant systems."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from millspark.sources import schemas
from millspark.sources.database import read_jdbc, read_jdbc_by_time
from millspark.sources.files import materialize

# Source name -> (database table, timestamp column used to partition the JDBC read).
_DATABASE_TABLES = {
    "r_cnvact": ("history.r_cnvact", "gt_historykeytm"),
    "r_trkact": ("history.r_trkact", "gt_historykeytm"),
    "r_pdi": ("history.r_pdi", "gt_historykeytm"),
    "r_shift": ("operations.r_shift", None),
    "signals": ("signals", "event_timestamp"),
}


class SchemaError(ValueError):
    """A declared column is missing from a source or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the declared columns, raising `SchemaError` on missing columns or type mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with a declared schema.

    The file schema is validated first, because Spark silently reads missing columns as nulls.
    """
    conform_to_schema(spark.read.parquet(path), schema, path)
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema, path)


def read_catalog_source(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read a table or view from the session catalog and enforce the declared schema."""
    return conform_to_schema(spark.table(table), schema, table)


def read_database_source(
    spark: SparkSession, url: str, name: str, schema: StructType
) -> DataFrame:
    """Read a plant table over JDBC, cast numeric columns, and materialize it to scratch storage.

    Jobs scan a table more than once. Materializing keeps that load off the live database and gives
    every scan the same snapshot.
    """
    table, time_col = _DATABASE_TABLES.get(name, (name, None))
    df = (
        read_jdbc_by_time(spark, url, table, time_col)
        if time_col
        else read_jdbc(spark, url, table)
    )
    df = df.toDF(*map(str.lower, df.columns))
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    numeric_casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in schema
        if field.name in numeric_cols and isinstance(field.dataType, NumericType)
    }
    return materialize(conform_to_schema(df.withColumns(numeric_casts), schema, table))


@dataclass(frozen=True)
class Plant:
    """The plant's source tables, each loaded lazily on first access.

    `source` is a directory with one `NAME.parquet` file or directory per table, or the `jdbc:` URL
    of the plant's database.
    """

    spark: SparkSession
    source: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if str(self.source).startswith("jdbc:"):
            return read_database_source(self.spark, self.source, name, schema)
        return read_source(self.spark, f"{self.source}/{name}.parquet", schema)

    @cached_property
    def conversion(self) -> DataFrame:
        """Measurements and inspection results of finished coils."""
        return self._read("r_cnvact", schemas.CONVERSION_SCHEMA)

    @cached_property
    def tracking(self) -> DataFrame:
        """Timestamps at which each coil passed each station on its line."""
        return self._read("r_trkact", schemas.TRACKING_SCHEMA)

    @cached_property
    def plans(self) -> DataFrame:
        """Production plans, one row per revision."""
        return self._read("r_pdi", schemas.PLANS_SCHEMA)

    @cached_property
    def tolerances(self) -> DataFrame:
        """Allowed deviations from target coil dimensions, per product type."""
        return self._read("product_tolerances", schemas.PRODUCT_TOLERANCES_SCHEMA)

    @cached_property
    def roster(self) -> DataFrame:
        """The current roster of worked shifts."""
        return self._read("r_shift", schemas.ROSTER_SCHEMA)

    @cached_property
    def roster_extracts(self) -> DataFrame:
        """Historical snapshots of the full roster, each with an `extracted_at` timestamp."""
        return self._read("shift_extracts", schemas.ROSTER_EXTRACTS_SCHEMA)

    @cached_property
    def signals(self) -> DataFrame:
        """Raw sensor readings."""
        return self._read("signals", schemas.SIGNALS_SCHEMA)

    @cached_property
    def catalog(self) -> DataFrame:
        """The configured sensor series, with their locations and limits."""
        return self._read("signal_catalog", schemas.SIGNAL_CATALOG_SCHEMA)

    @cached_property
    def lake_files(self) -> DataFrame:
        """The inventory of uploaded signal files."""
        return self._read("lake_files", schemas.LAKE_FILES_SCHEMA)

    @cached_property
    def manifest(self) -> DataFrame:
        """The ingestion log, one row per signal file."""
        return self._read("file_manifest", schemas.MANIFEST_SCHEMA)
