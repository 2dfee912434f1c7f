"""Publish models by layer, as session-scoped temporary views or persistent tables."""

from pyspark.sql import DataFrame, SparkSession

from millspark.sources.partitions import TimeLayout
from millspark.sources.tables import StoredTable


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Register `df` as the temporary view `<layer>_<name>` and return the view."""
    view_name = f"{layer}_{name}"
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def publish_table(
    df: DataFrame, target: str, layer: str, name: str, layout: TimeLayout | None = None
) -> DataFrame:
    """Overwrite the table at `<target>/<layer>/<name>` and return a view of the stored rows.

    Intended for derived tables, where an interrupted build is recovered by rerunning it.
    """
    table = StoredTable(df.sparkSession, f"{target}/{layer}/{name}", df.schema, layout)
    table.rebuild(df)
    return publish_view(table.read(), layer, name)


def register_table(
    spark: SparkSession,
    target: str,
    layer: str,
    name: str,
    layout: TimeLayout | None = None,
    location: str | None = None,
) -> None:
    """Register a published table in the catalog as `<layer>.<name>` for use by other sessions.

    This is an external table that points to the `publish_table` output by default. Register it
    again after a change to update its location and partitions.
    """
    table = f"`{layer}`.`{name}`"
    location = location or f"{target}/{layer}/{name}"
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped_path}'")
    else:
        columns = spark.table(f"{layer}_{name}").schema.toDDL()
        partition_ddl = (
            ", ".join(f"{column} STRING" for column in layout.names) if layout else ""
        )
        clause = partition_ddl and f"PARTITIONED BY ({partition_ddl})"
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {clause} LOCATION '{escaped_path}'"
        )
    if layout:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
