"""Versioned storage for small tables that cannot be rebuilt and so are never overwritten."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millspark.sources.journal import Journal
from millspark.sources.tables import ParquetTable, empty_dataframe


class VersionedTable:
    """A table that writes each snapshot to a new directory and commits it with one journal entry.

    Readers always see a complete snapshot. Older snapshots are retained until you expire them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._versions = Journal(spark, f"{path}/versions")

    def location(self) -> str | None:
        """Return the path of the current snapshot, for use by other Parquet readers."""
        current_version = self._versions.last()
        return current_version and f"{self.path}/{current_version['folder']}"

    def note(self) -> Any:
        """Return the metadata committed with the current snapshot."""
        return self._versions.last(default={}).get("note")

    def read(self) -> DataFrame:
        if location := self.location():
            return self.spark.read.schema(self.schema).parquet(location)
        return empty_dataframe(self.spark, self.schema)

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Atomically commit `df` as a new snapshot, with `note` (any JSON value) as metadata."""
        snapshot_dir = f"state-{len(self._versions)}-{uuid.uuid4().hex}"
        ParquetTable(self.spark, f"{self.path}/{snapshot_dir}", self.schema).create(df)
        self._versions.append({"folder": snapshot_dir, "note": note})
