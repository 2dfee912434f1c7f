"""Maintain a table with the latest measurement record for each coil."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millspark import defaults
from millspark.functions.columns import is_true, not_null
from millspark.functions.timestamps import instant
from millspark.sources import schemas
from millspark.sources.files import resolve_target
from millspark.sources.indexed import IndexedTable
from millspark.sources.journal import get_bucket_count
from millspark.sources.partitions import TimeLayout
from millspark.sources.plant import Plant
from millspark.sources.tables import StoredTable
from millspark.warehouse.records import COIL_ID, RECORDED_AT, get_latest_records


def get_coil_bucket_count(spark: SparkSession, target: str) -> int:
    """The parts of a day of coils under `target`: `spark.millspark.coilBuckets`, by default 8."""
    return get_bucket_count(spark, target, "coilBuckets", 8)


def coil_table(
    spark: SparkSession,
    target: str,
    name: str,
    schema: StructType,
    layout: TimeLayout,
    key: str,
) -> IndexedTable:
    """Return an indexed table where updating a coil rewrites one bucket of its daily partition."""
    return IndexedTable(
        spark,
        f"{target}/{name}",
        schema,
        layout,
        key,
        get_coil_bucket_count(spark, target),
    )


def merge_coil_records(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge a batch with the existing records of its coils, keeping the latest record per coil."""
    return get_latest_records(
        batch_df.unionByName(existing_df.select(batch_df.columns))
    )


class CoilRecords:
    """The coil records table under `target`, with a quarantine for records missing a coil ID."""

    def __init__(self, spark: SparkSession, target: str):
        layout = TimeLayout(RECORDED_AT)
        schema = schemas.CONVERSION_SCHEMA
        self.table = coil_table(
            spark, target, "records/coil_records", schema, layout, COIL_ID
        )
        quarantine_path = f"{target}/quarantine/unidentified_coils"
        self.quarantine = StoredTable(spark, quarantine_path, schema, layout)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert raw conversion records. Batches may arrive out of order or more than once.

        Rows already quarantined by any earlier run are not appended again.
        """
        valid_df, invalid_df = (
            batch_df.filter(not_null(COIL_ID) == has_id) for has_id in (True, False)
        )
        if partitions := self.quarantine.layout.folders(invalid_df):
            self.quarantine.append(
                invalid_df.exceptAll(self.quarantine.recover().read(partitions))
            )
        existing_df = self.table.rows_of(valid_df)
        with self.table.replacing(
            existing_df, merge_coil_records(existing_df, valid_df)
        ):
            pass


def run_upsert_coil_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    late_from: datetime = defaults.LATE_DELIVERY[0],
    late_until: datetime = defaults.LATE_DELIVERY[1],
) -> DataFrame:
    """Upsert the coil measurements into a table that keeps each coil's latest record.

    The data is loaded in three batches. Records from `late_from` to `late_until` are treated as
    late-arriving and loaded last, together with records that have a null timestamp.
    """
    conversion = Plant(spark, source).conversion
    records = CoilRecords(spark, resolve_target(spark, target))
    is_early = col(RECORDED_AT) < instant(late_from)
    is_recent = col(RECORDED_AT) >= instant(late_until)
    for batch_filter in (is_early, is_recent, ~is_true(is_early | is_recent)):
        records.upsert(conversion.filter(batch_filter))
    return records.table.read().select(
        col(COIL_ID).alias("coil_id"),
        col(RECORDED_AT).alias("recorded_at"),
        col("gt_ejecttm").alias("eject_time"),
        col("f_coilactwt").alias("weight_actual"),
        col("b_isrejected").alias("rejected_flag"),
        col("c_rejectreason").alias("reject_reason"),
    )
