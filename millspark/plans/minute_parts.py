"""Maintain a minute table incrementally, reading each source file only once.

Each file's contribution to a bucket is stored as a partial aggregate (count, sum, min/max and
timestamps), and buckets are always recomputed from these partials. As a result, late files do not
require rereading earlier ones, a rewritten file's previous contribution can be retracted, and raw
files can be compacted or deleted without affecting the statistics.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from millspark.functions.columns import not_null
from millspark.functions.timestamps import MINUTE, instant, with_period
from millspark.operators.keyed import max_row_per_key
from millspark.plans.minute_tables import MINUTE_STATISTICS_SCHEMA, statistics_table
from millspark.signals.readings import BUCKET_KEY, EVENT_MINUTE, EVENT_TIME, SERIES_KEY
from millspark.sources.files import WorkFolder
from millspark.sources.journal import Journal
from millspark.sources.lake import FILE_LAYOUT
from millspark.sources.partitions import estimate_task_count
from millspark.sources.pruning import (
    TouchedMinutes,
    find_low_churn_partitions,
    minute_number,
)
from millspark.sources.schemas import LONG, NUMBER, TEXT, schema_of
from millspark.sources.tables import StoredTable

_PARTIALS_PER_TASK = 400_000

_PARTIAL_KEY = ["source_file", *BUCKET_KEY]
_PARTIALS_SCHEMA = StructType(
    [
        *(field for field in MINUTE_STATISTICS_SCHEMA if field.name != "avg_value"),
        *schema_of(value_sum=NUMBER, source_file=TEXT, load=LONG, minute_no=LONG),
    ]
)


def aggregate_file_partials(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per `file_key` and bucket. Incomplete readings get a null key."""
    # Tumbling windows drop rows with a null timestamp, so use a placeholder to retain them.
    filled = readings.withColumn(
        "time", coalesce(EVENT_TIME, instant(datetime(1970, 1, 1)))
    )
    minute = when(col(EVENT_TIME).isNotNull(), col("minute")).alias(EVENT_MINUTE)
    windowed = with_period(filled, "minute", "time", MINUTE)
    return windowed.groupBy("file_key", *SERIES_KEY, minute).agg(
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.count("*").alias("record_count"),
        F.min(EVENT_TIME).alias("first_event_timestamp"),
        F.max(EVENT_TIME).alias("last_event_timestamp"),
        F.max("batch_id").alias("latest_batch_id"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Compute statistics for each non-empty bucket, using the latest partial from each file."""
    priority_columns = ["load", "record_count"]
    order_by = [
        *priority_columns,
        *(
            name
            for name in partials.columns
            if name not in _PARTIAL_KEY + priority_columns
        ),
    ]
    return _sum_partials(
        max_row_per_key(partials.repartition(*BUCKET_KEY), _PARTIAL_KEY, order_by)
    )


def _sum_partials(partials: DataFrame) -> DataFrame:
    buckets = partials.groupBy(*BUCKET_KEY).agg(
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        try_divide(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"),
        F.sum("record_count").cast("int").alias("record_count"),
        F.min("first_event_timestamp").alias("first_event_timestamp"),
        F.max("last_event_timestamp").alias("last_event_timestamp"),
        F.max("latest_batch_id").alias("latest_batch_id"),
        F.max("updated_at").alias("updated_at"),
        F.sum("value_count").alias("value_count"),
    )
    return buckets.filter(col("record_count") > 0)


class MinutePartialStore:
    """Stores partials, the derived minute table and a partition change journal under `target`."""

    def __init__(self, spark: SparkSession, target: str):
        self.minutes = statistics_table(spark, target)
        self.layout = self.minutes.layout
        self.parts = StoredTable(
            spark, f"{target}/ingestion/minute_parts", _PARTIALS_SCHEMA, self.layout
        )
        # Producers may upload readings under any hour, so partitions can't be inferred from paths.
        self.folders_of_files = StoredTable(
            spark,
            f"{target}/ingestion/folders_of_files",
            schema_of(source_file=TEXT, folder=TEXT),
            FILE_LAYOUT,
        )
        self.loads = Journal(spark, f"{target}/ingestion/loads")

    def load(
        self,
        partials: DataFrame,
        reloaded_files: DataFrame | None,
        now: datetime,
        scratch: WorkFolder,
    ) -> None:
        """Append `partials`, retract earlier ones from `reloaded_files`, and update the buckets."""
        self.recover()
        partials = partials.filter(not_null(*BUCKET_KEY))
        if reloaded_files is not None:
            tombstones = scratch.keep(
                self._stored_parts_of(reloaded_files).select(*_PARTIAL_KEY).distinct()
            )
            tombstones = tombstones.withColumn("record_count", lit(0))
            partials = partials.unionByName(tombstones, allowMissingColumns=True)
        file_partitions = scratch.keep(self._places(partials))
        partial_counts = dict(
            file_partitions.groupBy("folder").sum("part_count").collect()
        )
        if not partial_counts:
            return
        self.parts.recover()
        self.minutes.recover()
        update_counts = {
            partition: count
            for partition, count in partial_counts.items()
            if self._is_known(partition)
        }
        load_id = self.loads.append(sorted(partial_counts))
        with self.loads.unread_by("minutes"):
            self.folders_of_files.append(file_partitions)
            metadata_columns = {
                "load": lit(load_id),
                "minute_no": minute_number(EVENT_MINUTE),
            }
            self.parts.append(
                partials.withColumns({**metadata_columns, "updated_at": instant(now)})
            )
            bounds = file_partitions.select(explode("ends").alias(EVENT_MINUTE))
            self._recombine(
                partial_counts,
                update_counts,
                load_id,
                TouchedMinutes.of(bounds, EVENT_MINUTE),
            )

    def recover(self) -> None:
        """Rebuild the partitions of an interrupted load from their partials."""
        with self.loads.unread_by("minutes") as pending_loads:
            if partitions := set().union(*pending_loads):
                self.minutes.rebuild(
                    merge_partials(self.parts.recover().read(partitions)), partitions
                )

    def _places(self, partials: DataFrame) -> DataFrame:
        """Return the `part_count` and min/max minute (`ends`) per file and partition (`folder`)."""
        partitioned = partials.withColumns(self.layout.values())
        file_partitions = partitioned.groupBy("source_file", *self.layout.names).agg(
            F.count("*").alias("part_count"),
            array(F.min(EVENT_MINUTE), F.max(EVENT_MINUTE)).alias("ends"),
        )
        return file_partitions.withColumn("folder", self.layout.stored_folder()).drop(
            *self.layout.names
        )

    def _stored_parts_of(self, files: DataFrame) -> DataFrame:
        file_partitions = self.folders_of_files.recover().read(
            FILE_LAYOUT.folders(files)
        )
        file_partitions = (
            file_partitions.join(files, "source_file", "left_semi")
            .select("folder")
            .distinct()
        )
        stored = self.parts.read({row.folder for row in file_partitions.collect()})
        return stored.join(files, "source_file", "left_semi")

    def _is_known(self, partition: str) -> bool:
        return self.parts.folder.exists(partition) or self.minutes.folder.exists(
            partition
        )

    def _recombine(
        self,
        partial_counts: dict[str, int],
        update_counts: dict[str, int],
        load_id: int,
        minutes: TouchedMinutes,
    ) -> None:
        """Recompute and write the buckets affected by a load.

        `partial_counts` holds the load's number of partials per partition. `update_counts` is the
        subset for partitions that already existed.
        """
        # New partitions have no superseded partials to drop and no stored buckets to preserve.
        new_partitions = set(partial_counts) - set(update_counts)
        num_tasks = estimate_task_count(
            self.parts.spark,
            sum(map(partial_counts.get, new_partitions)),
            _PARTIALS_PER_TASK,
        )
        buckets = _sum_partials(
            self.parts.read(new_partitions).repartitionByRange(
                num_tasks, EVENT_MINUTE, *SERIES_KEY
            )
        )
        low_churn = (
            find_low_churn_partitions(
                update_counts, self.minutes.row_counts(update_counts)
            )
            if update_counts
            else set()
        )
        for partitions, is_low_churn in (
            (low_churn, True),
            (set(update_counts) - low_churn, False),
        ):
            if partitions:
                buckets = buckets.unionByName(
                    self._updated(partitions, load_id, minutes, is_low_churn)
                )
        self.minutes.rebuild(buckets, partial_counts, gathered=True)

    def _updated(
        self,
        partitions: Collection[str],
        load_id: int,
        minutes: TouchedMinutes,
        is_low_churn: bool,
    ) -> DataFrame:
        """Return all buckets in `partitions` with the load applied, repartitioned for writing.

        In low-churn partitions, unchanged buckets are not shuffled.
        """
        partials = self.parts.read(partitions).filter(
            minutes.overlap("minute_no", "minute_no")
        )
        changed_keys = partials.filter(col("load") == load_id).select(*BUCKET_KEY)
        changed_keys = (
            broadcast(changed_keys)
            if is_low_churn
            else changed_keys.hint("shuffle_hash")
        )
        unchanged = self.minutes.read(partitions).join(
            changed_keys, BUCKET_KEY, "left_anti"
        )
        recomputed = merge_partials(
            partials.join(changed_keys, BUCKET_KEY, "left_semi")
        )
        if is_low_churn:
            return unchanged.unionByName(self.minutes.gather(recomputed))
        return self.minutes.gather(unchanged.unionByName(recomputed))
