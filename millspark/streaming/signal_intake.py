"""Streaming ingestion of raw signal files into minute statistics, the fact and a cleaned lake."""

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
)
from pyspark.sql.streaming import StreamingQuery

from millspark.functions.timestamps import HOUR, with_period
from millspark.operators.checks import DataTestError
from millspark.plans.file_ingestion import SignalIngestion
from millspark.plans.minute_tables import read_statistics
from millspark.plans.signal_fact import SignalFact
from millspark.signals.readings import EVENT_TIME, SERIES_KEY, is_complete
from millspark.sources import schemas
from millspark.sources.files import WorkFolder, scratch_folder
from millspark.sources.lake import LAKE_LAYOUT, SignalLake
from millspark.sources.partitions import TimeLayout, estimate_task_count
from millspark.sources.plant import Plant, SchemaError, read_source
from millspark.sources.pruning import MAX_BROADCAST_ROWS
from millspark.sources.tables import LoadLog, empty_dataframe
from millspark.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    arrival_stream,
    split_into_batches,
    file_stream,
    replay_stream,
    replay_signals,
    start_stream,
)

log = logging.getLogger(__name__)

_READING_KEY = [EVENT_TIME, *SERIES_KEY]


def _start_lake_stream(
    ingestion: SignalIngestion,
    lake: str,
    checkpoint: str,
    pace: Pace,
    post_load_hook: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    signal_lake = SignalLake(ingestion.spark, lake)
    ingestion.load_known(signal_lake)
    post_load_hook()

    def process_batch(new_files: DataFrame, _micro_batch_id: int) -> None:
        ingestion.load_arrived(
            signal_lake, until=new_files.agg(F.max("file_modified_at")).first()[0]
        )
        post_load_hook()

    return start_stream(
        arrival_stream(ingestion.spark, lake, pace), process_batch, checkpoint, pace
    )


def start_signal_ingestion(
    spark: SparkSession,
    lake: str,
    target: str,
    checkpoint: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge new signal lake files into the minute table and record them in the manifest.

    By default the query stops after processing all available files. With a `pace` such as
    `EVERY_MINUTE` it runs indefinitely.

    The stream only discovers files; each micro-batch reads them with the declared schema. The
    manifest tracks which files are loaded, so the checkpoint can be reset at any time. Rewritten,
    incomplete and failed files are reprocessed at startup and in micro-batches.
    """
    checkpoint = checkpoint or f"{target}/checkpoints/signal_minutes"
    return _start_lake_stream(SignalIngestion(spark, target), lake, checkpoint, pace)


def start_signal_fact_refresh(
    spark: SparkSession,
    lake: str,
    catalog: str,
    target: str,
    checkpoint: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest a signal lake and keep the signal fact table in sync with the lake and `catalog`.

    A failed refresh is logged without stopping ingestion, and the next refresh catches up. With an
    available-now trigger, this blocks until the query ends and raises if the final refresh fails.
    """
    ingestion = SignalIngestion(spark, target)
    fact = SignalFact(spark, target)

    def refresh_fact() -> None:
        fact.refresh(read_source(spark, catalog, schemas.SIGNAL_CATALOG_SCHEMA))

    def try_refresh_fact() -> None:
        try:
            refresh_fact()
        except (DataTestError, Py4JJavaError, PySparkException, SchemaError):
            log.exception("the signal fact could not be updated; ingestion goes on")

    checkpoint = checkpoint or f"{target}/checkpoints/signal_minutes"
    query = _start_lake_stream(ingestion, lake, checkpoint, pace, try_refresh_fact)
    if not pace.interval:
        query.awaitTermination()
        refresh_fact()
    return query


def cleaned_lake(spark: SparkSession, target: str) -> LoadLog:
    return LoadLog(
        spark, f"{target}/lake/cleaned_signals", schemas.SIGNALS_SCHEMA, LAKE_LAYOUT
    )


def incomplete_readings(spark: SparkSession, target: str) -> LoadLog:
    return LoadLog(
        spark, f"{target}/quarantine/incomplete_readings", schemas.SIGNALS_SCHEMA
    )


def _read_duplicate_candidates(
    cleaned: LoadLog, readings: DataFrame, scratch: WorkFolder
) -> DataFrame:
    """Return a superset of the cleaned readings that match `readings` on device and minute."""
    join_keys = ["device_id", "hour_start"]
    by_device_hour = with_period(readings, "hour_start", EVENT_TIME, HOUR).groupBy(
        *join_keys
    )
    time_ranges = scratch.keep(
        by_device_hour.agg(array(F.min(EVENT_TIME), F.max(EVENT_TIME)).alias("ends"))
    )
    candidates = cleaned.around(time_ranges.select(explode("ends").alias(EVENT_TIME)))
    partition = TimeLayout("hour_start", hourly=True).folder_of()
    device_hours = time_ranges.filter(
        partition.isin(sorted(cleaned.table.stored_folders()))
    ).select(*join_keys)
    if device_hours.count() > MAX_BROADCAST_ROWS:
        return candidates
    candidates = with_period(candidates, "hour_start", EVENT_TIME, HOUR)
    return candidates.join(broadcast(device_hours), join_keys, "left_semi")


def _deduplicate_new_readings(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate `readings` and drop any in `existing`, in one time-range-partitioned shuffle."""
    seen = existing.select(*readings.columns, lit(True).alias("seen"))
    combined = readings.withColumn("seen", lit(False)).unionByName(seen)
    sort_order = desc("seen"), asc_nulls_last("batch_id")
    dedup_window = Window.partitionBy(*_READING_KEY, "value").orderBy(*sort_order)
    partitioned = combined.repartitionByRange(
        estimate_task_count(combined.sparkSession, combined.count()), *_READING_KEY
    )
    ranked = partitioned.withColumn("copy", row_number().over(dedup_window))
    return ranked.filter((col("copy") == 1) & ~col("seen")).select(*readings.columns)


def start_reading_deduplication(
    spark: SparkSession, signals: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append deduplicated readings to the cleaned lake and quarantine incomplete ones.

    Duplicates have the same event time, so however late one arrives, only that minute of the
    cleaned lake has to be scanned for the original.
    """
    cleaned = cleaned_lake(spark, target)
    quarantine = incomplete_readings(spark, target)

    def process_batch(readings: DataFrame, micro_batch_id: int) -> None:
        quarantine.append(readings.filter(~is_complete()), micro_batch_id)
        existing = empty_dataframe(spark, schemas.SIGNALS_SCHEMA)
        with scratch_folder(spark) as scratch:
            if cleaned.table.recover().exists():
                candidates = _read_duplicate_candidates(
                    cleaned, readings, scratch
                ).filter(col("load") != micro_batch_id)
                existing = scratch.keep(candidates.select(*readings.columns))
            cleaned.append(
                _deduplicate_new_readings(readings.filter(is_complete()), existing),
                micro_batch_id,
                gathered=True,
            )

    stream = file_stream(spark, signals, schemas.SIGNALS_SCHEMA, pace)
    return start_stream(
        stream, process_batch, f"{target}/checkpoints/cleaned_signals", pace
    )


def _replay_lake(
    spark: SparkSession, source: str, start_query: Callable[..., StreamingQuery]
) -> str:
    return replay_stream(
        spark,
        start_query,
        land=lambda readings, lake: SignalLake(spark, lake).append(readings),
        lake=split_into_batches(Plant(spark, source).signals, "batch_id"),
    )


def run_ingest_signals(spark: SparkSession, source: str) -> DataFrame:
    """Stream all readings through a lake into the minute table, and return that table."""
    target = _replay_lake(spark, source, start_signal_ingestion)
    return read_statistics(SignalIngestion(spark, target).minutes)


def run_refresh_signal_fact(spark: SparkSession, source: str) -> DataFrame:
    """Stream all readings through a lake and the minute table into the signal fact table."""
    start_query = partial(
        start_signal_fact_refresh, catalog=f"{source}/signal_catalog.parquet"
    )
    return SignalFact(spark, _replay_lake(spark, source, start_query)).table.read()


def run_stream_deduplicate_readings(spark: SparkSession, source: str) -> DataFrame:
    """Stream all readings and return them deduplicated within and across batches."""
    return cleaned_lake(
        spark, replay_signals(spark, source, start_reading_deduplication)
    ).read()
