"""Helpers for starting file streams and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from millspark.functions.timestamps import to_utc, instant
from millspark.operators.percentiles import cut_points
from millspark.sources.files import scratch_folder, resolve_target
from millspark.sources.plant import Plant


@dataclass(frozen=True)
class Pace:
    """Trigger settings: a processing-time `interval` such as "1 minute", or available-now if unset.

    `max_files` limits the files per trigger, spreading a backlog over several micro-batches.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()
EVERY_MINUTE = Pace("1 minute")


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, trigger: Pace
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if trigger.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d")


def file_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: Pace
) -> DataFrame:
    """Stream Parquet files recursively from `path` using an explicit schema."""
    return _build_stream_reader(spark, schema, trigger).parquet(str(path))


def arrival_stream(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Stream `file_modified_at` for each file anywhere under `path`, without reading contents."""
    schema = "path string, modificationTime timestamp_ltz, length long, content binary"
    files = (
        _build_stream_reader(spark, schema, trigger)
        .format("binaryFile")
        .load(str(path))
    )
    return files.select(to_utc("modificationTime").alias("file_modified_at"))


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Pace,
) -> StreamingQuery:
    """Call `process_batch(df, batch_id)` per micro-batch. A restart may replay the last batch."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    return writer.option("checkpointLocation", str(checkpoint)).start()


def split_into_batches(
    rows: DataFrame, arrival_column: str, max_batches: int = 3
) -> list[DataFrame]:
    """Split `rows` into at most `max_batches` batches ordered by `arrival_column`, nulls last."""
    arrival = col(arrival_column)
    boundaries = [
        instant(boundary) if isinstance(boundary, datetime) else lit(boundary)
        for boundary in cut_points(rows, arrival_column, max_batches)
    ]
    if not boundaries:
        return [rows]
    predicates = [
        arrival <= boundaries[0],
        *((arrival > low) & (arrival <= high) for low, high in pairwise(boundaries)),
        (arrival > boundaries[-1]) | arrival.isNull(),
    ]
    return [rows.filter(predicate) for predicate in predicates]


def _append(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


def replay_stream(
    spark: SparkSession,
    start_query: Callable[..., StreamingQuery],
    land: Callable[[DataFrame, str], None] = _append,
    **inputs: Sequence[DataFrame],
) -> str:
    """Replay batches through a stream and return the new target path containing its output tables.

    `inputs` maps each input directory parameter of `start_query` to its batches. Each round writes
    one batch per input using `land`, then runs the query until it catches up. Every batch is thus
    processed as its own micro-batch, with a query restart in between.
    """
    target = resolve_target(spark, None)
    with scratch_folder(spark) as landing_dir:
        input_dirs = {name: f"{landing_dir.path}/{name}" for name in inputs}
        for batches in zip_longest(*inputs.values()):
            for input_dir, batch_df in zip(input_dirs.values(), batches, strict=True):
                if batch_df is not None:
                    land(batch_df, input_dir)
            start_query(spark, target=target, **input_dirs).awaitTermination()
    return target


def replay_signals(
    spark: SparkSession, source: str, start_query: Callable[..., StreamingQuery]
) -> str:
    """Run `replay_stream` with the plant's readings, in arrival order, as the `signals` input."""
    return replay_stream(
        spark,
        start_query,
        signals=split_into_batches(Plant(spark, source).signals, "batch_id"),
    )
