"""Materialize intermediate tables in shared storage and run this package's code on executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from millspark.sources.files import WorkFolder, scratch_root

Batches = Iterator[pa.RecordBatch]

# Rows can be large, so use small row groups and frequent size checks to limit reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, folder: WorkFolder | None = None) -> DataFrame:
    """Write `rows` under `spark.checkpoint.dir` and read them back.

    The table survives lost executors, so the shuffle files behind it are released at once. It goes
    when `folder` is removed; without one it stays, for a lazy result to read.
    """
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        return (folder or WorkFolder(spark, scratch_root(spark))).keep(
            df, **_PARQUET_OPTIONS
        )


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application."""
    sc = spark.sparkContext
    package = __name__.partition(".")[0]
    with _ship_package_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(package), package)
        folder = WorkFolder(spark, scratch_root(spark))
        filename = f"{package}-sources.zip"
        folder.write_bytes(filename, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{filename}")
        _shipped_app_ids.add(sc.applicationId)


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's code on executors.

    Defaults to small Arrow batches unless the session already sets a size: each batch is held twice
    outside the executor's heap, and the operators only process a few megabytes at a time.
    """
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def _with_memory_cleanup(results: Iterator) -> Iterator:
    """Yield `results`, then free unused Arrow memory so idle workers don't stay at peak usage."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply a function from this package with `mapInArrow`."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_cleanup(func(batches)), schema)


def apply_batch_udf(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply a function from this package to `column` as a batched Arrow UDF."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_cleanup(map(func, arrays))

    prepare_session(spark)
    return arrow_udf(apply, return_type)(column)
