"""The data lake of raw sensor readings: Parquet files partitioned as `dt=YYYY-MM-DD/hour=HH`."""

import re
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    udf,
)

from millspark.functions.timestamps import MICROSECOND, in_time_range, to_utc, naive_utc
from millspark.sources import schemas
from millspark.sources.partitions import NULL_DATE_PARTITION, TimeLayout
from millspark.sources.tables import ParquetTable

LAKE_LAYOUT = TimeLayout("event_timestamp", hourly=True)

_FILE_FOLDER_PATTERN = r"(dt=([^/]+)/hour=[^/]+)/[^/]+$"

# For tables with one row per lake file. The date comes from the path, so keys map to partitions.
FILE_LAYOUT = TimeLayout(
    "source_file",
    time_of=lambda path: regexp_extract(path, _FILE_FOLDER_PATTERN, 2).try_cast("date"),
)


def file_metadata_columns() -> dict[str, Column]:
    """Return the manifest columns describing each row's source file, taken from `_metadata`."""
    return {
        "source_file": col("_metadata.file_path"),
        "file_size": col("_metadata.file_size"),
        "file_modified_at": to_utc("_metadata.file_modification_time"),
    }


def file_partition_path() -> Column:
    """Extract the `dt=.../hour=...` partition path from `source_file`."""
    return regexp_extract("source_file", _FILE_FOLDER_PATTERN, 1)


def folders_of_files(files_df: DataFrame) -> set[str]:
    return {
        row[0] for row in files_df.select(file_partition_path()).distinct().collect()
    }


class SignalLake(ParquetTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SIGNALS_SCHEMA, LAKE_LAYOUT)

    def append(self, signals_df: DataFrame) -> None:
        """Append readings, partitioned by event hour. Null timestamps go to the null partition."""
        self._writer(signals_df).mode("append").save(self.path)

    def folders_between(self, start: datetime, end: datetime) -> list[str]:
        """Return the hourly partition paths overlapping `[start, end)` for dates in the lake."""
        first, last = (
            f"dt={timestamp.date().isoformat()}/hour={timestamp.hour:02}"
            for timestamp in map(naive_utc, (start, end - MICROSECOND))
        )
        partitions = (
            f"{day}/hour={hour:02}" for day in self.folder.names() for hour in range(24)
        )
        return [partition for partition in partitions if first <= partition <= last]

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Return the readings in `[start, end)`, with the `dt` and `hour` partition columns."""
        return (
            self.scan(self.folders_between(start, end))
            .filter(in_time_range("event_timestamp", start, end))
            .withColumns(
                {"dt": col("dt").cast("date"), "hour": col("hour").cast("int")}
            )
        )

    def list_files(
        self, with_hash: bool = False, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return one row per file in the `lake_files` schema. Files are opened only for hashing.

        Spark scans skip zero-byte files, so those come from the scan's file listing and have a
        null modification time.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        scan_df = reader.load(self._paths(partitions))
        digest = sha2("content", 256) if with_hash else lit(None).cast("string")
        metadata_df = scan_df.withColumns(
            {**file_metadata_columns(), "file_hash": digest}
        )
        partition = file_partition_path()
        return (
            _listed_paths(scan_df)
            .join(metadata_df, "source_file", "left")
            .filter(
                partition != ""
                if partitions is None
                else partition.isin(sorted(partitions))
            )
            .withColumn("file_size", coalesce("file_size", lit(0)))
            .withColumn("batch_id", lit(None).cast("long"))
            .select(*schemas.LAKE_FILES_SCHEMA.names)
        )

    def file_days(self) -> set[str]:
        """Return the `FILE_LAYOUT` partitions for the lake's files, using only directory names."""
        dates = lit([name.removeprefix("dt=") for name in self.folder.names()])
        days_df = self.spark.range(1).select(
            explode(dates.cast("array<string>")).alias("day")
        )
        layout = TimeLayout("day", time_of=lambda day: col(day).try_cast("date"))
        return {NULL_DATE_PARTITION, *layout.folders(days_df)}

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read only the given files and add file metadata, ignoring corrupt or missing files."""
        partitions = {re.search(_FILE_FOLDER_PATTERN, path)[1] for path in paths}
        df = self.scan(partitions, ignoreCorruptFiles=True, ignoreMissingFiles=True)
        return df.withColumns(file_metadata_columns()).filter(
            col("source_file").isin(list(paths))
        )


def _listed_paths(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input files as a `source_file` column, keeping the paths in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    # Normalize URIs with no host: `inputFiles` uses `scheme:///`, but `_metadata` uses `scheme:/`.
    return paths_df.select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("source_file")
    )


def diagnose_read_error(path: Column) -> Column:
    """Return the reason a file could not be fully read, or null if it is valid but empty.

    Spark skips corrupt files without returning the error, so a UDF rereads the file in batches.
    """

    @udf("string", useArrow=True)
    def diagnose(uri: str) -> str | None:
        import pyarrow
        from pyarrow import fs, parquet

        try:
            filesystem, file_path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            with filesystem.open_input_file(file_path) as file:
                batches = parquet.ParquetFile(file, buffer_size=1 << 20).iter_batches()
                row_count = sum(batch.num_rows for batch in batches)
        except (pyarrow.ArrowException, OSError) as error:
            return str(error)
        return f"not all of its {row_count} rows could be read" if row_count else None

    return diagnose(path)


def read_signals(
    spark: SparkSession, lake: str, start: datetime, end: datetime
) -> DataFrame:
    """Read a time range from a signal lake, scanning only the overlapping hourly partitions."""
    return SignalLake(spark, lake).read_range(start, end)
