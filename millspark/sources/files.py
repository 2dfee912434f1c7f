"""Utilities for Hadoop-compatible file systems and scratch space shared across the cluster."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millspark.session import is_local


class Folder:
    """A folder on HDFS, an object store or a mounted disk, accessed via Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._locate().getFileSystem(hadoop_conf)

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def create(self) -> None:
        self._system.mkdirs(self._locate())

    def names(self, subpath: str = "") -> list[str]:
        """List the direct children of this folder or `subpath`; empty if the path is missing."""
        if not self.exists(subpath):
            return []
        entries = self._system.listStatus(self._locate(subpath))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def usage(self, subpath: str = "") -> tuple[int, int]:
        """Return the file count and total size in bytes."""
        summary = self._system.getContentSummary(self._locate(subpath))
        return summary.getFileCount(), summary.getLength()

    def adopt(self, path: str, name: str) -> None:
        """Move a staged file or folder into this folder as `name`, which must not already exist."""
        destination = self._locate(name)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._hadoop_path(path), destination):
            raise OSError(f"could not move {path} to {self.path}/{name}")

    def write_marker(self, name: str, text: str = "") -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._locate(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def read_marker(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class WorkFolder(Folder):
    """A new, uniquely named working folder. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def keep(
        self, rows: DataFrame, name: str | None = None, **options: str
    ) -> DataFrame:
        """Write `rows` to this folder as Parquet with the given `options`, and read them back.

        The materialized copy survives executor loss and gives Spark accurate size statistics for
        choosing a join strategy.
        """
        location = f"{self.path}/{name or uuid.uuid4().hex}"
        rows.write.options(**options).parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def remove_marker(self, name: str) -> None:
        self._system.delete(self._locate(name), False)

    def remove(self) -> None:
        self._system.delete(self._locate(), True)


def scratch_root(spark: SparkSession) -> str:
    """This application's part of `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster does not, since its
    executors could not see one another's files there.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_dir.rstrip('/')}/millspark-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millspark-"))
    return sc.getCheckpointDir()


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return the job's output path: `target` if given, otherwise a new path in scratch space."""
    return str(target) if target else f"{scratch_root(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch space so they can be reused without recomputation."""
    spark = rows.sparkSession
    return WorkFolder(spark, scratch_root(spark)).keep(rows)


class IterationCheckpointer:
    """Checkpoints each iteration's result to scratch space and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: WorkFolder | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        folder = WorkFolder(self._spark, scratch_root(self._spark))
        checkpointed = folder.keep(rows)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpointed


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[WorkFolder]:
    """Yield a scratch folder for one step of a long-running job and delete it on exit."""
    folder = WorkFolder(spark, scratch_root(spark))
    try:
        yield folder
    finally:
        folder.remove()
