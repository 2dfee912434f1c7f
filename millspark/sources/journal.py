"""Lightweight job state, persisted between runs as write-once files."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from millspark.sources.files import Folder


class Journal:
    """An append-only, single-writer log of JSON entries, with one numbered file per entry."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Count entries by exponential search to avoid listing an ever-growing directory."""
        upper_bound = 1
        while self._folder.exists(str(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda n: not self._folder.exists(str(n))
        )

    def append(self, entry: Any) -> int:
        """Append an entry atomically and return its offset."""
        offset = len(self)
        self._folder.write_marker(str(offset), json.dumps(entry))
        return offset

    def last(self, default: Any = None) -> Any:
        return self._entry(size - 1) if (size := len(self)) else default

    def read_by(self, consumer: str) -> int:
        """Return the number of entries that `consumer` has processed."""
        return self._progress(consumer).last(default=0)

    @contextmanager
    def unread_by(self, consumer: str) -> Iterator[list]:
        """Yield the unprocessed entries for `consumer` and commit its offset on success."""
        offset_log = self._progress(consumer)
        start, end = offset_log.last(default=0), len(self)
        yield [self._entry(offset) for offset in range(start, end)]
        if end > start:
            offset_log.append(end)

    def _progress(self, consumer: str) -> "Journal":
        return Journal(self._folder.spark, f"{self._folder.path}/read_by_{consumer}")

    def _entry(self, offset: int) -> Any:
        return json.loads(self._folder.read_marker(str(offset)))


def get_bucket_count(
    spark: SparkSession, target: str, setting: str, default: int
) -> int:
    """Return the bucket count for `target`, saved from `spark.millspark.<setting>` on first use.

    Existing data is bucketed with that count, so later sessions must use the same value.
    """
    settings_dir = Folder(spark, f"{target}/settings")
    if not settings_dir.exists(setting):
        num_buckets = int(spark.conf.get(f"spark.millspark.{setting}", str(default)))
        if num_buckets < 1:
            raise ValueError(f"spark.millspark.{setting} must be at least 1")
        settings_dir.write_marker(setting, str(num_buckets))
    return int(settings_dir.read_marker(setting))
