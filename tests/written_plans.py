"""Capture the physical plans of a job's table writes, which its returned DataFrame doesn't show."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

# Tag via Spark config: unlike the session object, it propagates to streaming micro-batches.
_PLAN_TAG_KEY = "spark.millspark.test.planTag"
_plans_by_tag: dict[str, list[str]] = {}


def get_recorded_write_plans(spark: SparkSession) -> list[str]:
    """Return a list that collects this session's write plans while `recording_writes` is active."""
    spark.conf.set(_PLAN_TAG_KEY, tag := uuid.uuid4().hex)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return _plans_by_tag.setdefault(tag, [])


@contextmanager
def recording_writes() -> Iterator[None]:
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df):
        if tag := df.sparkSession.conf.get(_PLAN_TAG_KEY, None):
            _plans_by_tag[tag].append(
                df._jdf.queryExecution().executedPlan().toString()
            )
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield
