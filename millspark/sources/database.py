"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession


class ExportError(RuntimeError):
    """Raised when the target table's row count does not match the number of rows exported."""


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split_by: str | None = None,
    cuts: Sequence[int | datetime] = (),
) -> DataFrame:
    """Read a table over JDBC, using one connection per range partition.

    `cuts` lists the partition boundaries in ascending order. `split_by` is the partition column,
    written in the database's SQL dialect.
    """
    bounds = [_to_sql_literal(boundary) for boundary in cuts]
    predicates = None
    if bounds:
        predicates = [
            f"{split_by} < {bounds[0]} OR {split_by} IS NULL",
            *(
                f"{split_by} >= {low} AND {split_by} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{split_by} >= {bounds[-1]}",
        ]
    jdbc_options = {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **(properties or {}),
    }
    return spark.read.jdbc(url, table, predicates=predicates, properties=jdbc_options)


def read_jdbc_by_time(
    spark: SparkSession, url: str, table: str, time_col: str, num_partitions: int = 8
) -> DataFrame:
    """Read a full table in parallel, partitioned into equal-width ranges of `time_col`."""
    # Exclude timestamps from clocks reset to 1970, which would skew the partition bounds.
    # Those rows are read in the first partition, along with nulls.
    bounds_query = f"""(
        SELECT MIN({time_col}) AS earliest, MAX({time_col}) AS latest FROM {table}
        WHERE {time_col} >= {_to_sql_literal(datetime(1971, 1, 1))}
    ) extent"""
    earliest, latest = read_jdbc(spark, url, bounds_query).first()
    boundary_indices = range(1, num_partitions) if earliest else ()
    boundaries = [
        earliest + (latest - earliest) * i / num_partitions for i in boundary_indices
    ]
    return read_jdbc(spark, url, table, split_by=time_col, cuts=boundaries)


def _to_sql_literal(value: int | datetime) -> str:
    return (
        f"{{ts '{value:%Y-%m-%d %H:%M:%S}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
    attempts: int = 3,
) -> None:
    """Overwrite a staging table with `df`, in batches over at most `max_connections` connections.

    Each task commits independently, so a task retried after its commit inserts duplicates. The
    row count is therefore validated after the write and the table is reloaded on a mismatch. `df`
    is evaluated more than once, so pass a materialized table rather than an expensive query.
    """
    expected_count = df.count()
    jdbc_options = {
        "batchsize": "10000",
        "numPartitions": str(max_connections),
        **(properties or {}),
    }
    for _ in range(attempts):
        df.write.jdbc(url, table, mode="overwrite", properties=jdbc_options)
        count_query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        actual_count = read_jdbc(df.sparkSession, url, count_query, properties).first()[
            0
        ]
        if actual_count == expected_count:
            return
    raise ExportError(f"{table} holds {actual_count} rows instead of {expected_count}")
