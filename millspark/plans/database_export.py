"""Export the one-minute statistics to a relational database over JDBC."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, octet_length

from millspark.functions.timestamps import utc_now
from millspark.operators.percentiles import cut_points
from millspark.session import is_local
from millspark.signals.minutes import minute_statistics
from millspark.signals.readings import SERIES_KEY, nullify_non_finite
from millspark.sources.database import export_jdbc, read_jdbc
from millspark.sources.files import scratch_folder
from millspark.sources.plant import Plant

URL_CONFIG_KEY = "spark.millspark.export.url"

_MIN_ID_LENGTH = 64


def embedded_database_url(spark: SparkSession, name: str) -> str:
    """Return the JDBC URL of an in-memory Derby database, for trying the export without a server.

    Local mode only: the database lives in one JVM, so each executor process would see its own.
    """
    if not is_local(spark.sparkContext.master):
        raise ValueError(
            "on a cluster, pass the JDBC url of a database that executors can reach"
        )
    return f"jdbc:derby:memory:{uuid.uuid5(uuid.NAMESPACE_URL, name).hex};create=true"


def run_export_minutes_to_database(
    spark: SparkSession,
    source: str,
    url: str | None = None,
    table: str = "signal_minutes_buffer",
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bulk-load the minute statistics into a database buffer table and read them back.

    NaN and infinite readings are treated as null, since not every database can store them. `url`
    defaults to the Spark config `spark.millspark.export.url`. If neither is set, a local session
    falls back to an embedded database.
    """
    url = (
        url
        or spark.conf.get(URL_CONFIG_KEY, None)
        or embedded_database_url(spark, source)
    )
    signals = nullify_non_finite(Plant(spark, source).signals)
    with scratch_folder(spark) as scratch:
        stats = scratch.keep(
            minute_statistics(signals, utc_now()).drop("updated_at", "value_count")
        )
        # In some databases, Spark maps strings to a large object type, which cannot be a key.
        max_id_length = stats.agg(
            F.max(greatest(*map(octet_length, SERIES_KEY)))
        ).first()[0]
        varchar_size = max(max_id_length or 0, _MIN_ID_LENGTH)
        options = {
            "createTableColumnTypes": ", ".join(
                f"{name} VARCHAR({varchar_size})" for name in SERIES_KEY
            )
        }
        export_jdbc(stats, url, table, {**options, **(properties or {})}, connections)
        partition_bounds = cut_points(stats, "latest_batch_id", connections)
    return read_jdbc(
        spark, url, table, properties, '"latest_batch_id"', partition_bounds
    )
