"""Slowly changing dimension (SCD) type 2 history: every version of a key and its validity period."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from millspark.functions.keys import surrogate_key
from millspark.functions.timestamps import instant, format_timestamp


def get_current_versions(history: DataFrame) -> DataFrame:
    return history.filter(col("valid_to").isNull())


def snapshot_scd2(
    history: DataFrame | None, source: DataFrame, key: str, as_of: datetime | str
) -> DataFrame:
    """Merge a source snapshot into the SCD2 `history`, which is None on the first run.

    `as_of` is the snapshot timestamp, or the name of a column that holds it. With a column,
    multiple snapshots are merged in time order in a single pass.

    A new version is created when a key first appears and whenever any column changes. Keys missing
    from the source keep their current version. Returns the source columns followed by `scd_id`,
    `updated_at`, `valid_from` and `valid_to`. The query fails on a null key, on conflicting rows
    for the same key and timestamp, and on a row older than its key's current version, since each
    would corrupt the history.
    """
    columns = [name for name in source.columns if name != as_of]
    observed_at = col(as_of) if isinstance(as_of, str) else instant(as_of)
    states = source.select(
        *columns, observed_at.alias("valid_from"), lit(False).alias("_stored")
    )
    if history is not None:
        current_versions = get_current_versions(history).select(*columns, "valid_from")
        states = states.unionByName(current_versions.withColumn("_stored", lit(True)))

    # Each key has one row per snapshot, so the number of snapshots bounds the window size.
    key_window = Window.partitionBy(key).orderBy("valid_from", desc("_stored"))
    record = struct(*columns)
    states = states.withColumns(
        {
            "_changed": ~record.eqNullSafe(lag(record).over(key_window)),
            "_before": lag("valid_from").over(key_window),
        }
    )
    violation = (
        when(col(key).isNull(), "is null")
        .when(
            col("_stored") & col("_before").isNotNull(),
            "has a row before its open version",
        )
        .when(
            col("_changed") & (col("_before") == col("valid_from")),
            "has two states at one time",
        )
    )
    message = concat_ws(" ", lit(f"cannot snapshot: {key}"), key, violation)
    starts_version = when(violation.isNull(), col("_changed")).otherwise(
        raise_error(message)
    )
    versions = states.filter(starts_version).select(
        *columns,
        surrogate_key(key, format_timestamp("valid_from"), separator="|").alias(
            "scd_id"
        ),
        col("valid_from").alias("updated_at"),
        "valid_from",
        lead("valid_from").over(key_window).alias("valid_to"),
    )
    if history is None:
        return versions
    return versions.unionByName(history.filter(col("valid_to").isNotNull()))
