"""SCD Type 2 history of the shift roster and the shift dimension built from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from millspark.functions.keys import surrogate_key
from millspark.functions.timestamps import instant
from millspark.operators.history import get_current_versions, snapshot_scd2
from millspark.operators.joins import lookup_join
from millspark.warehouse.staging import SHIFT_COLUMNS, passthrough, apply_column_mapping

SHIFT_PERIOD_COLUMNS = ["shift_id", "shift_start", "shift_end"]
EXTRACTED_AT = "extracted_at"
_SHIFT_EXTRACT_KEY = [EXTRACTED_AT, "c_shiftcode"]


def get_valid_shift_periods(roster: DataFrame) -> DataFrame:
    """Return distinct `SHIFT_PERIOD_COLUMNS` rows from the raw roster, dropping any with nulls."""
    periods = roster.select("c_shiftcode", "gt_starttime", "gt_endtime").toDF(
        *SHIFT_PERIOD_COLUMNS
    )
    return periods.dropna().distinct()


def with_extract_timestamp(roster: DataFrame, as_of: datetime) -> DataFrame:
    """Add `as_of` to the raw roster as its extraction timestamp."""
    return roster.select(instant(as_of).alias(EXTRACTED_AT), "*")


def split_ambiguous(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `extracts` into unambiguous rows (one per shift and extract) and ambiguous rows.

    Identical rows count as one. A row is ambiguous, and cannot be versioned, if its shift code is
    null or the same extract contains a conflicting row for that code.
    """
    attributes = struct(
        *(name for name in extracts.columns if name not in _SHIFT_EXTRACT_KEY)
    )
    unambiguous = (
        extracts.filter(col("c_shiftcode").isNotNull())
        .groupBy(*_SHIFT_EXTRACT_KEY)
        .agg(F.min(attributes).alias("least"), F.max(attributes).alias("greatest"))
        .filter(col("least") == col("greatest"))
        .select(*_SHIFT_EXTRACT_KEY, "least.*")
    )
    return unambiguous, lookup_join(
        extracts, unambiguous, _SHIFT_EXTRACT_KEY, "left_anti"
    )


def update_shift_history(history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Apply the snapshots in `extracts` to `history`, treating ambiguous shifts as absent."""
    unambiguous, _ = split_ambiguous(extracts)
    staged = apply_column_mapping(
        unambiguous, {**SHIFT_COLUMNS, EXTRACTED_AT: (EXTRACTED_AT, passthrough)}
    )
    return snapshot_scd2(history, staged, "shift_id", EXTRACTED_AT)


def build_shift_dimension(history: DataFrame) -> DataFrame:
    """Add a surrogate key that stays stable when a version is closed or the table is rebuilt.

    The string form of `valid_from` includes fractional seconds only when they are non-zero, so
    versions within the same second also get distinct keys.
    """
    return history.select(
        surrogate_key("shift_id", "valid_from").alias("shift_key"), "*"
    )


def lookup_shift_key(coils: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the current `shift_key` of each coil's shift, regardless of production time."""
    current_versions = get_current_versions(dimension).select("shift_id", "shift_key")
    return lookup_join(coils, current_versions, ["shift_id"])


def compare_shift_versions(
    coils: DataFrame, dimension: DataFrame, time_column: str
) -> DataFrame:
    """Add the key and crew of each coil's shift, both current and as of `time_column`."""
    current_versions = get_current_versions(dimension).select(
        "shift_id",
        col("shift_key").alias("current_key"),
        col("group_name").alias("current_group"),
    )
    all_versions = dimension.select(
        col("shift_id").alias("versioned_shift"),
        col("shift_key").alias("key_then"),
        col("group_name").alias("group_then"),
        "valid_from",
        "valid_to",
    )
    # No version has a null shift code. Null-safe equality is only used to keep the join splittable.
    as_of_condition = (
        col("shift_id").eqNullSafe(col("versioned_shift"))
        & (col("valid_from") <= col(time_column))
        & (col("valid_to").isNull() | (col(time_column) < col("valid_to")))
    )
    return (
        lookup_join(coils, current_versions, ["shift_id"])
        .join(all_versions, as_of_condition, "left")
        .select(
            *coils.columns, "current_key", "current_group", "key_then", "group_then"
        )
    )
