"""Convert the plant's encodings and placeholders to typed values and nulls."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    trim,
    try_make_timestamp_ntz,
    upper,
    when,
)

from millspark.functions.columns import ColumnOrName, as_column
from millspark.functions.timestamps import instant

MEASURE_TYPE = "decimal(12,4)"

# Sentinel that the plant systems write for a missing timestamp.
PLACEHOLDER_TIME = datetime(1970, 1, 1)

# yyyyMMddHHmmss. Spark would accept year 0 and second 60, so the pattern rules them out.
_LOCAL_TIME_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"
_LOCAL_TIME_FIELDS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def measure(raw: ColumnOrName) -> Column:
    """Cast to four decimal places, rounding half away from zero. Return null if the cast fails."""
    return as_column(raw).try_cast(MEASURE_TYPE)


def weight(raw: ColumnOrName) -> Column:
    """Cast a weight to `MEASURE_TYPE`, replacing zero ("not weighed") with null."""
    return nullif(measure(raw), lit(0).cast(MEASURE_TYPE))


def flag(raw: ColumnOrName) -> Column:
    """Map 1 to true, 0 to false and unknown codes to null (a plain cast would make them true)."""
    code = as_column(raw)
    return when(code.isin(0, 1), code == 1)


def is_flag_set(raw: ColumnOrName) -> Column:
    """Return whether a raw flag equals 1, treating null as false."""
    return as_column(raw).eqNullSafe(1)


def known_time(raw: ColumnOrName) -> Column:
    """Replace the placeholder timestamp with null."""
    return nullif(as_column(raw), instant(PLACEHOLDER_TIME))


def local_time(raw: ColumnOrName) -> Column:
    """Parse a `yyyyMMddHHmmss` local timestamp, returning null for invalid input."""
    text = as_column(raw)
    fields = (
        text.substr(start, length).try_cast("int")
        for start, length in _LOCAL_TIME_FIELDS
    )
    return when(text.rlike(_LOCAL_TIME_PATTERN), try_make_timestamp_ntz(*fields))


def is_finite(value: ColumnOrName) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(as_column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(is_finite(value) & (as_column(value) > 0), as_column(value))


def category(text: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered code, defaulting to UNKNOWN if null or blank."""
    return coalesce(nullif(upper(trim(text)), lit("")), lit("UNKNOWN"))


def normalize_id(text: ColumnOrName) -> Column:
    """Trim and lowercase a device or signal id."""
    return lower(trim(text))
