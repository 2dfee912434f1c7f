"""Deterministic surrogate keys that stay stable across table rebuilds."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from millspark.functions.columns import ColumnOrName, as_column

# Replaces nulls, which `concat_ws` would otherwise skip. Matches the dbt-utils sentinel so that
# keys generated with that package stay valid.
_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName, separator: str = "-") -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined by `separator`."""
    strings = (
        coalesce(as_column(col).cast("string"), lit(_NULL_SENTINEL)) for col in columns
    )
    return md5(concat_ws(separator, *strings))
