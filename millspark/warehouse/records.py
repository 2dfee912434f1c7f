"""Deduplicate raw tables to the latest record per coil.

The plant's tables are append-only, so corrections arrive as new records. The marts keep them all
so that the data tests can report duplicates. Use this module when each coil must be counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from millspark.functions.cleaning import positive
from millspark.operators.keyed import max_row_per_key

COIL_ID = "c_coilid"
RECORDED_AT = "gt_historykeytm"


def get_latest_records(raw_records: DataFrame, *columns: str) -> DataFrame:
    """Return the coil id and `columns` (default: all) of the latest record per non-null coil id.

    Timestamp ties are broken by the remaining columns in schema order, nulls lowest, so the result
    is independent of arrival order. Columns after the last requested one are pruned, since they
    could only break ties between records that produce the same output.
    """
    columns = columns or tuple(name for name in raw_records.columns if name != COIL_ID)
    sort_columns = [
        RECORDED_AT,
        *(name for name in raw_records.columns if name not in (COIL_ID, RECORDED_AT)),
    ]
    required_columns = sort_columns[: max(map(sort_columns.index, columns)) + 1]
    records_with_id = raw_records.filter(col(COIL_ID).isNotNull())
    return max_row_per_key(records_with_id, [COIL_ID], required_columns).select(
        COIL_ID, *columns
    )


def usable_weight() -> Column:
    """Return the first positive raw conversion weight (actual, then calculated), or null."""
    return coalesce(positive("f_coilactwt"), positive("f_coilcalwt"))
