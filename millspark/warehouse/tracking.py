"""Reshape raw tracking records for production line analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from millspark.functions.cleaning import known_time
from millspark.functions.columns import not_null
from millspark.sources.schemas import STATION_TIMES, STATIONS
from millspark.warehouse.records import COIL_ID


def unpivot_station_visits(
    tracking_df: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Unpivot each record with a non-null line ID into one row per station.

    The output columns are `coil_id`, `line_id`, `station`, `on_at` and `off_at`.
    """
    visits = (
        struct(
            lit(station).alias("station"),
            known_time(STATION_TIMES[station][0]).alias("on_at"),
            known_time(STATION_TIMES[station][1]).alias("off_at"),
        )
        for station in stations
    )
    return tracking_df.filter(not_null("c_lineid")).select(
        col(COIL_ID).alias("coil_id"),
        col("c_lineid").alias("line_id"),
        inline(array(*visits)),
    )


def get_coiler_arrivals(tracking_df: DataFrame) -> DataFrame:
    """Return coiler arrivals with a non-null `line_id` and arrival timestamp (`coiled_at`)."""
    arrivals_df = tracking_df.select(
        COIL_ID,
        col("c_lineid").alias("line_id"),
        known_time("gt_dczputm").alias("coiled_at"),
    )
    return arrivals_df.filter(not_null("line_id", "coiled_at"))
