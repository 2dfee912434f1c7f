"""Sensor readings matched to coils by station and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from millspark.functions.cleaning import finite_or_null
from millspark.functions.columns import not_null
from millspark.functions.timestamps import MINUTE
from millspark.operators.intervals import join_intervals
from millspark.operators.joins import lookup_join
from millspark.signals.readings import EVENT_TIME, SERIES_KEY, finite_readings
from millspark.sources.files import materialize, resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table
from millspark.sources.schemas import STATION_TIMES, STATIONS
from millspark.warehouse.records import COIL_ID, get_latest_records
from millspark.warehouse.tracking import unpivot_station_visits

ROUGHING_EXIT = "r1_dt"
_STATION_KEY = ["line_id", "station"]


def coil_readings(
    tracking: DataFrame,
    signals: DataFrame,
    catalog: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Join each finite reading from `stations` to every coil at that station at the time."""
    sensors = catalog.filter(
        col("line_id").isNotNull() & col("station").isin(*stations)
    )
    time_columns = (column for station in stations for column in STATION_TIMES[station])
    visits = unpivot_station_visits(
        get_latest_records(tracking, "c_lineid", *time_columns), stations
    )
    # Materialize the visits: the join reads them twice, and computing them sorts wide records.
    monitored_visits = materialize(
        lookup_join(
            visits, sensors.select(*_STATION_KEY).distinct(), _STATION_KEY, "left_semi"
        )
    )
    readings = finite_readings(signals).join(
        sensors.select(*SERIES_KEY, *_STATION_KEY), SERIES_KEY
    )
    return join_intervals(
        readings,
        monitored_visits,
        EVENT_TIME,
        "on_at",
        "off_at",
        on=_STATION_KEY,
        bin_width=5 * MINUTE,
    )


def coil_signal_features(
    tracking: DataFrame, signals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the count, min, max and mean of the matched readings for each coil and series."""
    return (
        coil_readings(tracking, signals, catalog)
        .groupBy("coil_id", *SERIES_KEY, "station")
        .agg(
            count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("avg_value"),
        )
    )


def temperature_compliance(
    tracking: DataFrame, plans: DataFrame, signals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Check each coil's mean roughing exit temperature against the tolerances in its plan."""
    temperatures = signals.filter(col("signal_id") == "temperature")
    mean_temperatures = (
        coil_readings(tracking, temperatures, catalog, [ROUGHING_EXIT])
        .groupBy("coil_id")
        .agg(count("*").alias("reading_count"), avg("value").alias("mean_temperature"))
    )
    target = "f_rmdeltemptarg"
    upper_tolerance = "f_rmdeltemptolpos"
    lower_tolerance = "f_rmdeltemptolneg"
    limits = get_latest_records(plans, target, upper_tolerance, lower_tolerance).select(
        col(COIL_ID).alias("coil_id"),
        (finite_or_null(target) - finite_or_null(lower_tolerance)).alias("lower_limit"),
        (finite_or_null(target) + finite_or_null(upper_tolerance)).alias("upper_limit"),
    )
    # Allow for floating-point error so that a mean exactly on a limit passes.
    compliance_status = (
        when(~not_null("lower_limit", "upper_limit"), "no_target")
        .when(col("mean_temperature") < col("lower_limit") - 1e-6, "cold")
        .when(col("mean_temperature") > col("upper_limit") + 1e-6, "hot")
        .otherwise("ok")
    )
    return mean_temperatures.join(limits, "coil_id", "left").withColumn(
        "verdict", compliance_status
    )


def run_coil_signal_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a table of sensor features per coil, for analysis and model training."""
    plant = Plant(spark, source)
    features = coil_signal_features(plant.tracking, plant.signals, plant.catalog)
    return publish_table(
        features, resolve_target(spark, target), "marts", "coil_signal_features"
    )


def run_temperature_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Classify each coil's roughing exit temperature as too hot, too cold or within tolerance."""
    plant = Plant(spark, source)
    return temperature_compliance(
        plant.tracking, plant.plans, plant.signals, plant.catalog
    )
