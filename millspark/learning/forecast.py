"""One-minute-ahead forecasting for each signal time series."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    second,
    sqrt,
)

from millspark import defaults
from millspark.functions.cleaning import finite_or_null, is_finite
from millspark.functions.timestamps import DAY, MINUTE, instant
from millspark.learning.features import TrainingProfile, add_prior_examples
from millspark.learning.runs import TrainingRun
from millspark.operators.sequences import OverlappingSlices
from millspark.signals.readings import (
    BUCKET_KEY,
    EVENT_MINUTE,
    EVENT_TIME,
    SERIES_KEY,
    finite_readings,
    with_event_minute,
)
from millspark.sources.files import materialize
from millspark.sources.plant import Plant

HISTORY_MINUTES = 5

# Feature name -> (per-minute statistic, lag in minutes).
_LAG_FEATURES = {
    **{f"mean_{lag}": ("actual_value", lag) for lag in range(2, HISTORY_MINUTES + 1)},
    "last_closing": ("closing", 1),
    "last_lowest": ("lowest", 1),
    "last_highest": ("highest", 1),
}

# Decay time constant of the exponentially weighted mean used as a minute's closing value.
_CLOSING_SECONDS = 8


def build_forecast_examples(signals: DataFrame) -> DataFrame:
    """Build lag features for each minute mean preceded by five consecutive observed minutes.

    Features are differences from the previous mean. A linear model of these differences is
    independent of a series' level and unit, so one model covers all series, including new ones.
    """
    recency_weight = exp((second(EVENT_TIME) - 60) / _CLOSING_SECONDS)
    minute_stats = (
        with_event_minute(finite_readings(signals))
        .groupBy(*BUCKET_KEY)
        .agg(
            avg("value").alias("actual_value"),
            (F.sum(col("value") * recency_weight) / F.sum(recency_weight)).alias(
                "closing"
            ),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    lookback = HISTORY_MINUTES * MINUTE
    slices = OverlappingSlices(SERIES_KEY, EVENT_MINUTE, DAY, before=lookback)
    previous = F.lag("actual_value").over(slices.window)
    lagged = slices.spread(minute_stats).withColumns(
        {
            "previous_value": previous,
            "history_from": F.lag(EVENT_MINUTE, HISTORY_MINUTES).over(slices.window),
            **{
                name: F.lag(*lag_args).over(slices.window) - previous
                for name, lag_args in _LAG_FEATURES.items()
            },
        }
    )
    contiguous = slices.trim(lagged).filter(
        col("history_from") + lookback == col(EVENT_MINUTE)
    )
    return contiguous.select(
        *BUCKET_KEY, "actual_value", "previous_value", *_LAG_FEATURES
    )


def forecast_signals(
    signals: DataFrame, run: TrainingRun, trained_until: datetime
) -> DataFrame:
    """Train on data before `trained_until` and forecast each minute mean from then on."""
    examples = materialize(build_forecast_examples(signals))
    is_training = col(EVENT_MINUTE) < instant(trained_until)
    actual = col("actual_value")
    previous = col("previous_value")
    training = (
        examples.filter(is_training)
        .withColumn("label", actual - previous)
        .withColumn("swing", greatest(*map(F.abs, ["label", *_LAG_FEATURES])))
        .filter(is_finite(F.pow("swing", 2)) & (col("swing") > 0))
    )
    # Downweight examples with outliers so they do not dominate the least-squares fit.
    profile = TrainingProfile.of(training, ["swing"])
    weighted = training.withColumn(
        "weight", F.pow(profile.clipped("swing") / col("swing"), 2)
    )
    model = run.fit(
        [
            VectorAssembler(
                inputCols=list(_LAG_FEATURES),
                outputCol="features",
                handleInvalid="keep",
            ),
            LinearRegression(solver="normal", fitIntercept=False, weightCol="weight"),
        ],
        add_prior_examples(
            weighted, {**dict.fromkeys(["label", *_LAG_FEATURES], 0.0), "weight": 1.0}
        ),
    )
    forecast = coalesce(
        finite_or_null(previous + col("prediction")), finite_or_null(previous), lit(0.0)
    )
    predictions = model.transform(examples.filter(~is_training)).select(
        *BUCKET_KEY, actual, previous, forecast.alias("forecast")
    )
    metrics = predictions.agg(
        count("*").alias("minutes"),
        sqrt(avg(F.pow(actual - col("forecast"), 2))).alias("root_mean_squared_error"),
        sqrt(avg(F.pow(actual - previous, 2))).alias("error_of_previous_value"),
    )
    run.record(
        metrics.first().asDict(),
        trained_until=trained_until,
        examples=profile.row_count,
    )
    return predictions


def run_forecast_signals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trained_until: datetime = defaults.SIGNAL_MODELS_TRAINED_UNTIL,
) -> DataFrame:
    """Train an autoregressive model and forecast each series' mean one minute ahead."""
    run = TrainingRun(spark, target, "signal_forecast")
    return forecast_signals(Plant(spark, source).signals, run, trained_until)
