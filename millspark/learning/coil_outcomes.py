"""Models that predict coil rejection risk, process duration and thickness.

Each model trains only on coils before `trained_until` and scores the later ones. This time-based
split means the recorded metrics reflect how the model would have performed in production.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from millspark import defaults
from millspark.functions.cleaning import finite_or_null, flag, known_time, positive
from millspark.functions.columns import not_null
from millspark.functions.timestamps import SECOND, instant, seconds_between
from millspark.learning.features import (
    PLAN_CATEGORICAL_FEATURES,
    PLAN_NUMERIC_FEATURES,
    TrainingProfile,
    pivot_sensor_levels,
    with_plan_features,
    add_prior_examples,
)
from millspark.learning.runs import TrainingRun
from millspark.signals.coil_conditions import coil_signal_features
from millspark.sources.files import materialize
from millspark.sources.plant import Plant
from millspark.warehouse.coils import STANDARD_TIME
from millspark.warehouse.records import COIL_ID, RECORDED_AT, get_latest_records

HEATING_COLUMNS = ("c_lineid", "i_fceno", "i_reheattime")

# A furnace-to-coiler time beyond this many seconds is a tracking error, not a slow coil.
_MAX_PROCESS_SECONDS = 7200

# Features are already scaled, and standardizing them would under-regularize rare categories. Each
# iteration is a pass over the training set; further iterations do not change the predictions.
_SOLVER_PARAMS = {"standardization": False, "maxIter": 25}


def evaluate_reject_risk(predictions: DataFrame) -> dict[str, object]:
    """Compute ROC AUC and mean calibration metrics for `risk` against `is_rejected`."""
    labelled = predictions.select(
        "risk", col("is_rejected").cast("double").alias("label")
    )
    summary = labelled.agg(
        count("*").alias("coils"),
        avg("label").alias("reject_rate"),
        avg("risk").alias("mean_risk"),
    ).first()
    has_both_classes = summary.coils and 0 < summary.reject_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return summary.asDict() | {"area_under_roc": auc}


def predict_reject_risk(
    conversion: DataFrame,
    tracking: DataFrame,
    plans: DataFrame,
    run: TrainingRun,
    trained_until: datetime,
) -> DataFrame:
    """Predict each holdout coil's rejection probability from plan and heating features only."""
    labelled = (
        get_latest_records(conversion, RECORDED_AT, "b_isrejected")
        .withColumn("is_rejected", flag("b_isrejected"))
        .filter(not_null(RECORDED_AT, "is_rejected"))
        .join(get_latest_records(tracking, *HEATING_COLUMNS), COIL_ID, "left")
    )
    coils = materialize(with_plan_features(labelled, plans))
    is_training = col(RECORDED_AT) < instant(trained_until)
    training = coils.filter(is_training).withColumn(
        "label", col("is_rejected").cast("double")
    )

    profile = TrainingProfile.of(training, PLAN_NUMERIC_FEATURES)
    estimator = LogisticRegression(regParam=profile.shrinkage(10), **_SOLVER_PARAMS)
    model = run.fit(
        [
            *profile.feature_stages(PLAN_NUMERIC_FEATURES, PLAN_CATEGORICAL_FEATURES),
            estimator,
        ],
        add_prior_examples(training, {"label": 0.0}, {"label": 1.0}),
    )
    predictions = model.transform(coils.filter(~is_training)).select(
        col(COIL_ID).alias("coil_id"),
        "is_rejected",
        vector_to_array(col("probability"))[1].alias("risk"),
    )
    run.record(
        evaluate_reject_risk(predictions),
        trained_until=trained_until,
        examples=profile.row_count,
    )
    return predictions


def predict_process_duration(
    tracking: DataFrame, plans: DataFrame, run: TrainingRun, trained_until: datetime
) -> DataFrame:
    """Predict each holdout coil's furnace-to-coiler seconds as standard time plus a residual."""
    standard_seconds = STANDARD_TIME // SECOND
    extracted_at = known_time("gt_fceextracttm")
    seconds = seconds_between(extracted_at, "gt_dczdotm")
    durations = (
        get_latest_records(tracking, *HEATING_COLUMNS, "gt_fceextracttm", "gt_dczdotm")
        .filter(not_null(extracted_at))
        .withColumn(
            "actual_seconds",
            when((seconds > 0) & (seconds <= _MAX_PROCESS_SECONDS), seconds),
        )
    )
    coils = materialize(with_plan_features(durations, plans))
    is_training = extracted_at < instant(trained_until)
    actual = col("actual_seconds").cast("double")
    training = coils.filter(is_training & not_null(actual)).withColumn(
        "label", actual - standard_seconds
    )

    profile = TrainingProfile.of(training, [*PLAN_NUMERIC_FEATURES, "label"])
    estimator = LinearRegression(regParam=profile.shrinkage(300), **_SOLVER_PARAMS)
    model = run.fit(
        [
            *profile.feature_stages(PLAN_NUMERIC_FEATURES, PLAN_CATEGORICAL_FEATURES),
            estimator,
        ],
        add_prior_examples(
            training.withColumn("label", profile.clipped("label")), {"label": 0.0}
        ),
    )
    predicted = greatest(standard_seconds + col("prediction"), lit(1.0))
    predictions = model.transform(coils.filter(~is_training)).select(
        col(COIL_ID).alias("coil_id"),
        "actual_seconds",
        predicted.alias("predicted_seconds"),
    )
    metrics = predictions.agg(
        count(actual).alias("coils"),
        avg(F.abs(actual - col("predicted_seconds"))).alias("mean_absolute_error"),
        avg(F.abs(actual - standard_seconds)).alias("error_of_standard_time"),
    )
    run.record(
        metrics.first().asDict(),
        trained_until=trained_until,
        examples=profile.row_count,
    )
    return predictions


def predict_thickness_from_signals(
    conversion: DataFrame,
    coil_features: DataFrame,
    run: TrainingRun,
    trained_until: datetime,
) -> DataFrame:
    """Predict each holdout coil's thickness from the line's sensor readings.

    The model learns the relative deviation from the target, which is comparable across gauges.
    """
    measurements = get_latest_records(
        conversion, RECORDED_AT, "f_fmdelthktarg", "f_fmdelwidtarg", "f_fmdelthkave"
    ).select(
        COIL_ID,
        RECORDED_AT,
        positive("f_fmdelthktarg").alias("target_thickness"),
        positive("f_fmdelwidtarg").alias("target_width"),
        positive("f_fmdelthkave").alias("measured_thickness"),
    )
    target = col("target_thickness")
    measured = col("measured_thickness")
    valid_measurements = measurements.filter(not_null(RECORDED_AT, target))
    levels, sensor_columns = pivot_sensor_levels(coil_features)
    coils = materialize(valid_measurements.join(levels, COIL_ID))
    is_training = col(RECORDED_AT) < instant(trained_until)
    deviation = finite_or_null(measured / target - 1)
    training = coils.filter(is_training & not_null(deviation)).withColumn(
        "label", deviation
    )

    numeric_columns = [*sensor_columns, "target_thickness", "target_width"]
    profile = TrainingProfile.of(training, [*numeric_columns, "label"])
    estimator = LinearRegression(regParam=profile.shrinkage(0.05), **_SOLVER_PARAMS)
    model = run.fit(
        [*profile.feature_stages(numeric_columns), estimator],
        add_prior_examples(
            training.withColumn("label", profile.clipped("label")), {"label": 0.0}
        ),
    )
    predicted = target * greatest(1 + col("prediction"), lit(0.01))
    predictions = model.transform(coils.filter(~is_training)).select(
        col(COIL_ID).alias("coil_id"),
        target,
        measured,
        predicted.alias("predicted_thickness"),
    )
    metrics = predictions.agg(
        count(measured).alias("coils"),
        avg(F.abs(measured - col("predicted_thickness")) / target).alias(
            "mean_relative_error"
        ),
        avg(F.abs(deviation)).alias("error_of_target"),
    )
    run.record(
        metrics.first().asDict(),
        trained_until=trained_until,
        examples=profile.row_count,
    )
    return predictions


def run_predict_reject_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trained_until: datetime = defaults.COIL_MODELS_TRAINED_UNTIL,
) -> DataFrame:
    """Train a rejection risk model on plan features and score coils from `trained_until` onward."""
    plant = Plant(spark, source)
    run = TrainingRun(spark, target, "reject_risk")
    return predict_reject_risk(
        plant.conversion, plant.tracking, plant.plans, run, trained_until
    )


def run_predict_process_duration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trained_until: datetime = defaults.COIL_MODELS_TRAINED_UNTIL,
) -> DataFrame:
    """Predict rolling duration from plan features to improve on the standard time estimate."""
    plant = Plant(spark, source)
    run = TrainingRun(spark, target, "process_duration")
    return predict_process_duration(plant.tracking, plant.plans, run, trained_until)


def run_predict_thickness_from_signals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trained_until: datetime = defaults.SIGNAL_MODELS_TRAINED_UNTIL,
) -> DataFrame:
    """Predict coil thickness from the line's sensors as a fallback for the thickness gauge."""
    plant = Plant(spark, source)
    run = TrainingRun(spark, target, "thickness")
    features = coil_signal_features(plant.tracking, plant.signals, plant.catalog)
    return predict_thickness_from_signals(
        plant.conversion, features, run, trained_until
    )
