"""Feature attribution: the factors that distinguish each rejected coil from accepted coils."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from millspark.functions.cleaning import category, flag, known_time, positive
from millspark.functions.columns import not_null
from millspark.functions.timestamps import seconds_between
from millspark.learning.coil_outcomes import HEATING_COLUMNS, evaluate_reject_risk
from millspark.learning.features import (
    TrainingProfile,
    pivot_sensor_levels,
    with_plan_features,
    add_prior_examples,
)
from millspark.learning.runs import TrainingRun
from millspark.signals.coil_conditions import coil_signal_features
from millspark.sources.files import materialize
from millspark.sources.plant import Plant
from millspark.warehouse.coils import STATION_OCCUPANCY
from millspark.warehouse.records import COIL_ID, get_latest_records

# Features collinear with these are excluded because they would split the attribution.
_PLAN_FACTORS = (
    "grade_reject_rate",
    "thickness_target",
    "width_target",
    "slab_length",
    "reheat_minutes",
    "is_recharged",
    "is_remake",
)
FACTOR_KINDS = {
    **dict.fromkeys(_PLAN_FACTORS, "plan"),
    **dict.fromkeys(STATION_OCCUPANCY, "station_time"),
}

# Prior weight, in coils, used to smooth each grade's reject rate toward the overall rate.
_GRADE_PRIOR_COILS = 50

# Factors with an odds ratio below this are too weak to report.
_MIN_ODDS_RATIO = 1.05


def build_coil_factors(
    conversion: DataFrame, tracking: DataFrame, plans: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return each labelled coil with its `FACTOR_KINDS` values and sensor `levels`."""
    labels = get_latest_records(
        conversion, "b_isrejected", "c_rejectreasoncode"
    ).select(
        COIL_ID,
        flag("b_isrejected").cast("double").alias("label"),
        category("c_rejectreasoncode").alias("reason_code"),
    )
    dwell_times = (
        positive(
            seconds_between(known_time(start), known_time(end)).cast("double")
        ).alias(name)
        for name, (start, end) in STATION_OCCUPANCY.items()
    )
    tracking_features = get_latest_records(tracking).select(
        COIL_ID, *HEATING_COLUMNS, *dwell_times
    )
    features = with_plan_features(
        labels.filter(not_null("label")).join(tracking_features, COIL_ID, "left"), plans
    )
    coils = materialize(features.join(levels, COIL_ID, "left"))

    prior_rejects = _GRADE_PRIOR_COILS * (coils.agg(avg("label")).first()[0] or 0.0)
    smoothed_rate = (F.sum("label") + prior_rejects) / (count("*") + _GRADE_PRIOR_COILS)
    grade_rates = materialize(
        coils.groupBy("grade").agg(smoothed_rate.alias("grade_reject_rate"))
    )
    return coils.join(grade_rates, "grade", "left")


def explain_rejections(
    factors: DataFrame,
    sensor_columns: Mapping[str, str],
    run: TrainingRun,
    max_causes: int = 3,
) -> DataFrame:
    """Return up to `max_causes` factors that most increased each rejected coil's rejection odds.

    Fits a sparse logistic regression on all labelled coils. Log-odds are additive across factors,
    so `odds_ratio` is the multiplier on the modelled odds from the `observed` value relative to
    the `typical` one. These are associations, not proof of cause. Coils with no qualifying factor
    get a single 'unexplained' row. `sensor_columns` is the mapping from `pivot_sensor_levels`.
    """
    factor_kinds = FACTOR_KINDS | dict.fromkeys(sensor_columns, "sensor")
    profile = TrainingProfile.of(factors, list(factor_kinds))
    factor_names = profile.varying(list(factor_kinds))
    # About two standard errors of a factor's score, so spurious associations get zero weight.
    reg_param = 0.5 / max(profile.row_count, 1) ** 0.5
    estimator = LogisticRegression(regParam=reg_param, elasticNetParam=0.9, maxIter=25)
    model = run.fit(
        [*profile.feature_stages(factor_names), estimator],
        add_prior_examples(factors, {"label": 0.0}, {"label": 1.0}),
    )
    weights = dict(
        zip(
            factor_names, model.stages[-1].coefficients.toArray().tolist(), strict=False
        )
    )
    predictions = model.transform(factors).withColumns(
        {
            "risk": vector_to_array(col("probability"))[1],
            "is_rejected": col("label") == 1,
        }
    )
    named_weights = {
        sensor_columns.get(name, name): weight for name, weight in weights.items()
    }
    run.record(
        {"on_training_coils": evaluate_reject_risk(predictions)}, weights=named_weights
    )

    def build_cause(
        log_odds: Column, kind: str, name: str, observed: object, typical: object
    ) -> Column:
        return struct(
            exp(log_odds).alias("odds_ratio"),
            lit(kind).alias("factor_kind"),
            lit(name).alias("factor"),
            lit(observed).cast("double").alias("observed"),
            lit(typical).cast("double").alias("typical"),
        )

    unexplained = build_cause(lit(0.0), "none", "unexplained", None, None)
    candidates = [
        build_cause(
            weight * col(f"scaled_{name}"),
            factor_kinds[name],
            sensor_columns.get(name, name),
            col(name),
            profile.ranges[name].median,
        )
        for name, weight in weights.items()
        if weight
    ]
    risk_factors = F.filter(
        array(unexplained, *candidates),
        lambda cause: cause["odds_ratio"] >= _MIN_ODDS_RATIO,
    )
    top_causes = F.slice(sort_array("raising", asc=False), 1, max_causes)
    reported_causes = when(size("raising") > 0, top_causes).otherwise(
        array(unexplained)
    )
    coil_columns = [col(COIL_ID).alias("coil_id"), "reason_code", "grade", "risk"]
    return (
        predictions.filter("is_rejected")
        .withColumn("raising", risk_factors)
        .select("*", posexplode(reported_causes).alias("position", "cause"))
        .select(*coil_columns, (col("position") + 1).alias("place"), "cause.*")
    )


def run_explain_rejections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank the plan values, station times and sensor levels most associated with each rejection."""
    plant = Plant(spark, source)
    features = coil_signal_features(plant.tracking, plant.signals, plant.catalog)
    levels, sensor_columns = pivot_sensor_levels(features)
    factors = build_coil_factors(plant.conversion, plant.tracking, plant.plans, levels)
    return explain_rejections(
        factors, sensor_columns, TrainingRun(spark, target, "reject_causes")
    )
