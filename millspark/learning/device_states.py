"""Operating state clustering and anomaly detection on device temperature and pressure."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    lit,
    sqrt,
    stddev_pop,
    var_pop,
    var_samp,
    when,
)

from millspark.functions.cleaning import finite_or_null
from millspark.functions.columns import all_of, not_null
from millspark.learning.features import add_prior_examples
from millspark.learning.runs import TrainingRun
from millspark.signals.minutes import pivot_signals
from millspark.signals.readings import EVENT_MINUTE
from millspark.sources.files import materialize, resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table

FEATURE_SIGNALS = ("temperature", "pressure")

# The 99th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 9.21

# Signals with a standard deviation below this are treated as constant.
_MIN_STDDEV = 1e-6

# On Gaussian data, the within-cluster sum of squares is 36% of the total for k=4 and 46% for k=3.
_ACCEPTABLE_COST_RATIO = 0.45
_MAX_FIT_ATTEMPTS = 4


def compute_operating_points(signals: DataFrame) -> DataFrame:
    """Return mean temperature and pressure per device and minute, dropping rows missing either."""
    means = pivot_signals(
        signals.filter(col("signal_id").isin(*FEATURE_SIGNALS)), FEATURE_SIGNALS
    )
    return means.filter(not_null(*FEATURE_SIGNALS)).drop("reading_count")


def _deviation_from_mean(signal: str) -> Column:
    return col(signal) - col(f"{signal}_mean")


def _fit_clusters(
    features: DataFrame, num_states: int, acceptable_cost: float
) -> KMeansModel:
    """Fit k-means, retrying poor fits with new seeds since a centroid can converge on outliers."""
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        # The block solver fails when there are fewer distinct points than clusters.
        estimator = KMeans(
            k=num_states, seed=seed, tol=1e-2, solver="row", predictionCol="state_no"
        )
        models.append(estimator.fit(features))
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_operating_states(
    points: DataFrame, run: TrainingRun, num_states: int = 4, min_minutes: int = 10
) -> DataFrame:
    """Assign each operating point to one of `num_states` clusters shared by all devices.

    Points are first standardized per device, so a state means "hot for this device" rather than
    "a hot device".
    """
    device_stats = points.groupBy("device_id").agg(
        count("*").alias("minutes"),
        *(avg(signal).alias(f"{signal}_mean") for signal in FEATURE_SIGNALS),
        *(
            stddev_pop(signal).alias(f"{signal}_deviation")
            for signal in FEATURE_SIGNALS
        ),
    )

    def standardize(signal: str) -> Column:
        stddev = col(f"{signal}_deviation")
        z_score = when(stddev >= _MIN_STDDEV, _deviation_from_mean(signal) / stddev)
        return coalesce(finite_or_null(z_score), lit(0.0)).alias(f"{signal}_z")

    scaled = materialize(
        points.join(
            device_stats.filter(col("minutes") >= min_minutes), "device_id"
        ).select("device_id", EVENT_MINUTE, *map(standardize, FEATURE_SIGNALS))
    )
    input_columns = [f"{signal}_z" for signal in FEATURE_SIGNALS]
    assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
    training = add_prior_examples(scaled, dict.fromkeys(input_columns, 0.0))
    total_ss = training.agg(count("*") * sum(map(var_pop, input_columns))).first()[0]
    kmeans_model = _fit_clusters(
        assembler.transform(training), num_states, _ACCEPTABLE_COST_RATIO * total_ss
    )
    model = run.fit([assembler, kmeans_model], training)

    cost_ratio = kmeans_model.summary.trainingCost / total_ss if total_ss else None
    centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    run.record({"share_of_scatter_within_states": cost_ratio}, centres=centres)
    return model.transform(scaled).drop("features")


def fit_device_behaviour(points: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Compute mean and covariance per device, keeping devices whose covariance is invertible."""
    device_stats = points.groupBy("device_id").agg(
        count("*").alias("point_count"),
        *(avg(signal).alias(f"{signal}_mean") for signal in FEATURE_SIGNALS),
        *(var_samp(signal).alias(f"{signal}_variance") for signal in FEATURE_SIGNALS),
        covar_samp(*FEATURE_SIGNALS).alias("covariance"),
    )
    variances = [col(f"{signal}_variance") for signal in FEATURE_SIGNALS]
    return device_stats.filter(
        (col("point_count") >= min_minutes)
        & all_of(sqrt(variance) >= _MIN_STDDEV for variance in variances)
        & (F.pow("covariance", 2) <= 0.999 * variances[0] * variances[1])
    )


def score_device_anomalies(points: DataFrame, device_stats: DataFrame) -> DataFrame:
    """Score each point by its squared Mahalanobis distance from its device's mean.

    This also detects temperature and pressure values that are normal alone but anomalous together.
    """
    stddevs = {signal: sqrt(f"{signal}_variance") for signal in FEATURE_SIGNALS}
    temperature_z, pressure_z = (
        _deviation_from_mean(signal) / stddevs[signal] for signal in FEATURE_SIGNALS
    )
    correlation = col("covariance") / (stddevs["temperature"] * stddevs["pressure"])
    score = temperature_z**2 + (pressure_z - correlation * temperature_z) ** 2 / (
        1 - correlation**2
    )
    scored = points.join(device_stats, "device_id").select(
        "device_id", EVENT_MINUTE, score.alias("score")
    )
    return scored.withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)


def run_cluster_operating_states(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster temperature and pressure into four operating states and label each device minute."""
    points = materialize(compute_operating_points(Plant(spark, source).signals))
    return cluster_operating_states(
        points, TrainingRun(spark, target, "operating_states")
    )


def run_score_device_anomalies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each device's baseline statistics and compute an anomaly score per device minute."""
    points = materialize(compute_operating_points(Plant(spark, source).signals))
    target = resolve_target(spark, target)
    device_stats = publish_table(
        fit_device_behaviour(points), target, "models", "device_behaviour"
    )
    return score_device_anomalies(points, device_stats)
