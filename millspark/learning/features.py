"""Feature engineering and preprocessing for linear models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from millspark.functions.cleaning import category, finite_or_null, is_flag_set, positive
from millspark.sources.files import materialize
from millspark.warehouse.records import COIL_ID, get_latest_records

PLAN_NUMERIC_FEATURES = (
    "slab_thickness",
    "slab_length",
    "slab_weight",
    "temperature_target",
    "thickness_target",
    "width_target",
    "log_reduction",
    "reheat_minutes",
    "is_recharged",
    "is_remake",
)
PLAN_CATEGORICAL_FEATURES = ("grade", "product_type", "line", "furnace")

# Categories are hashed, so new lines and grades need no vocabulary and the model's size is fixed.
_NUM_HASH_FEATURES = 1 << 13


def with_plan_features(coils: DataFrame, plans: DataFrame) -> DataFrame:
    """Add pre-rolling features. `coils` must have `c_lineid`, `i_fceno` and `i_reheattime`."""
    log_reduction = log(positive("f_slabthkcold")) - log(positive("f_fmdelthktarg"))
    plan_features = get_latest_records(plans).select(
        COIL_ID,
        positive("f_slabthkcold").alias("slab_thickness"),
        positive("f_slablencold").alias("slab_length"),
        positive("f_slabwt").alias("slab_weight"),
        positive("f_rmdeltemptarg").alias("temperature_target"),
        positive("f_fmdelthktarg").alias("thickness_target"),
        positive("f_fmdelwidtarg").alias("width_target"),
        log_reduction.alias("log_reduction"),
        is_flag_set("b_recharged").cast("double").alias("is_recharged"),
        (col("c_plancoilid") != col(COIL_ID)).cast("double").alias("is_remake"),
        category("c_gradename").alias("grade"),
        category("c_producttype").alias("product_type"),
    )
    heating_features = {
        "line": col("c_lineid"),
        "furnace": concat("c_lineid", lit("/"), col("i_fceno").cast("string")),
        "reheat_minutes": positive(col("i_reheattime").cast("double")),
    }
    return coils.withColumns(heating_features).join(plan_features, COIL_ID, "left")


def pivot_sensor_levels(coil_features: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return sensor levels pivoted to one row per coil, and a map from column name to sensor type.

    Sensor types are the (station, signal name) pairs in the data. A level is a trimmed mean that
    excludes the min and max reading to be robust to a single spike, or null if there are no readings.
    """
    count = col("reading_count")
    mean = col("avg_value")
    trimmed_mean = (mean * count - col("min_value") - col("max_value")) / (count - 2)
    levels = materialize(
        coil_features.select(
            col("coil_id").alias(COIL_ID),
            concat_ws("_", "station", "signal_id").alias("sensor"),
            finite_or_null(when(count > 2, trimmed_mean).otherwise(mean)).alias(
                "level"
            ),
        )
    )
    sensor_types = sorted(
        row.sensor for row in levels.select("sensor").distinct().collect()
    )
    # Signal names are free text, so they are not used as column names.
    sensor_columns = {
        f"sensor_{i}": sensor_type for i, sensor_type in enumerate(sensor_types)
    }
    pivoted = levels.groupBy(COIL_ID).pivot("sensor", sensor_types).avg("level")
    return pivoted.toDF(COIL_ID, *sensor_columns), sensor_columns


@dataclass(frozen=True)
class UsualRange:
    """The 0.1st to 99.9th percentile range of a numeric column's training values.

    Falls back to the min and max when the two percentiles are equal, as for a rarely set flag.
    """

    low: float
    median: float
    high: float

    @classmethod
    def of(
        cls, minimum: float, low: float, median: float, high: float, maximum: float
    ) -> "UsualRange":
        return cls(low, median, high) if low < high else cls(minimum, median, maximum)

    def clip(self, value: Column) -> Column:
        return least(greatest(value, lit(self.low)), lit(self.high))

    def scaling_sql(self, column: str) -> str:
        """Build SQL to clip, centre and scale by about one standard deviation. Nulls become 0."""
        imputed = f"coalesce(`{column}`, {self.median!r}D)"
        clipped = f"least(greatest({imputed}, {self.low!r}D), {self.high!r}D)"
        return f"({clipped} - ({self.median!r}D)) / {(self.high - self.low) / 6!r}D"


@dataclass(frozen=True)
class TrainingProfile:
    """A training set's row count and the `UsualRange` of each numeric column with finite values."""

    row_count: int
    ranges: Mapping[str, UsualRange]

    @classmethod
    def of(
        cls, training: DataFrame, numeric_columns: Sequence[str]
    ) -> "TrainingProfile":
        probabilities = [0.0, 0.001, 0.5, 0.999, 1.0]
        quantile_exprs = (
            percentile_approx(finite_or_null(name), probabilities)
            for name in numeric_columns
        )
        row_count, *quantiles = training.agg(F.count("*"), *quantile_exprs).first()
        ranges = zip(numeric_columns, quantiles, strict=True)
        return cls(
            row_count,
            {name: UsualRange.of(*values) for name, values in ranges if values},
        )

    def varying(self, columns: Sequence[str]) -> list[str]:
        ranges = self.ranges
        return [
            name
            for name in columns
            if name in ranges and ranges[name].low < ranges[name].high
        ]

    def clipped(self, column: str) -> Column:
        return (
            self.ranges[column].clip(col(column))
            if column in self.ranges
            else col(column)
        )

    def shrinkage(self, prior_rows: float) -> float:
        """Return a regularization strength worth `prior_rows` examples; it decays as data grows."""
        return prior_rows / max(self.row_count, 1)

    def feature_stages(
        self, numeric_columns: Sequence[str], categorical_columns: Sequence[str] = ()
    ) -> list[Transformer]:
        """Return stages that build `features`, with non-constant numerics first as `scaled_<name>`.

        The stages are saved with the model as part of its pipeline, so training and scoring use
        identical preprocessing.
        """
        scaling_exprs = {
            f"scaled_{n}": self.ranges[n].scaling_sql(n)
            for n in self.varying(numeric_columns)
        }
        # Spark cannot fit on an empty vector, which would result if every feature were constant.
        scaling_exprs = scaling_exprs or {"no_information": "0D"}
        projection = ", ".join(
            f"{sql} AS `{name}`" for name, sql in scaling_exprs.items()
        )
        stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
        input_columns = [*scaling_exprs]
        if categorical_columns:
            input_columns.append("hashed_categories")
            stages.append(
                FeatureHasher(
                    numFeatures=_NUM_HASH_FEATURES,
                    inputCols=[*categorical_columns],
                    outputCol=input_columns[-1],
                )
            )
        return [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")]


def add_prior_examples(
    training: DataFrame, *examples: Mapping[str, float]
) -> DataFrame:
    """Append neutral pseudo-observations that act as a prior.

    Their effect on real data is negligible, but they allow fitting for a new plant with no history.
    """
    structs = (
        struct(*(lit(v).alias(name) for name, v in row.items())) for row in examples
    )
    prior = training.sparkSession.range(1, numPartitions=1).select(
        inline(array(*structs))
    )
    return training.unionByName(prior, allowMissingColumns=True)
