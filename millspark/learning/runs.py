"""Persistence of fitted models with their training parameters and evaluation metrics."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from millspark.functions.timestamps import utc_now
from millspark.sources.files import Folder, resolve_target

_RUN_METADATA_FILE = "run.json"


class TrainingRun:
    """A single model training run, stored in a new folder under `<target>/models/<name>`."""

    def __init__(self, spark: SparkSession, target: str | None, name: str):
        run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.folder = Folder(
            spark, f"{resolve_target(spark, target)}/models/{name}/{run_id}"
        )
        self._parameters: dict[str, object] = {}

    def fit(
        self, stages: Sequence[Estimator | Transformer], training: DataFrame
    ) -> PipelineModel:
        """Fit and save a pipeline. Return the reloaded model so scoring verifies the saved copy."""
        model_path = f"{self.folder.path}/pipeline"
        Pipeline(stages=list(stages)).fit(training).save(model_path)
        estimator = stages[-1]
        hyperparameters = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        self._parameters = {"learner": type(estimator).__name__, **hyperparameters}
        return PipelineModel.load(model_path)

    def record(self, metrics: Mapping[str, object], **parameters: object) -> None:
        """Write the hyperparameters, additional `parameters` and `metrics` alongside the model."""
        metadata = {
            "parameters": self._parameters | parameters,
            "quality": dict(metrics),
        }
        self.folder.write_marker(
            _RUN_METADATA_FILE, json.dumps(metadata, indent=2, default=str)
        )
