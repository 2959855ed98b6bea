"""Model registry. Each save creates a version that is committed once its model card is written."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardwatch.ml.ensembles import TreeModel
from wardwatch.ml.isolation_forest import IsolationForest
from wardwatch.ml.preprocessing import FeatureScale
from wardwatch.runtime import run_concurrently
from wardwatch.sources.files import CommitLog
from wardwatch.sources.table import Table

logger = logging.getLogger(__name__)

MODEL_VERSION = "1.0.0"
MODEL_NAMES = (
    "status_classifier",
    "risk_regressor",
    "anomaly_detector",
    "heart_rate_forecaster",
)

Model = TreeModel | IsolationForest


class Models(NamedTuple):
    """The models available for scoring. Any of them may be None."""

    status_classifier: Model | None = None
    risk_regressor: Model | None = None
    anomaly_detector: Model | None = None
    heart_rate_forecaster: Model | None = None
    version: str = MODEL_VERSION
    fill_values: Mapping[str, float] | None = None


NO_MODELS = Models()


class ModelStore:
    """Stores models, fitted preprocessing and their JSON metadata in one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.vocabulary = Table(spark, f"{location}/vocabulary", ["feature", "value"])

    def is_empty(self) -> bool:
        """Return True if the store has no saved models."""
        return not any(self._ledger(name).latest_number() for name in MODEL_NAMES)

    def save_document(self, name: str, document: Mapping) -> None:
        """Commit `document` as the latest version of `name`."""
        self._ledger(name).add(dict(document))

    def document(self, name: str) -> dict | None:
        """Return the latest version of a document, such as a model card or 'metadata'."""
        return self._ledger(name).latest()

    def save_scales(self, scales: Sequence[FeatureScale]) -> None:
        """Save fitted medians, means and standard deviations in feature order."""
        self.save_document(
            "scales", {"features": [scale._asdict() for scale in scales]}
        )

    def scales(self) -> list[FeatureScale]:
        """Return the saved feature scales, or an empty list if there are none."""
        return [
            FeatureScale(**scale)
            for scale in (self.document("scales") or {}).get("features", [])
        ]

    def save(self, name: str, model: Model, training_results: Mapping) -> None:
        """Save a model and a model card with its algorithm, features and `training_results`."""
        version_dir = f"model-{uuid.uuid4().hex}"
        metadata = model.save(self.spark, f"{self.location}/{name}/{version_dir}")
        model_card = {
            "folder": version_dir,
            "algorithm": model.algorithm,
            "features": list(model.features),
        }
        self.save_document(name, {**model_card, **metadata, **training_results})

    def load(self, name: str) -> Model | None:
        """Load a saved model, or log a warning and return None if it is missing or unreadable."""
        try:
            model_card = self.document(name)
            if model_card is None:
                logger.warning("Model %s is absent from %s.", name, self.location)
                return None
            model_cls = (
                IsolationForest
                if model_card["algorithm"] == IsolationForest.algorithm
                else TreeModel
            )
            return model_cls.load(
                self.spark, f"{self.location}/{name}/{model_card['folder']}", model_card
            )
        except Exception as error:
            logger.warning(
                "Model %s in %s is unreadable: %.300s", name, self.location, error
            )
            return None

    def load_all(self, median_fill: bool = False) -> Models:
        """Load each available model independently, along with the saved model version.

        With `median_fill`, missing values are imputed with the study data's medians instead of 0.
        """
        models = run_concurrently(
            self.spark, (partial(self.load, name) for name in MODEL_NAMES)
        )
        medians = (
            {scale.feature: scale.median for scale in self.scales()}
            if median_fill
            else None
        )
        return Models(*models, version=self._version(), fill_values=medians)

    def _version(self) -> str:
        try:
            return (self.document("metadata") or {}).get("model_version", MODEL_VERSION)
        except Exception as error:
            logger.warning(
                "The metadata in %s is unreadable: %.300s", self.location, error
            )
            return MODEL_VERSION

    def _ledger(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/{name}")
