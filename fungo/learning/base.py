"""Common interfaces for classifiers and their learners."""

from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fungo.operators.examples import Examples

# A probability above this predicts class 1.
DECISION_THRESHOLD = 0.5


class Classifier(Protocol):
    """A classifier with one fitted model per trial."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a class 1 ``probability`` column by scoring each row's ``features`` with the model for its ``trial``."""

    def importances(self) -> np.ndarray | None:
        """Return the feature importances of the full trial's model, or None if the model type does not support them."""

    def save(self, model_dir: str) -> dict:
        """Return JSON-serializable metadata for the full trial's model, writing larger artifacts to ``model_dir``."""

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> "Classifier":
        """Restore a model from the output of ``save``."""


class Learner(Protocol):
    """An estimator, implemented as a frozen dataclass of hyperparameters.

    Learners that can share passes over the data also provide a static ``fit_together(learners, examples)``.
    """

    def fit(self, examples: Examples) -> Classifier:
        """Fit a model for every trial, raising an error if any trial is missing a class."""
