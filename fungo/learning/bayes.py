"""Gaussian naive Bayes, fitted for all trials in a single aggregation."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import array_sum, lookup_by_trial
from fungo.functions.numeric import sigmoid
from fungo.operators.examples import FULL_TRIAL, Examples
from fungo.operators.scaling import feature_moments

MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted parameters per trial: each feature's mean and variance for class 0 then class 1, and the prior odds."""

    moments: dict[int, np.ndarray]
    prior_odds: dict[int, float]

    def score(self, df: DataFrame) -> DataFrame:
        # Comparing the classes per feature is numerically stable far from both means, where the densities underflow.
        def squared_z_score_diff(value: Column, m: Column) -> Column:
            return (value - m[0]) * (value - m[0]) / m[1] - (value - m[2]) * (
                value - m[2]
            ) / m[3]

        offsets = {
            trial: np.log(self.prior_odds[trial])
            + np.log(moments[:, 1] / moments[:, 3]).sum() / 2
            for trial, moments in self.moments.items()
        }
        terms = F.zip_with(
            "features",
            lookup_by_trial(self.moments, "array<array<double>>"),
            squared_z_score_diff,
        )
        scored_df = df.withColumn(
            "probability",
            sigmoid(array_sum(terms) / 2 + lookup_by_trial(offsets, "double")),
        )
        return scored_df.withColumn(
            "probability",
            F.expr(f"if(probability < {MIN_PROBABILITY}D, 0D, probability)"),
        )

    def importances(self) -> None:
        return None

    def save(self, model_dir: str) -> dict:
        return {
            "moments": self.moments[FULL_TRIAL].tolist(),
            "prior_odds": self.prior_odds[FULL_TRIAL],
        }

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, metadata: dict
    ) -> "NaiveBayesModel":
        return cls(
            {FULL_TRIAL: np.array(metadata["moments"], float)},
            {FULL_TRIAL: metadata["prior_odds"]},
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Models features as independent Gaussians within each class. ``smoothing`` is added to every variance."""

    smoothing: float = 1e-9

    def fit(self, examples: Examples) -> NaiveBayesModel:
        examples.require_both_classes()
        class_moments = feature_moments(examples, ["trial", "label"])
        params = {
            key: np.c_[moments.mean, moments.variance + self.smoothing]
            for key, moments in class_moments.items()
        }
        return NaiveBayesModel(
            {
                trial: np.c_[params[trial, 0], params[trial, 1]]
                for trial in examples.class_counts
            },
            {trial: n1 / n0 for trial, (n0, n1) in examples.class_counts.items()},
        )
