"""MLlib decision trees and random forests, with trials fitted concurrently."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.operators.examples import FULL_TRIAL, Examples, Weighting
from fungo.session import run_concurrently
from fungo.sources.workspace import materialize

# Each running fit caches its own copy of the data, so limit concurrent fits across all callers.
_fit_semaphore = threading.BoundedSemaphore(8)
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class MLlibModel:
    models: dict[int, Model]

    def score(self, rows: DataFrame) -> DataFrame:
        def score_trial(trial: int) -> DataFrame:
            vectors_df = rows.where(f"trial = {trial}").withColumn(
                "_vector", array_to_vector("features")
            )
            scored_df = (
                self.models[trial]
                .transform(vectors_df)
                .withColumn("probability", vector_to_array("_chances")[1])
            )
            return scored_df.drop("_vector", "_chances")

        if len(self.models) == 1:
            return score_trial(*self.models)
        # Materialise each trial separately; in a single plan, every task would deserialise the trees of all trials.
        trial_dfs = run_concurrently(
            rows.sparkSession,
            lambda trial: materialize(score_trial(trial)),
            self.models,
        )
        return reduce(DataFrame.union, trial_dfs.values())

    def importances(self, trial: int = FULL_TRIAL) -> np.ndarray:
        """Return each feature's fraction of the total split gain."""
        return self.models[trial].featureImportances.toArray()

    def save(self, folder: str) -> dict:
        self.models[FULL_TRIAL].save(folder)
        return {"model_class": type(self.models[FULL_TRIAL]).__name__}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> "MLlibModel":
        return cls(
            {FULL_TRIAL: getattr(classification, document["model_class"]).load(folder)}
        )


@dataclass(frozen=True)
class Tree:
    depth: int
    min_leaf_rows: int = 1
    weighting: Weighting = "balanced"
    seed: int = 0

    def fit(self, examples: Examples) -> MLlibModel:
        return _fit_trees(
            self, examples, classification.DecisionTreeClassifier, maxBins=64
        )


@dataclass(frozen=True)
class Forest:
    """Random forest that trains on bootstrap samples and considers sqrt(n_features) features at each split."""

    n_trees: int
    depth: int
    min_leaf_rows: int = 1
    weighting: Weighting = "balanced"
    seed: int = 0

    def fit(self, examples: Examples) -> MLlibModel:
        params = {"numTrees": self.n_trees, "featureSubsetStrategy": "sqrt"}
        return _fit_trees(
            self, examples, classification.RandomForestClassifier, **params
        )


def _configure_columns(estimator: Estimator) -> Estimator:
    """Configure the estimator to read ``_vector`` and output only the class probabilities in ``_chances``."""
    estimator.setFeaturesCol("_vector").setProbabilityCol("_chances")
    return estimator.setRawPredictionCol("").setPredictionCol("")


def _fit_trees(
    learner: Tree | Forest, examples: Examples, estimator_cls: type, **params
) -> MLlibModel:
    base_params = {
        "weightCol": "weight",
        "maxDepth": learner.depth,
        "minInstancesPerNode": learner.min_leaf_rows,
        "seed": learner.seed,
        "cacheNodeIds": True,
    }
    return _fit_trials(
        examples,
        learner.weighting,
        lambda df: _configure_columns(estimator_cls(**base_params, **params)).fit(df),
    )


def _fit_trials(
    examples: Examples, weighting: Weighting, fit: Callable[[DataFrame], Model]
) -> MLlibModel:
    class_weights = examples.class_weights(weighting)

    def fit_trial(trial: int) -> Model:
        # MLlib sampling depends on partitioning and row order, so fix both by id to make seeded fits reproducible.
        trial_df = (
            persisted.rows.where(f"trial = {trial}")
            .repartition(examples.shards, "id")
            .sortWithinPartitions("id")
        )
        negative_weight, positive_weight = class_weights[trial]
        train_df = trial_df.select(
            "id",
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            F.expr(f"if(label = 1, {positive_weight}D, {negative_weight}D) AS weight"),
            array_to_vector("features").alias("_vector"),
        )
        with _fit_semaphore:
            return fit(train_df)

    # Each trial runs its own Spark jobs, so run the shared preprocessing once and persist it until they finish.
    with examples.stored_by_trial() as persisted:
        return MLlibModel(
            run_concurrently(examples.rows.sparkSession, fit_trial, class_weights)
        )
