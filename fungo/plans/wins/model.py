"""The twelve win classifiers, their training data, and the fitted model with its imputation and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.errors import ModelError
from fungo.functions.arrays import nested_literal
from fungo.learning import store
from fungo.learning.adaboost import AdaBoost
from fungo.learning.base import DECISION_THRESHOLD, Classifier, Learner
from fungo.learning.bayes import NaiveBayes
from fungo.learning.boosting import BoostedTrees
from fungo.learning.linear import Logistic
from fungo.learning.mllib import Forest, Tree
from fungo.learning.network import NeuralNetwork
from fungo.learning.validation import fit_all
from fungo.operators.examples import EXAMPLE_COLUMNS, Examples
from fungo.operators.ordering import spread
from fungo.operators.scaling import Scaler
from fungo.plans.wins import cleaning
from fungo.plans.wins.seasons import SPLIT_YEARS, YearRanges, split_by_year
from fungo.sources.workspace import materialize

SEED = 42
STANDARD_MODEL = "logistic_l2"

LEARNERS: dict[str, Learner] = {
    "tree": Tree(depth=4, seed=SEED),
    "tree_deep": Tree(depth=8, min_leaf_rows=5, seed=SEED),
    "logistic_l2": Logistic(c=0.1),
    "logistic_l1": Logistic(c=1.0, penalty="l1"),
    "forest": Forest(n_trees=50, depth=4, min_leaf_rows=2, seed=SEED),
    "forest_large": Forest(n_trees=100, depth=8, seed=SEED),
    "gradient_boosting": BoostedTrees(
        n_trees=50, depth=3, learning_rate=0.05, row_share=0.8, l2=0.0, seed=SEED
    ),
    "adaboost": AdaBoost(n_stumps=50, learning_rate=0.1),
    "boosted": BoostedTrees(n_trees=50, depth=3, learning_rate=0.05, seed=SEED),
    "boosted_tuned": BoostedTrees(
        n_trees=100,
        depth=4,
        learning_rate=0.01,
        row_share=0.8,
        feature_share=0.8,
        min_gain=1.0,
        l1=0.1,
        seed=SEED,
    ),
    "neural_network": NeuralNetwork(hidden_layers=(64, 32), seed=SEED),
    "naive_bayes": NaiveBayes(),
}


@dataclass(frozen=True)
class WinModel:
    name: str
    features: Sequence[str]
    scaler: Scaler
    classifier: Classifier

    def predict(self, inputs_df: DataFrame) -> DataFrame:
        """Add ``win_probability`` and ``predicted_outcome`` to rows with unscaled ``features``."""
        scored_df = self.classifier.score(self.scaler.transform(inputs_df))
        outcome = F.when(F.col("probability") > DECISION_THRESHOLD, "Win").otherwise(
            "Loss"
        )
        return scored_df.withColumn("predicted_outcome", outcome).withColumnRenamed(
            "probability", "win_probability"
        )

    def explain(self, inputs_df: DataFrame) -> DataFrame:
        """Return one row per game and feature, ranked by contribution magnitude.

        A game's ``contribution`` values and ``base_log_odds`` add up to the log odds of its ``win_probability``.
        """
        if not hasattr(self.classifier, "explain"):
            raise ModelError(
                f"Only linear and boosted models can explain a prediction, which {self.name} is not."
            )
        explained_df = self.classifier.explain(self.predict(inputs_df))
        to_sortable_struct = "(push, n) -> (-abs(push) AS weakness, names[n] AS feature, features[n] AS scaled_value, push)"
        ranked_df = explained_df.withColumn(
            "names", nested_literal(list(self.features), "array<string>")
        ).selectExpr(
            "*",
            f"posexplode_outer(sort_array(transform(contributions, {to_sortable_struct}))) AS (place, entry)",
        )
        return ranked_df.selectExpr(
            "row_id",
            "entry.feature",
            "entry.scaled_value",
            "entry.push AS contribution",
            "place + 1 AS driver_rank",
            "baseline AS base_log_odds",
            "win_probability",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        manifest = {
            "win_model": self.name,
            "features": list(self.features),
            "scaler": self.scaler.to_document(),
        }
        store.save(spark, model_dir, self.classifier, lambda _: manifest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WinModel":
        def build_model(_: str, manifest: dict, classifier: Classifier) -> WinModel:
            scaler = Scaler.from_document(manifest["scaler"])
            return cls(manifest["win_model"], manifest["features"], scaler, classifier)

        return store.load(spark, model_dir, build_model)


@dataclass(frozen=True)
class WinData:
    """A labelled file's ``games`` as materialized, unscaled examples with split flags, and the ``training`` subset."""

    games: DataFrame
    training: Examples
    features: Sequence[str]

    @classmethod
    def prepare(
        cls,
        stats_df: DataFrame,
        key: Sequence[str] = ("row_id",),
        split_years: YearRanges = SPLIT_YEARS,
    ) -> "WinData":
        """Clean the stats, add derived features and split by year. ``key`` must uniquely identify each row."""
        split = split_by_year(
            cleaning.parse_stats(stats_df), key, split_years
        ).checked()
        example_id = F.col(key[0]) if len(key) == 1 else F.xxhash64(*key)
        features = cleaning.feature_names(stats_df.drop(*key))
        inputs_df = cleaning.build_model_inputs(split.games, features).withColumns(
            {"id": example_id, "label": F.col("win")}
        )
        games_df = materialize(
            spread(
                inputs_df.select(
                    *key,
                    "win",
                    *(f"in_{name}" for name in split_years),
                    *EXAMPLE_COLUMNS,
                )
            )
        )
        return cls(
            games_df,
            Examples.count(games_df.where("in_train"), len(features)),
            features,
        )

    def fit(self, learners: Mapping[str, Learner]) -> dict[str, WinModel]:
        """Fit imputation and scaling, then each learner, on the training split."""
        scaler = Scaler.standard(self.training)
        classifiers = fit_all(learners, self.training.mapped(scaler.features()))
        return {
            name: WinModel(name, self.features, scaler, classifier)
            for name, classifier in classifiers.items()
        }

    def fit_named(self, *names: str) -> list[WinModel]:
        return list(self.fit({name: LEARNERS[name] for name in names}).values())
