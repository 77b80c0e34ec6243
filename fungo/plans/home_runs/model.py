"""The home-run model: categorical encoding, robust scaling and boosted trees, trained with outlier removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.learning import store
from fungo.learning.base import DECISION_THRESHOLD
from fungo.learning.boosting import BoostedModel, BoostedTrees
from fungo.learning.tuning import SearchResult, search, with_random_variants
from fungo.learning.validation import N_FOLDS, Trials
from fungo.operators import metrics
from fungo.operators.encoding import CategoryCodes
from fungo.operators.outliers import without_outliers
from fungo.operators.scaling import Scaler
from fungo.plans.home_runs.features import CONTACT_FEATURES, BallData, encode_features
from fungo.sources.schemas import BALL_FEATURES
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import scratch_scope

SEED = 1921
OUTLIER_PERCENT = 1
N_RANDOM_CANDIDATES = 25

BASELINE_LEARNER = BoostedTrees(n_trees=100, depth=4, learning_rate=0.2, seed=SEED)
BOOSTING_SEARCH_SPACE = {
    "n_trees": (60, 90, 120),
    "depth": (3, 4, 5),
    "learning_rate": (0.1, 0.15, 0.2, 0.3),
    "row_share": (0.7, 0.85, 1.0),
    "feature_share": (0.7, 0.85, 1.0),
    "l1": (0.0, 0.1, 1.0),
    "l2": (0.5, 1.0, 5.0),
    "min_leaf_weight": (0.5, 1.0, 3.0),
}


@dataclass(frozen=True)
class HomeRunModel:
    codes: CategoryCodes
    scaler: Scaler
    classifier: BoostedModel

    def inputs(self, balls_df: DataFrame) -> DataFrame:
        return self.scaler.transform(encode_features(balls_df, self.codes))

    def predict(self, balls_df: DataFrame) -> DataFrame:
        """Add the home-run ``probability``, the ``prediction_label`` and that label's ``prediction_score``.

        Nothing is fitted on ``balls_df`` and each row is scored independently, so it may be a streaming DataFrame.
        """
        return self.classifier.score(self.inputs(balls_df)).selectExpr(
            "*",
            f"int(probability > {DECISION_THRESHOLD}D) AS prediction_label",
            "greatest(probability, 1 - probability) AS prediction_score",
        )

    def mistakes(self, balls_df: DataFrame) -> DataFrame:
        """Return the misclassified labelled balls with their prediction confidence and contact features."""
        scored_df = self.predict(
            balls_df.withColumn("contact", F.struct("home_team", *CONTACT_FEATURES))
        )
        errors_df = metrics.mistakes(
            scored_df.withColumnsRenamed(
                {"is_hr": "actual", "prediction_label": "predicted"}
            )
        )
        return errors_df.select("uid", "error_type", "confidence", "contact.*")

    def explain(self, balls_df: DataFrame) -> DataFrame:
        """Return each ball's feature contributions to the home-run log odds, ranked by magnitude.

        A ball's ``contribution`` values and the ``baseline`` add up to the log odds of its ``probability``.
        """
        explained_df = self.classifier.explain(
            self.classifier.score(self.inputs(balls_df))
        )
        ranked_indices = F.arrow_udf(
            strongest_pushes, "array<int>"
        ).asNondeterministic()("contributions")
        feature_names = nested_literal(BALL_FEATURES, "array<string>")
        return (
            explained_df.select(
                "uid",
                "probability",
                "baseline",
                "contributions",
                ranked_indices.alias("positions"),
            )
            .select("*", F.posexplode_outer("positions").alias("place", "position"))
            .withColumns(
                {
                    "feature": F.get(feature_names, "position"),
                    "contribution": F.get("contributions", "position"),
                }
            )
            .selectExpr(
                "uid",
                "place + 1 AS strength_rank",
                "feature",
                "contribution",
                "CASE sign(contribution) WHEN 1 THEN 'towards' WHEN -1 THEN 'away' ELSE 'none' END AS direction",
                "baseline",
                "probability",
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        def save_preprocessing(version_dir: str) -> dict:
            self.codes.save(f"{version_dir}/codes")
            return {"features": BALL_FEATURES, "scaler": self.scaler.to_document()}

        store.save(spark, model_dir, self.classifier, save_preprocessing)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "HomeRunModel":
        def build_model(
            version_dir: str, manifest: dict, classifier: BoostedModel
        ) -> HomeRunModel:
            codes = CategoryCodes.load(spark, f"{version_dir}/codes")
            return cls(codes, Scaler.from_document(manifest["scaler"]), classifier)

        return store.load(spark, model_dir, build_model)


def strongest_pushes(contributions: pa.Array) -> pa.Array:
    """Return the indices of each row's nonzero contributions, sorted by descending magnitude.

    Ties are broken by feature name. A row whose contributions are all zero still gets one index.
    """
    name_order = np.argsort(BALL_FEATURES).astype(np.int32)
    magnitudes = np.abs(
        contributions.flatten().to_numpy().reshape(-1, len(name_order))[:, name_order]
    )
    counts = np.maximum(np.count_nonzero(magnitudes, axis=1), 1)
    ranked_indices = name_order[np.argsort(-magnitudes, axis=1, kind="stable")]
    return pa.ListArray.from_arrays(
        np.r_[0, counts.cumsum()],
        ranked_indices[np.arange(len(name_order)) < counts[:, None]],
    )


def remove_outliers_and_scale(trials: Trials) -> tuple[Trials, Scaler]:
    """Remove each trial's training outliers, then scale by the median and IQR of the remaining rows."""
    filtered_trials = trials.resampled(without_outliers, OUTLIER_PERCENT, SEED)
    scaler = Scaler.robust(filtered_trials.training)
    return filtered_trials.mapped(scaler.features()), scaler


def fit_model(data: BallData, learner: BoostedTrees = BASELINE_LEARNER) -> HomeRunModel:
    with scratch_scope(data.test.sparkSession):
        trials, scaler = remove_outliers_and_scale(Trials(data.training, data.test))
        return HomeRunModel(data.codes, scaler, learner.fit(trials.training))


def tune_model(
    data: BallData, n_candidates: int = N_RANDOM_CANDIDATES, n_folds: int = N_FOLDS
) -> tuple[HomeRunModel, SearchResult]:
    """Run a random search, including the baseline, on cross-validated F1 and refit the best model on all folds."""
    with scratch_scope(data.test.sparkSession):
        trials, scaler = remove_outliers_and_scale(
            Trials.of_folds(data.training, SEED, n_folds, final_rows=data.test)
        )
        result = search(
            with_random_variants(
                BASELINE_LEARNER, BOOSTING_SEARCH_SPACE, n_candidates, SEED
            ),
            trials,
            "f1",
        )
        return HomeRunModel(data.codes, scaler, result.classifier), result


def summarise_search(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return one row per ``tune_model`` candidate and fold, with its scores and early-stopping status."""
    rows = []
    for candidate_no, (candidate, (folds, stopped_after)) in enumerate(
        zip(result.candidates, result.outcomes)
    ):
        progress = (
            repr(candidate),
            candidate.n_trees,
            stopped_after or candidate.n_trees,
        )
        flags = stopped_after is not None, candidate_no == result.winner
        rows += [
            (candidate_no, fold, *progress, *scores, *flags) for fold, *scores in folds
        ]
    return create_small_df(
        spark,
        rows,
        "candidate_no INT, fold INT, settings STRING, planned_trees INT, n_trees INT, "
        "tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT, f1 DOUBLE, is_stopped BOOLEAN, is_best BOOLEAN",
    )
