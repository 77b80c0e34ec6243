"""Export preprocessed home-run datasets and their fitted transformers for use outside the library.

Each function writes to its own ``folder`` and returns the data. Tables are Parquet with one named column per
feature and are overwritten on rerun. Fitted transformers are saved as a new version, like models.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import array_to_columns
from fungo.learning import store
from fungo.learning.validation import Trials
from fungo.operators import resampling
from fungo.operators.encoding import CategoryCodes, Indicators
from fungo.operators.examples import Examples
from fungo.operators.outliers import flag_outliers
from fungo.operators.scaling import Scaler
from fungo.plans.home_runs import features
from fungo.plans.home_runs.features import BallData
from fungo.plans.home_runs.model import OUTLIER_PERCENT, SEED, remove_outliers_and_scale
from fungo.sources.schemas import BALL_FEATURES
from fungo.sources.tables import write_parquet

_ORIGIN_EXPRS = [
    "if(sample_no IS NULL, 'real', 'synthetic') AS origin",
    "coalesce(sample_no, id) AS sample_no",
    "base_id AS base_uid",
    "neighbour_id AS neighbour_uid",
    "gap",
    "label AS is_hr",
]


@dataclass(frozen=True)
class Preparation:
    """A fitted, model-independent preprocessing pipeline. One-hot ``indicators``, if set, replace the home-run rates."""

    codes: CategoryCodes
    indicators: Indicators | None = None
    scaler: Scaler | None = None

    def feature_names(self) -> list[str]:
        """Return the feature column names. Spark is case-insensitive, so colliding names get an index suffix."""
        if self.indicators is None:
            return BALL_FEATURES
        names = [
            *features.PLAIN_FEATURES,
            *(name for _, name in sorted(self.indicators.names().collect())),
        ]
        first_indices = {
            name.lower(): index for index, name in reversed(list(enumerate(names)))
        }
        return [
            name if first_indices[name.lower()] == index else f"{name}#{index}"
            for index, name in enumerate(names)
        ]

    def transform(self, batted_balls: DataFrame) -> DataFrame:
        """Replace the feature columns with a ``features`` array."""
        if self.indicators is None:
            encoded = features.encode_features(batted_balls, self.codes)
        else:
            encoded = features.encode_features_one_hot(
                batted_balls, self.codes, self.indicators
            )
        return self.scaler.transform(encoded) if self.scaler else encoded

    def save(self, folder: str) -> None:
        def write_artifacts(version_dir: str) -> dict:
            self.codes.save(f"{version_dir}/codes")
            if self.indicators:
                self.indicators.codes.save(f"{version_dir}/indicators")
            return {
                "has_indicators": bool(self.indicators),
                "scaler": self.scaler and self.scaler.to_document(),
            }

        store.save_version(self.codes.table.sparkSession, folder, write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        def read_artifacts(version_dir: str, manifest: dict) -> Preparation:
            indicator_codes = (
                CategoryCodes.load(spark, f"{version_dir}/indicators")
                if manifest["has_indicators"]
                else None
            )
            scaler = manifest["scaler"] and Scaler.from_document(manifest["scaler"])
            return cls(
                CategoryCodes.load(spark, f"{version_dir}/codes"),
                indicator_codes and Indicators(indicator_codes),
                scaler,
            )

        return store.read_version(spark, folder, read_artifacts)


def write_training_set(
    train: DataFrame, test: DataFrame, folder: str, one_hot: bool = False
) -> DataFrame:
    """Write the encoded, scaled splits and their ``Preparation``. Only ``train`` is outlier-filtered and balanced."""
    data = (
        BallData.encode_one_hot(train, test)
        if one_hot
        else BallData.encode(train, test)
    )
    trials, scaler = remove_outliers_and_scale(Trials(data.training, data.test))
    preparation = Preparation(data.codes, data.indicators, scaler)
    preparation.save(f"{folder}/preparation")
    balanced = resampling.with_synthetic(trials.training, SEED)
    feature_names = preparation.feature_names()
    aligned_test = balanced.limit(0).unionByName(
        trials.held_out, allowMissingColumns=True
    )
    return features.union_splits(
        write_parquet(_with_origin(balanced, feature_names), f"{folder}/train"),
        write_parquet(_with_origin(aligned_test, feature_names), f"{folder}/test"),
    )


def write_without_outliers(training: Examples, folder: str) -> DataFrame:
    """Write the training set without outliers. Return all rows with ``anomaly_score`` and ``is_outlier``."""
    flagged = flag_outliers(training, OUTLIER_PERCENT, SEED).withColumnsRenamed(
        {"id": "uid", "label": "is_hr"}
    )
    write_parquet(
        flagged.where("NOT is_outlier").select(
            "uid", "is_hr", *array_to_columns(BALL_FEATURES)
        ),
        folder,
    )
    return flagged.select("uid", "is_hr", "anomaly_score", "is_outlier")


def write_balanced(training: Examples, folder: str) -> DataFrame:
    """Write all original training rows plus synthetic samples that balance the classes."""
    return write_parquet(
        _with_origin(resampling.with_synthetic(training, SEED), BALL_FEATURES), folder
    )


def write_balanced_and_cleaned(training: Examples, folder: str) -> DataFrame:
    """Write the balanced set without ambiguous samples at the class boundary. Return all rows with ``is_removed``."""
    flagged = resampling.flag_blurred_border(training, SEED)
    write_parquet(_with_origin(flagged.where("NOT is_removed"), BALL_FEATURES), folder)
    return flagged.selectExpr(*_ORIGIN_EXPRS, "is_removed")


def _with_origin(examples: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return examples.select(
        *map(F.expr, _ORIGIN_EXPRS), *array_to_columns(feature_names)
    )
