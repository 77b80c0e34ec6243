"""Encode batted balls as numeric feature arrays for the home-run models."""

from dataclasses import dataclass, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.operators.encoding import CategoryCodes, Indicators, category_statistics
from fungo.operators.examples import Examples, assemble_features
from fungo.operators.ordering import spread
from fungo.sources.schemas import BALL_CATEGORIES, BALL_FEATURES
from fungo.sources.tables import union_with_source
from fungo.sources.workspace import materialize

# High-cardinality columns are target-encoded by home-run rate; the rest are label-encoded by rank.
TARGET_ENCODED_COLUMNS = ["home_team", "pitch_type"]
LABEL_ENCODED_COLUMNS = [
    name for name in BALL_CATEGORIES if name not in TARGET_ENCODED_COLUMNS
]
PLAIN_FEATURES = [name for name in BALL_FEATURES if name not in TARGET_ENCODED_COLUMNS]
UNSEEN_LABEL_CODE = -1

CONTACT_FEATURES = ["hc_x", "hc_y", "launch_speed", "launch_angle"]
PRE_CONTACT_FEATURES = [name for name in BALL_FEATURES if name not in CONTACT_FEATURES]

_IS_TRAINING = "split_name = 'train'"


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return union_with_source("split_name", {"train": train_df, "test": test_df})


def compute_ball_category_statistics(
    train_df: DataFrame, test_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute category statistics over both splits so that ranks are consistent. Test labels are never used."""
    return category_statistics(
        union_splits(train_df, test_df), columns, F.expr(_IS_TRAINING), "is_hr"
    )


def fit_category_codes(
    train_df: DataFrame, test_df: DataFrame, columns: list[str] = BALL_CATEGORIES
) -> CategoryCodes:
    """Fit the encoding shared by both splits. Unseen teams and pitch types get the overall home-run rate."""
    return fit_codes_from_statistics(
        compute_ball_category_statistics(train_df, test_df, columns), columns
    )


def fit_codes_from_statistics(stats_df: DataFrame, columns: list[str]) -> CategoryCodes:
    is_target_encoded = F.col("column_name").isin(TARGET_ENCODED_COLUMNS)
    code = F.when(is_target_encoded, F.col("target_rate")).otherwise(F.col("rank"))
    unseen_code = F.when(is_target_encoded, F.col("prior")).otherwise(UNSEEN_LABEL_CODE)
    return CategoryCodes.fit(stats_df, columns, code, unseen_code)


def fit_one_hot_encoder(train_df: DataFrame) -> Indicators:
    """Fit a one-hot encoder on the teams and pitch types in the training set."""
    return Indicators.fit(train_df, TARGET_ENCODED_COLUMNS)


def encode_features(
    balls_df: DataFrame, codes: CategoryCodes, columns: list[str] = BALL_FEATURES
) -> DataFrame:
    """Encode the given feature columns and replace them with a ``features`` array."""
    return assemble_features(codes.transform(balls_df), columns)


def encode_features_one_hot(
    balls_df: DataFrame, codes: CategoryCodes, indicators: Indicators
) -> DataFrame:
    """Build the ``features`` array, appending one-hot indicators instead of using target encoding."""
    encoded_df = encode_features(
        indicators.with_vector(balls_df), codes, PLAIN_FEATURES
    )
    return encoded_df.withColumn(
        "features", F.concat("features", vector_to_array("indicators"))
    ).drop("indicators")


@dataclass(frozen=True)
class BallData:
    """Materialized, unscaled ``training`` examples and ``test`` rows with the same schema, using ``uid`` as id."""

    codes: CategoryCodes
    training: Examples
    test: DataFrame
    indicators: Indicators | None = None

    @classmethod
    def encode(
        cls, train_df: DataFrame, test_df: DataFrame, columns: list[str] = BALL_FEATURES
    ) -> "BallData":
        codes = fit_category_codes(train_df, test_df)
        return cls._store(
            codes,
            encode_features(spread(train_df), codes, columns),
            encode_features(test_df, codes, columns),
            len(columns),
        )

    @classmethod
    def encode_one_hot(cls, train_df: DataFrame, test_df: DataFrame) -> "BallData":
        codes = fit_category_codes(train_df, test_df, LABEL_ENCODED_COLUMNS)
        indicators = fit_one_hot_encoder(train_df)
        splits = (
            encode_features_one_hot(balls_df, codes, indicators)
            for balls_df in (spread(train_df), test_df)
        )
        return replace(
            cls._store(codes, *splits, len(PLAIN_FEATURES) + indicators.n_slots),
            indicators=indicators,
        )

    @classmethod
    def _store(
        cls,
        codes: CategoryCodes,
        train_df: DataFrame,
        test_df: DataFrame,
        n_features: int,
    ) -> "BallData":
        train_df, test_df = (
            df.selectExpr("trial", "uid AS id", "is_hr AS label", "features")
            for df in (train_df, test_df)
        )
        return cls(codes, Examples.count(materialize(train_df), n_features), test_df)
