"""Home-run feature and model queries over the standard tables of a data folder.

Queries that take an ``output_folder`` also write their data or fitted encodings there. It defaults to a new path
under the shared scratch folder.
"""

from itertools import accumulate, count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fungo.functions.arrays import array_to_columns
from fungo.learning import store
from fungo.learning.linear import Ridge
from fungo.operators import profiling
from fungo.operators.examples import FULL_TRIAL, Examples
from fungo.operators.ordering import spread
from fungo.operators.scaling import Scaler
from fungo.plans.home_runs import datasets, features
from fungo.plans.home_runs.features import PRE_CONTACT_FEATURES, BallData
from fungo.plans.home_runs.model import SEED, HomeRunModel, fit_model
from fungo.sources.schemas import BALL_FEATURES
from fungo.sources.tables import load, create_small_df, table_path
from fungo.sources.workspace import keeps_only_result, new_scratch_path, scratch_tables


def ball_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encodings of the five low-cardinality columns, shared by the training and test sets."""
    stats_df = features.compute_ball_category_statistics(
        *_load_batted_balls(spark, data_dir), features.LABEL_ENCODED_COLUMNS
    )
    return stats_df.selectExpr(
        "column_name", "category", "rank AS code", "n_train", "n_other AS n_test"
    )


def ball_target_codes(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the target encoding (smoothed home-run rate) of each home team and pitch type."""
    stats_df = features.compute_ball_category_statistics(
        *_load_batted_balls(spark, data_dir), features.TARGET_ENCODED_COLUMNS
    )
    datasets.Preparation(
        features.fit_codes_from_statistics(stats_df, features.TARGET_ENCODED_COLUMNS)
    ).save(output_folder or new_scratch_path(spark))
    return stats_df.selectExpr(
        "column_name",
        "category",
        "n_train",
        "n_positive AS n_home_runs",
        "target_rate AS encoded",
    )


def ball_encoded_features(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the training and test sets encoded as numeric features for the home-run models."""
    splits = _load_batted_balls(spark, data_dir)
    preparation = datasets.Preparation(features.fit_category_codes(*splits))
    preparation.save(output_folder or new_scratch_path(spark))
    encoded_df = preparation.transform(features.union_splits(*splits))
    return encoded_df.select(
        "split_name", "uid", "is_hr", *array_to_columns(BALL_FEATURES)
    )


def ball_one_hot(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the one-hot indices of each ball's team and pitch type, using the training set's categories."""
    train_df, test_df = _load_batted_balls(spark, data_dir)
    balls_df = features.union_splits(train_df, test_df).select(
        "split_name", "uid", *features.TARGET_ENCODED_COLUMNS
    )
    indicators = features.fit_one_hot_encoder(train_df)
    indicators.write(balls_df, output_folder or new_scratch_path(spark))
    return indicators.with_slots(balls_df)


def ball_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the encoded features and the label on the training set."""
    return profiling.correlation_matrix(
        _load_encoded_training_balls(spark, data_dir), [*BALL_FEATURES, "is_hr"]
    )


def ball_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features, scaled by the training median and interquartile range."""
    data = _load_encoded_data(spark, data_dir)
    scaled_df = Scaler.robust(data.training).transform(
        features.union_splits(data.training.rows, data.test)
    )
    return _rename_to_ball_columns(scaled_df).select(
        "split_name", "uid", "is_hr", *array_to_columns(BALL_FEATURES)
    )


@keeps_only_result
def ball_outlier_removal(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return each training ball's anomaly score and whether it is among the 1% removed as outliers."""
    return datasets.write_without_outliers(
        _load_encoded_data(spark, data_dir).training,
        output_folder or new_scratch_path(spark),
    )


def ball_smote(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the synthetic home runs that SMOTE generates to balance the scaled training set."""
    with scratch_tables(spark):
        balanced_df = datasets.write_balanced(
            _load_scaled_training(spark, data_dir),
            output_folder or new_scratch_path(spark),
        )
    return balanced_df.where("origin = 'synthetic'").drop("origin")


@keeps_only_result
def ball_smote_tomek(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the real and synthetic training samples, with Tomek links flagged for removal."""
    flagged_df = datasets.write_balanced_and_cleaned(
        _load_encoded_data(spark, data_dir).training,
        output_folder or new_scratch_path(spark),
    )
    return flagged_df.select(
        "origin", "sample_no", "is_hr", "base_uid", "neighbour_uid", "gap", "is_removed"
    )


@keeps_only_result
def home_run_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced ridge classifier and score the test set."""
    data = _load_encoded_data(spark, data_dir)
    scaler = Scaler.standard(data.training, may_have_gaps=False)
    model = Ridge().fit(data.training.mapped(scaler.features()))
    scored_df = _rename_to_ball_columns(scaler.transform(data.test)).withColumn(
        "decision_value", model.decision_value()
    )
    return scored_df.selectExpr(
        "uid", "is_hr", "decision_value", "int(decision_value > 0) AS prediction_label"
    )


def home_run_prediction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to the saved model's prediction for each test ball."""
    model = HomeRunModel.load(spark, ensure_saved_model(spark, data_dir))
    return model.explain(spread(load(spark, data_dir, "balls_test")))


def home_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test balls the saved model misclassifies, with home team, hit location, launch speed and angle."""
    return HomeRunModel.load(spark, ensure_saved_model(spark, data_dir)).mistakes(
        load(spark, data_dir, "balls_test")
    )


def ensure_saved_model(spark: SparkSession, data_dir: str) -> str:
    """Return this dataset's model directory, first training and saving the baseline model if none exists."""
    model_dir = _model_folder(spark, data_dir)
    if store.latest_version(spark, model_dir) is None:
        with scratch_tables(spark):
            fit_model(_load_encoded_data(spark, data_dir)).save(spark, model_dir)
    return model_dir


def _input_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, "balls_train"), table_path(data_dir, "balls_test")]


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    return store.default_model_dir(spark, "home-run", _input_paths(data_dir))


def _load_batted_balls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "balls_train"), load(spark, data_dir, "balls_test")


def _load_encoded_data(spark: SparkSession, data_dir: str) -> BallData:
    return BallData.encode(*_load_batted_balls(spark, data_dir))


def _load_scaled_training(spark: SparkSession, data_dir: str) -> Examples:
    training = _load_encoded_data(spark, data_dir).training
    return training.mapped(Scaler.robust(training).features())


def _load_encoded_training_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = _load_batted_balls(spark, data_dir)
    return features.fit_category_codes(train_df, test_df).transform(train_df)


def _rename_to_ball_columns(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumnsRenamed({"id": "uid", "label": "is_hr"})
