"""Score feature files and what-if requests with a saved win model."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.operators import metrics
from fungo.operators.examples import FULL_TRIAL
from fungo.plans.wins.cleaning import WIN_FEATURES, build_model_inputs, read_stats
from fungo.plans.wins.model import WinModel
from fungo.sources.schemas import WIN_REQUESTS
from fungo.sources.tables import read_input, write_csv, write_csv_tables
from fungo.sources.workspace import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
_MAX_NAMES_IN_WARNING = 20


def score_games(model: WinModel, stats: DataFrame) -> DataFrame:
    """Predict each row's outcome and win probability, imputing from this batch first and then from training data."""
    return model.predict(build_model_inputs(stats, model.features)).select(
        "row_id", "predicted_outcome", "win_probability"
    )


def score_win_file(
    spark: SparkSession,
    model_folder: str,
    input_path: str,
    output_path: str,
    first_rows: int | None = None,
) -> DataFrame:
    """Score a feature file and write the predictions. Set ``first_rows`` to limit the input for a quick preview."""
    model = WinModel.load(spark, model_folder)
    stats = read_stats(spark, input_path, numeric=model.features)
    if first_rows is not None:
        stats = materialize(stats.orderBy("row_id").limit(first_rows))
    predictions = score_games(model, stats)
    write_csv(predictions, output_path)
    return predictions


def explain_win_file(
    spark: SparkSession, model_folder: str, input_path: str, output_path: str
) -> DataFrame:
    """Write the feature contributions to the saved model's prediction for each row of a feature file."""
    model = WinModel.load(spark, model_folder)
    inputs = build_model_inputs(
        read_stats(spark, input_path, numeric=model.features), model.features
    )
    contributions = model.explain(
        materialize(inputs.select("row_id", "trial", "features"))
    )
    write_csv(contributions, output_path)
    return contributions


def evaluate_games(model: WinModel, stats: DataFrame, results_folder: str) -> DataFrame:
    """Write evaluation reports and return a one-row metrics summary. Unlabeled input yields predictions instead."""
    if "win" not in stats.columns:
        log.warning("The input has no win column, so it is scored and not evaluated.")
        predictions = score_games(model, stats)
        write_csv_tables({"predictions": predictions}, results_folder)
        return predictions
    predictions = model.predict(build_model_inputs(stats, model.features)).selectExpr(
        "row_id",
        "win AS actual",
        "int(predicted_outcome = 'Win') AS predicted",
        "win_probability AS probability",
    )
    reports = metrics.quality_reports(predictions)
    write_csv_tables(reports, results_folder)
    return reports["metrics"].withColumnRenamed("n_positive", "n_wins")


def evaluate_win_model(
    spark: SparkSession, model_folder: str, input_path: str, results_folder: str
) -> DataFrame:
    """Evaluate a saved win model on a labeled feature file, or score the file if it has no labels."""
    model = WinModel.load(spark, model_folder)
    return evaluate_games(
        model, read_stats(spark, input_path, numeric=model.features), results_folder
    )


def build_request_inputs(
    requests: DataFrame, feature_names: Sequence[str] = WIN_FEATURES
) -> DataFrame:
    """Convert each request's name-value pairs to a ``features`` array, with null for missing features.

    Duplicate names use the last entry. ``n_supplied`` counts the non-null values used, and ``n_ignored`` counts the
    entries with a null or unknown name.
    """
    entries = requests.selectExpr(
        "request_id",
        "reverse(features.feature) AS names",
        "reverse(features.reading) AS readings",
    )
    positions = F.transform(
        _feature_names_array(feature_names),
        lambda name: F.array_position("names", name).cast("int"),
    )
    features = F.transform(positions, lambda position: F.get("readings", position - 1))
    return entries.withColumns(
        {"trial": F.lit(FULL_TRIAL), "features": features}
    ).withColumns(
        {
            "n_supplied": F.array_size(F.array_compact("features")),
            "n_ignored": F.coalesce(
                F.array_size(
                    F.filter(
                        "names", lambda name: _is_unknown_feature(name, feature_names)
                    )
                ),
                F.lit(0),
            ),
        }
    )


def score_requests(model: WinModel, requests: DataFrame) -> DataFrame:
    """Predict each request's outcome and win/loss probabilities, imputing missing features with training medians."""
    names = requests.select(F.explode("features.feature").alias("name"))
    unknown_df = names.where(_is_unknown_feature(F.col("name"), model.features))
    if (
        most_common := unknown_df.groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
        .take(_MAX_NAMES_IN_WARNING)
    ):
        log.warning(
            "Ignoring unknown feature names; the commonest are %s.", dict(most_common)
        )
    return model.predict(build_request_inputs(requests, model.features)).selectExpr(
        "request_id",
        "win_probability",
        "1 - win_probability AS loss_probability",
        "predicted_outcome",
    )


def score_win_requests(
    spark: SparkSession, model_folder: str, requests_path: str, output_path: str
) -> DataFrame:
    """Score the what-if requests in a Parquet file and write the predictions."""
    requests = read_input(spark, requests_path, WIN_REQUESTS, optional=["requested_at"])
    predictions = score_requests(WinModel.load(spark, model_folder), requests)
    write_csv(predictions, output_path)
    return predictions


def _feature_names_array(feature_names: Sequence[str]) -> Column:
    return nested_literal(list(feature_names), "array<string>")


def _is_unknown_feature(name: Column, feature_names: Sequence[str]) -> Column:
    return ~F.array_contains(_feature_names_array(feature_names), name).eqNullSafe(True)
