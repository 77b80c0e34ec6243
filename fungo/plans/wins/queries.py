"""Win model queries over the standard tables in a data directory.

Queries that accept an ``output_folder`` also write their model input or fitted statistics there. The default is a new
directory under the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fungo.functions.arrays import array_to_columns
from fungo.learning import store
from fungo.learning.validation import N_FOLDS, Trials
from fungo.operators import scaling, splits
from fungo.operators.encoding import Indicators
from fungo.operators.examples import FULL_TRIAL
from fungo.plans.box_scores.queries import box_score_paths
from fungo.plans.wins import cleaning, scoring, seasons, workflows
from fungo.plans.wins.cleaning import TEAM_COLUMNS, DERIVED_FEATURES, WIN_FEATURES
from fungo.plans.wins.model import LEARNERS, SEED, STANDARD_MODEL, WinData, WinModel
from fungo.sources.tables import load, create_small_df, union_with_source, table_path
from fungo.sources.workspace import keeps_only_result, new_scratch_path, scratch_tables


def win_stats_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in the feature file and impute nulls and sentinel values with medians."""
    return cleaning.clean_stats(_load_stats(spark, data_dir))


def win_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine form, matchup and trend features for each game."""
    return cleaning.with_derived_features(
        cleaning.filled(_load_stats(spark, data_dir))
    ).select("row_id", *DERIVED_FEATURES)


def win_year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign games to the training, validation and test splits by season."""
    return (
        _load_year_split(spark, data_dir)
        .checked()
        .memberships()
        .select("row_id", "split_name", "split_rule")
    )


def win_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the games 70/15/15 in chronological order."""
    return seasons.split_by_date(
        cleaning.parse_stats(_load_stats(spark, data_dir).select("row_id", "game_date"))
    )[0]


def win_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 64/16/20 split stratified by ``win``, for data without usable years."""
    return splits.stratified_split(
        _load_stats(spark, data_dir).select("row_id", "win"), ["row_id"], "win", SEED
    )


def win_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training game to a stratified cross-validation fold."""
    games = (
        _load_year_split(spark, data_dir)
        .checked()
        .games.where("in_train")
        .select("row_id", "win")
    )
    return splits.stratified_folds(games, ["row_id"], "win", N_FOLDS, SEED)


def win_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date ranges and class balance for the feature file and its splits."""
    return _load_year_split(spark, data_dir).report()


def win_standardized_features(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Standardize each game's 47 features using statistics from the training split."""
    data = _prepare_win_data(spark, data_dir)
    scaler = scaling.Scaler.standard(data.training)
    manifest = {"features": WIN_FEATURES, "scaler": scaler.to_document()}
    store.save_version(
        spark, output_folder or new_scratch_path(spark), lambda _: manifest
    )
    return scaler.transform(data.games).select(
        "row_id", "win", *array_to_columns(WIN_FEATURES)
    )


def win_top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of ``win`` and the 20 columns most correlated with it."""
    return cleaning.compute_win_correlations(_load_stats(spark, data_dir))


def win_team_one_hot(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the one-hot indices of each game's two teams, using an encoder fitted on the training split."""
    games = (
        _load_year_split(spark, data_dir)
        .checked()
        .games.select("row_id", *TEAM_COLUMNS, "in_train")
    )
    encoder = Indicators.fit(games.where("in_train"), TEAM_COLUMNS)
    encoder.write(games, output_folder or new_scratch_path(spark))
    encoded_df = encoder.with_slots(games)
    return encoded_df.selectExpr(
        "row_id", "off_team_slot AS off_slot", "def_team_slot AS def_slot", "n_slots"
    )


@keeps_only_result
def win_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the standard win model (L2-regularized logistic regression), then score every game."""
    data = _prepare_win_data(spark, data_dir)
    (model,) = data.fit_named(STANDARD_MODEL)
    model.save(spark, _model_folder(spark, data_dir, STANDARD_MODEL))
    return model.predict(data.games).select("row_id", "win", "win_probability")


@keeps_only_result
def win_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L1-regularized logistic regression coefficients. Nonzero values mark the selected features."""
    (model,) = _prepare_win_data(spark, data_dir).fit_named("logistic_l1")
    terms = zip(
        [*WIN_FEATURES, "intercept"], model.classifier.weights[FULL_TRIAL].tolist()
    )
    return create_small_df(spark, terms, "term STRING, coefficient DOUBLE").selectExpr(
        "*", "coefficient = 0 AS is_zero"
    )


@keeps_only_result
def win_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AdaBoost decision stumps, ordered by boosting round."""
    (model,) = _prepare_win_data(spark, data_dir).fit_named("adaboost")
    stumps = enumerate(model.classifier.stumps[FULL_TRIAL], start=1)
    return create_small_df(
        spark,
        [
            (round_no, WIN_FEATURES[feature_index], *rest)
            for round_no, (feature_index, *rest) in stumps
        ],
        "round_no INT, feature STRING, threshold DOUBLE, low_class INT, high_class INT, "
        "weighted_error DOUBLE, vote DOUBLE",
    )


def win_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with Gaussian naive Bayes."""
    return _score_test_split(spark, data_dir, "naive_bayes").drop("model_name")


def win_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with a small neural network."""
    return _score_test_split(spark, data_dir, "neural_network").drop("model_name")


def win_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with two decision trees and two random forests."""
    return _score_test_split(
        spark, data_dir, "tree", "tree_deep", "forest", "forest_large"
    )


def win_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with three gradient-boosted tree models."""
    return _score_test_split(
        spark, data_dir, "gradient_boosting", "boosted", "boosted_tuned"
    )


@keeps_only_result
def win_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's out-of-fold win probability for each training game."""
    trials = Trials.of_folds(_prepare_win_data(spark, data_dir).training, SEED)
    scaled_trials = trials.mapped(scaling.Scaler.standard(trials.training).features())
    predictions = (
        LEARNERS[STANDARD_MODEL]
        .fit(scaled_trials.training)
        .score(scaled_trials.held_out)
    )
    return predictions.selectExpr(
        "id AS row_id",
        "label AS win",
        "trial AS fold",
        "probability AS win_probability",
    )


def win_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved standard model on the test split, treated as a standalone dataset."""
    model = WinModel.load(spark, _ensure_standard_model(spark, data_dir))
    return scoring.evaluate_games(
        model,
        _load_year_split(spark, data_dir).games.where("in_test"),
        new_scratch_path(spark),
    )


def win_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every game in the slate with the saved standard model."""
    return _score_slate(spark, data_dir, first_rows=None)


def win_scoring_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first five games in the slate with the saved standard model."""
    return _score_slate(spark, data_dir, first_rows=scoring.PREVIEW_ROWS)


def win_prediction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the saved standard model's prediction for each game in the slate."""
    model_folder = _ensure_standard_model(spark, data_dir)
    return scoring.explain_win_file(
        spark, model_folder, table_path(data_dir, "win_slate"), new_scratch_path(spark)
    )


def win_request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete model input for each request, imputing missing features with training medians."""
    with scratch_tables(spark):
        medians = scaling.training_medians(_prepare_win_data(spark, data_dir).training)
    inputs = scoring.build_request_inputs(load(spark, data_dir, "win_requests"))
    imputed_df = inputs.withColumn("features", scaling.impute_medians(medians))
    return imputed_df.select(
        "request_id", "n_supplied", "n_ignored", *array_to_columns(WIN_FEATURES)
    )


def win_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request with the saved standard model."""
    model = WinModel.load(spark, _ensure_standard_model(spark, data_dir))
    return scoring.score_requests(model, load(spark, data_dir, "win_requests"))


@keeps_only_result
def win_model_from_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from raw box scores, and return its predictions for the test split."""
    return workflows.run_win_workflow(
        spark, *box_score_paths(data_dir), new_scratch_path(spark)
    )


@keeps_only_result
def win_forecast_from_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast games after 2020 using only data available before each game."""
    return workflows.backtest_forecast(spark, *box_score_paths(data_dir))


def _load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "win_stats")


def _load_year_split(spark: SparkSession, data_dir: str) -> seasons.Split:
    return seasons.split_by_year(cleaning.parse_stats(_load_stats(spark, data_dir)))


def _prepare_win_data(spark: SparkSession, data_dir: str) -> WinData:
    return WinData.prepare(_load_stats(spark, data_dir))


@keeps_only_result
def _score_test_split(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    data = _prepare_win_data(spark, data_dir)
    scores_by_model = {
        model.name: model.predict(data.games.where("in_test"))
        for model in data.fit_named(*names)
    }
    return union_with_source("model_name", scores_by_model).select(
        "model_name", "row_id", "win", "win_probability"
    )


def _model_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return store.default_model_dir(
        spark, f"win-{name}", [table_path(data_dir, "win_stats")]
    )


def _ensure_standard_model(spark: SparkSession, data_dir: str) -> str:
    """Return the standard model's directory for this dataset, training and saving the model first if it is missing."""
    model_folder = _model_folder(spark, data_dir, STANDARD_MODEL)
    if store.latest_version(spark, model_folder) is None:
        with scratch_tables(spark):
            _prepare_win_data(spark, data_dir).fit_named(STANDARD_MODEL)[0].save(
                spark, model_folder
            )
    return model_folder


def _score_slate(
    spark: SparkSession, data_dir: str, first_rows: int | None
) -> DataFrame:
    paths = (
        _ensure_standard_model(spark, data_dir),
        table_path(data_dir, "win_slate"),
        new_scratch_path(spark),
    )
    return scoring.score_win_file(spark, *paths, first_rows)
