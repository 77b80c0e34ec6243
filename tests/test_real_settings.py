"""Check that the model queries meet their quality thresholds with production settings."""

import numpy as np
import pytest
from fungo.plans.wins import queries as wins
from fungo.plans.wins import sql
from fungo.plans.wins.cleaning import WIN_FEATURES
from tests.support import balanced_weights, to_pandas, pairwise_auc, read_table, run_sql


@pytest.fixture(scope="module")
def games(medium_tables):
    """Return the standardised game features, keyed by split name."""
    statements = sql.WIN_STANDARDIZED_FEATURES, sql.WIN_YEAR_SPLIT
    features_pdf, splits_pdf = (
        run_sql(statement, medium_tables).to_pandas() for statement in statements
    )
    return dict(list(features_pdf.merge(splits_pdf).groupby("split_name")))


@pytest.mark.parametrize(
    ("query", "floors"),
    [
        (wins.win_naive_bayes, [0.65]),
        (wins.win_neural_network, [0.65]),
        (wins.win_tree_models, [0.68, 0.68, 0.6, 0.6]),
        (wins.win_boosted_trees, [0.68, 0.68, 0.68]),
    ],
)
def test_win_models_score_all_test_games_and_meet_min_auc(
    spark, medium_tables, games, query, floors
):
    scores_pdf = to_pandas(query(spark, medium_tables))
    scores_by_model = scores_pdf.groupby(
        scores_pdf.get("model_name", np.zeros(len(scores_pdf)))
    )
    for (_, model_scores_pdf), min_auc in zip(scores_by_model, floors, strict=True):
        assert sorted(model_scores_pdf.row_id) == sorted(games["test"].row_id)
        assert (
            pairwise_auc(model_scores_pdf.win, model_scores_pdf.win_probability)
            >= min_auc
        )


def test_all_fifty_adaboost_stumps_are_near_optimal(spark, medium_tables, games):
    stumps_pdf = to_pandas(wins.win_adaboost(spark, medium_tables), "round_no")
    training_pdf = games["train"]
    features = training_pdf[WIN_FEATURES].to_numpy()
    labels = training_pdf.win.to_numpy()
    weights = np.ones(len(training_pdf))
    sort_indices = features.argsort(axis=0)
    is_split_candidate = np.diff(np.sort(features, axis=0), axis=0) > 1e-9

    def compute_impurity(left_weights):
        return sum(
            child.prod(axis=-1) / child.sum(axis=-1)
            for child in (left_weights, weights_by_class.sum(axis=0) - left_weights)
        )

    for stump in stumps_pdf.itertuples():
        weights_by_class, is_left = (
            np.eye(2)[labels] * weights[:, None],
            training_pdf[stump.feature].to_numpy() <= stump.threshold,
        )
        min_impurity = compute_impurity(
            weights_by_class[sort_indices].cumsum(axis=0)[:-1][is_split_candidate]
        ).min()
        is_misclassified = (
            np.where(is_left, stump.low_class, stump.high_class) != labels
        )
        assert (
            compute_impurity(weights_by_class[is_left].sum(axis=0))
            <= 1.02 * min_impurity
        )
        assert stump.weighted_error == pytest.approx(
            weights[is_misclassified].sum() / weights.sum()
        )
        weights[is_misclassified] *= np.exp(stump.vote)
    assert len(stumps_pdf) == 50


def test_lasso_satisfies_kkt_conditions(spark, medium_tables, games):
    coefficients = (
        to_pandas(wins.win_logistic_l1(spark, medium_tables))
        .set_index("term")
        .coefficient
    )
    features = games["train"][WIN_FEATURES]
    labels = games["train"].win.to_numpy()
    weights = coefficients[WIN_FEATURES]
    gradients = (
        balanced_weights(labels)
        * (1 / (1 + np.exp(-features @ weights - coefficients["intercept"])) - labels)
        @ features
    )
    assert (weights == 0).any() and gradients.abs().max() <= 1.02
    np.testing.assert_allclose(
        gradients[weights != 0], -np.sign(weights[weights != 0]), atol=0.02
    )


def test_stratified_splits_and_folds_preserve_class_balance(
    spark, medium_tables, games
):
    splits_pdf = to_pandas(wins.win_stratified_split(spark, medium_tables))
    split_fractions = (
        splits_pdf.groupby("win")
        .split_name.value_counts(normalize=True)
        .unstack()[["train", "validation", "test"]]
    )
    np.testing.assert_allclose(split_fractions, [[0.64, 0.16, 0.2]] * 2, atol=0.002)
    folds_pdf = to_pandas(wins.win_stratified_folds(spark, medium_tables))
    fold_sizes = folds_pdf.groupby(["fold", "win"]).size().unstack()
    assert sorted(folds_pdf.row_id) == sorted(games["train"].row_id)
    assert len(fold_sizes) == 10 and (fold_sizes.max() - fold_sizes.min() <= 1).all()
