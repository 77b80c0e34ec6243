import pickle
import tracemalloc
from dataclasses import replace
from functools import reduce
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fungo.errors import DataError, ModelError
from fungo.learning import blocks, boosting, linear, network, store
from fungo.learning.adaboost import AdaBoost
from fungo.learning.bayes import NaiveBayes
from fungo.learning.binning import Bins, Sketch, bin_features, fit_bins
from fungo.learning.boosting import BoostedTrees
from fungo.learning.histograms import Histograms
from fungo.learning.linear import Logistic, Ridge
from fungo.learning.mllib import Forest, Tree
from fungo.learning.network import NeuralNetwork
from fungo.learning.validation import Trials, cross_validate, fit_all, fit_and_predict
from fungo.operators.scaling import Scaler
from fungo.operators.trees import sum_leaf_values, iter_leaf_indices, get_node_indices
from fungo.session import run_concurrently
from tests.support import (
    balanced_weights,
    create_examples,
    to_pandas,
    fit_reference_logistic_regression,
    pairwise_auc,
    make_classification_data,
    get_plan_lambda_text,
)

ALL_LEARNERS = {
    "logistic": Logistic(),
    "ridge": Ridge(),
    "bayes": NaiveBayes(),
    "adaboost": AdaBoost(n_stumps=6, learning_rate=1.0),
    "boosted": BoostedTrees(n_trees=4, depth=2, learning_rate=0.5),
    "tree": Tree(depth=3),
    "forest": Forest(n_trees=8, depth=3),
    "network": NeuralNetwork(hidden_layers=(6,), max_passes=30, learning_rate=0.05),
}


def predict_probabilities(classifier, df):
    return to_pandas(classifier.score(df), "trial", "id").probability.to_numpy()


@pytest.fixture
def many_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 400)


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_all(ALL_LEARNERS, create_examples(spark, make_classification_data(600)))


@pytest.mark.parametrize("name", ALL_LEARNERS)
def test_model_learns_signal_and_predictions_match_after_reload(
    spark, fitted, tmp_path, name
):
    features, labels = make_classification_data(400, seed=1)
    test_df = create_examples(spark, (features, labels)).rows
    probabilities = predict_probabilities(fitted[name], test_df)
    assert pairwise_auc(labels, probabilities) > 0.75
    store.save(spark, str(tmp_path), fitted[name], lambda _: {})
    reloaded = store.load(spark, str(tmp_path), lambda _, __, classifier: classifier)
    np.testing.assert_array_equal(
        predict_probabilities(reloaded, test_df), probabilities
    )


def test_importances_rank_informative_feature_first_or_are_none_if_unsupported(fitted):
    importances = {
        name: classifier.importances() for name, classifier in fitted.items()
    }
    assert importances.pop("bayes") is None and importances.pop("network") is None
    assert {scores.argmax() for scores in importances.values()} == {0}


def test_store_loads_latest_complete_version_and_raises_on_corrupt_manifest(
    spark, fitted, tmp_path
):
    def load_note():
        return store.load(
            spark, str(tmp_path), lambda _, manifest, __: manifest["note"]
        )

    with pytest.raises(ModelError, match="No saved model"):
        load_note()
    for note in ("first", "second"):
        store.save(
            spark, str(tmp_path), fitted["ridge"], lambda _, note=note: {"note": note}
        )
    (tmp_path / "v000003").mkdir()
    assert load_note() == "second"
    (tmp_path / "v000003" / "model.json").write_text("{ cut off for the test")
    with pytest.raises(ModelError, match="unreadable"):
        load_note()


def test_all_learners_reject_single_class_data(spark):
    single_class_examples = create_examples(spark, (np.eye(3), np.ones(3)))
    for learner in ALL_LEARNERS.values():
        with pytest.raises(DataError, match="both classes"):
            learner.fit(single_class_examples)


def test_logistic_regression_matches_reference_in_every_trial(spark, many_blocks):
    separable_features = make_classification_data(60, seed=2)[0]
    trials = [
        make_classification_data(300, shift=2),
        (separable_features, (separable_features[:, 0] > 0).astype(int)),
    ]
    training = create_examples(spark, *trials)
    expected = np.concatenate(
        [
            fit_reference_logistic_regression(features, labels, 0.5)(features)
            for features, labels in trials
        ]
    )
    np.testing.assert_allclose(
        predict_probabilities(Logistic(c=0.5).fit(training), training.rows),
        expected,
        atol=1e-6,
    )


def test_lasso_satisfies_kkt_conditions_on_collinear_features(spark):
    features, labels = make_classification_data(300, 8)
    features = np.c_[features, features[:, 0] + 1e-3 * features[:, 7], np.zeros(300)]
    weights = (
        Logistic(c=0.1, penalty="l1")
        .fit(create_examples(spark, (features, labels)))
        .weights[0]
    )
    residuals = balanced_weights(labels) * (
        1 / (1 + np.exp(-features @ weights[:-1] - weights[-1])) - labels
    )
    gradients = 0.1 * residuals @ features
    is_nonzero = weights[:-1] != 0
    assert (
        2 <= is_nonzero.sum() < 8
        and not is_nonzero[-1]
        and residuals.sum() == pytest.approx(0, abs=1e-2)
    )
    np.testing.assert_allclose(
        gradients[is_nonzero], -np.sign(weights[:-1][is_nonzero]), atol=1e-2
    )
    assert (np.abs(gradients[~is_nonzero]) <= 1.001).all()


def test_ridge_solves_normal_equations(spark):
    features, labels = make_classification_data(200, shift=3)
    design = np.c_[features, np.ones(200)]
    weighted = design.T * balanced_weights(labels)
    expected = np.linalg.solve(
        weighted @ design + np.diag([7.0] * 5 + [0]), weighted @ (2 * labels - 1)
    )
    np.testing.assert_allclose(
        Ridge(alpha=7).fit(create_examples(spark, (features, labels))).weights[0],
        expected,
        atol=1e-12,
    )


def test_naive_bayes_matches_reference_posterior_including_outliers(spark):
    features, labels = make_classification_data(200, shift=1)
    model = NaiveBayes().fit(create_examples(spark, (features, labels)))
    test_features = np.vstack([features[:50], 1e6 * features[:5]])
    joint_log_likelihoods = []
    for class_features in (features[labels == 0], features[labels == 1]):
        variance = class_features.var(axis=0) + 1e-9
        deviance = (
            np.log(variance)
            + (test_features - class_features.mean(axis=0)) ** 2 / variance
        )
        joint_log_likelihoods.append(
            np.log(len(class_features)) - deviance.sum(axis=1) / 2
        )
    expected = np.exp(joint_log_likelihoods[1] - np.logaddexp(*joint_log_likelihoods))
    np.testing.assert_allclose(
        predict_probabilities(
            model, create_examples(spark, (test_features, np.zeros(55))).rows
        ),
        expected,
        atol=1e-11,
    )


def weighted_gini(is_left, labels, weights):
    child_weights = [
        (weights[mask & (labels == 1)].sum(), weights[mask & (labels == 0)].sum())
        for mask in (is_left, ~is_left)
    ]
    return sum(
        positive * negative / (positive + negative)
        for positive, negative in child_weights
    )


def test_adaboost_errors_votes_and_probabilities_match_reference(spark, many_blocks):
    features, labels = make_classification_data(400, 3)
    features[:, 1] = features[:, 1].round()
    training = create_examples(spark, (features, labels))
    model = AdaBoost(n_stumps=6, learning_rate=0.7).fit(training)
    weights, margin = np.ones(400), np.zeros(400)
    for stump in model.stumps[0]:
        is_left = features[:, stump.feature] <= stump.threshold
        min_impurity = min(
            weighted_gini(column <= threshold, labels, weights)
            for column in features.T
            for threshold in np.unique(column)[:-1]
        )
        assert (
            weighted_gini(is_left, labels, weights) <= 1.01 * min_impurity
            and stump.threshold not in features[:, stump.feature]
        )
        predicted = np.where(is_left, stump.low_class, stump.high_class)
        error = weights[predicted != labels].sum() / weights.sum()
        assert (stump.weighted_error, stump.vote) == pytest.approx(
            (error, 0.7 * np.log((1 - error) / error))
        )
        weights[predicted != labels] *= np.exp(stump.vote)
        margin += (
            stump.vote
            * (2 * predicted - 1)
            / sum(other.vote for other in model.stumps[0])
        )
    assert len(model.stumps[0]) == 6
    np.testing.assert_allclose(
        predict_probabilities(model, training.rows), 1 / (1 + np.exp(-2 * margin))
    )


def test_adaboost_stops_after_perfect_stump_and_before_uninformative_stump(spark):
    features = np.array([[0.0], [0.0], [1.0], [1.0]])
    training = create_examples(
        spark,
        (features, [0, 0, 1, 1]),
        (features, [0, 1, 0, 1]),
        (0 * features, [0, 1, 1, 1]),
    )
    model = AdaBoost().fit(training)
    assert model.stumps == {0: [(0, 0.5, 0, 1, 0.0, 1.0)], 1: [], 2: []}
    assert set(predict_probabilities(model, training.rows)[4:]) == {0.5}


def test_adaboost_finds_perfect_split_within_bin(spark, many_blocks):
    features = np.random.default_rng(0).uniform(0, 30, (3000, 2)).round(2)
    (stump,) = (
        AdaBoost(n_bins=4)
        .fit(create_examples(spark, (features, features[:, 1] > 13.37)))
        .stumps[0]
    )
    assert (stump.feature, stump.weighted_error, stump.vote) == (
        1,
        0,
        1,
    ) and 13.36 < stump.threshold < 13.4


def test_bin_edges_match_quantiles_regardless_of_partitioning():
    values = np.random.default_rng(0).normal(size=200_000) ** 3
    (edges,) = Bins.of([Sketch.of(values)], 64).edges
    (merged_edges,) = Bins.of(
        [reduce(Sketch.merged, map(Sketch.of, np.array_split(np.sort(values), 37)))], 64
    ).edges
    np.testing.assert_array_equal(edges, merged_edges)
    np.testing.assert_allclose(
        [(values <= edge).mean() for edge in edges], np.arange(1, 64) / 64, atol=0.003
    )


def test_network_respects_max_passes_and_learns_xor(spark, monkeypatch):
    passes, original_total = [], blocks.Blocks.total
    monkeypatch.setattr(
        blocks.Blocks, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    features = make_classification_data(600, 2)[0]
    labels = features.prod(axis=1) > 0
    training = create_examples(spark, (features, labels))
    model = NeuralNetwork(max_passes=20, held_back_share=0.0).fit(training)
    assert (
        len(passes) == 20
        and pairwise_auc(labels, predict_probabilities(model, training.rows)) > 0.95
    )


def test_cross_validate_propagates_solver_convergence_error(spark, monkeypatch):
    training = create_examples(spark, make_classification_data(100))
    monkeypatch.setattr(linear, "_MAX_PASSES", 2)
    with pytest.raises(DataError, match="not converged"):
        cross_validate(
            {"bayes": NaiveBayes(), "logistic": Logistic()},
            Trials(training, training.rows),
        )


def test_adaboost_does_not_split_on_floating_point_noise(spark):
    differences = np.array([[0.3 - 0.2], [0.3 - 0.2], [0.2 - 0.1], [0.2 - 0.1]])
    assert AdaBoost().fit(
        create_examples(spark, (differences, [0, 0, 1, 1]))
    ).stumps == {0: []}


def predict_with_reference_tree(features, gradients, hessians, depth, params):
    """Fit a regularised tree by exhaustive split search and return its prediction for each row."""

    def soft_threshold_gradient(mask):
        return np.sign(gradients[mask].sum()) * max(
            abs(gradients[mask].sum()) - params.l1, 0
        )

    def score_node(mask):
        hessian_sum = hessians[mask].sum()
        return (
            soft_threshold_gradient(mask) ** 2 / (hessian_sum + params.l2)
            if hessian_sum >= params.min_leaf_weight
            else -np.inf
        )

    parent_mask = np.ones(len(features), bool)
    predictions = np.full(
        len(features),
        -params.learning_rate
        * soft_threshold_gradient(parent_mask)
        / (hessians.sum() + params.l2),
    )
    is_left = max(
        (
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ),
        key=lambda mask: score_node(mask) + score_node(~mask),
    )
    if (
        depth
        and score_node(is_left) + score_node(~is_left) - score_node(parent_mask)
        > params.min_gain
    ):
        for child_mask in (is_left, ~is_left):
            predictions[child_mask] = predict_with_reference_tree(
                features[child_mask],
                gradients[child_mask],
                hessians[child_mask],
                depth - 1,
                params,
            )
    return predictions


def test_jointly_fitted_boosting_models_match_exhaustive_reference(
    spark, many_blocks, monkeypatch
):
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 5)
    trials = [
        (features.round(1), labels)
        for features, labels in (
            make_classification_data(500, 3, seed, shift=1) for seed in (0, 1)
        )
    ]
    learners = [
        BoostedTrees(
            n_trees=4,
            depth=3,
            learning_rate=0.5,
            l1=0.5,
            l2=2.0,
            min_gain=2.0,
            min_leaf_weight=6.0,
        ),
        BoostedTrees(
            n_trees=3,
            depth=2,
            learning_rate=0.3,
            l2=0.0,
            min_leaf_weight=6.0,
            weighting="ratio",
        ),
    ]
    training = create_examples(spark, *trials)
    for learner, model in zip(learners, BoostedTrees.fit_together(learners, training)):
        expected = []
        for trial, (features, labels) in enumerate(trials):
            weights = np.take(training.class_weights(learner.weighting)[trial], labels)
            probabilities = np.full(len(labels), np.average(labels, weights=weights))
            for _ in range(learner.n_trees):
                log_odds_update = predict_with_reference_tree(
                    features,
                    weights * (probabilities - labels),
                    weights * probabilities * (1 - probabilities),
                    learner.depth,
                    learner,
                )
                probabilities = 1 / (
                    1 + (1 / probabilities - 1) * np.exp(-log_odds_update)
                )
            expected += probabilities.tolist()
        np.testing.assert_allclose(
            predict_probabilities(model, training.rows), expected, atol=1e-4
        )


def test_boosting_subsampling_depends_on_seed_but_not_block_size(spark, monkeypatch):
    training = create_examples(spark, make_classification_data(500))
    learner = BoostedTrees(
        n_trees=2, depth=2, learning_rate=0.5, row_share=0.5, feature_share=0.6
    )
    baseline_model, reseeded_model = BoostedTrees.fit_together(
        [learner, replace(learner, seed=1)], training
    )
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 300)
    np.testing.assert_array_equal(
        learner.fit(training).trees[0].value, baseline_model.trees[0].value
    )
    assert not np.array_equal(
        reseeded_model.trees[0].value, baseline_model.trees[0].value
    )


def test_boosting_is_unaffected_by_clearing_cache(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 2)
    training = create_examples(spark, make_classification_data(200))
    learner = BoostedTrees(n_trees=5, depth=1, learning_rate=0.5)
    baseline_model = learner.fit(training)
    original_total = blocks.Blocks.total

    def total_after_cache_clear(*args):
        spark.catalog.clearCache()
        return original_total(*args)

    monkeypatch.setattr(blocks.Blocks, "total", total_after_cache_clear)
    np.testing.assert_array_equal(
        learner.fit(training).trees[0].value, baseline_model.trees[0].value
    )


def test_contributions_sum_to_log_odds_and_correlate_with_informative_feature(
    spark, fitted
):
    features, labels = make_classification_data(200, seed=1)
    model = fitted["boosted"]
    explained_pdf = to_pandas(
        model.explain(model.score(create_examples(spark, (features, labels)).rows)),
        "id",
    )
    contributions = np.stack(explained_pdf.contributions)
    np.testing.assert_allclose(
        explained_pdf.baseline + contributions.sum(axis=1),
        np.log(explained_pdf.probability / (1 - explained_pdf.probability)),
    )
    assert np.corrcoef(contributions[:, 0], features[:, 0])[0, 1] > 0.8
    assert (
        model.importances().argmax() == 0
        and model.importances().sum() == pytest.approx(1)
    )


def test_training_and_held_out_rows_are_disjoint_in_every_fold(spark):
    trials = Trials.of_folds(
        create_examples(spark, make_classification_data(90)), seed=1, n_folds=3
    )
    training_pdf = to_pandas(trials.training.rows)
    held_out_pdf = to_pandas(trials.held_out)
    assert trials.folds == [1, 2, 3] and sorted(held_out_pdf.id) == list(range(90))
    for fold in trials.folds:
        assert sorted(
            [
                *training_pdf.id[training_pdf.trial == fold],
                *held_out_pdf.id[held_out_pdf.trial == fold],
            ]
        ) == list(range(90))


def test_fit_and_predict_skips_failing_learners_even_when_fitted_jointly(spark, caplog):
    training = create_examples(spark, make_classification_data(100))
    valid_learner = BoostedTrees(n_trees=1, depth=1, learning_rate=1.0)
    learners = {
        "sound": valid_learner,
        "broken booster": replace(valid_learner, depth=-1),
        "broken tree": Tree(depth=-1),
    }
    models, predictions_df = fit_and_predict(learners, Trials(training, training.rows))
    assert list(models) == ["sound"] and predictions_df.groupBy(
        "model_name"
    ).count().collect() == [("sound", 100)]
    assert "broken booster" in caplog.text and "broken tree" in caplog.text


@pytest.mark.parametrize(
    "rows",
    [np.arange(0), np.arange(0, 9_000, 7), np.arange(0, 9_000, 2), np.arange(9_000)],
)
def test_shared_histogram_tables_match_per_feature_sums(rows):
    rng = np.random.default_rng(0)
    bins = rng.integers([64, 2, 64, 1, 3, 255, 12], size=(9_000, 7)).astype(np.uint8)
    values = rng.integers(-9, 9, len(rows)) + 1j * rng.integers(9, size=len(rows))
    expected = [
        [values[column[rows] == bin_index].sum() for bin_index in range(255)]
        for column in bins.T
    ]
    histograms = Histograms(bins)
    np.testing.assert_array_equal(histograms.of(rows, values, 255), expected)
    assert len(histograms.tables) == 3


@pytest.mark.parametrize("depth", [1, 4, 7, 8])
def test_column_wise_tree_traversal_matches_row_wise_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(255, size=(500, 6), dtype=np.uint8)
    feature = rng.integers(6, size=2**depth)
    threshold = rng.choice(np.uint8([40, 128, 200, 255]), 2**depth)
    (expected,) = iter_leaf_indices(bins, [feature], [threshold])
    np.testing.assert_array_equal(
        get_node_indices(bins, feature, threshold, depth), expected
    )


def test_stopped_boosting_candidate_is_excluded_from_passes_and_can_resume(spark):
    training = create_examples(spark, make_classification_data(200))
    learners = [BoostedTrees(n_trees=3, depth=1, learning_rate=0.5)] * 2
    with boosting.BoostingRun(learners, training) as run:
        run.grow({0: 1, 1: 1})
        run.grow({0: 2, 1: 2})
        run.grow({0: 3})
        assert run._blocks.total(lambda _, *block: (list(block[-1]),), {0: None}) == {
            0: ([0],)
        }
        run.grow({1: 3})
        np.testing.assert_array_equal(
            run.model(1).trees[0].value, run.model(0).trees[0].value
        )


def test_linear_models_skip_per_fold_caching_when_folds_share_rows(spark, monkeypatch):
    folds = Trials.of_folds(
        create_examples(spark, make_classification_data(200)), seed=1, n_folds=3
    ).training
    baseline_model = Ridge().fit(replace(folds, shares_rows=False))
    monkeypatch.delattr(linear, "Blocks")
    np.testing.assert_allclose(
        [*Ridge().fit(folds).weights.values()],
        [*baseline_model.weights.values()],
        atol=1e-12,
    )


def test_binned_features_use_one_byte_per_value(spark):
    features, labels = make_classification_data(600)
    training = create_examples(spark, (features, labels))
    bins = fit_bins(training, 255)
    bin_indices = np.stack(
        to_pandas(bin_features(training, bins).rows, "id").features
    ).view(np.uint8)
    np.testing.assert_array_equal(bin_indices, bins.value[0].numbers(features))
    assert bin_indices.max() == 254


def test_network_does_not_compute_input_gradients():
    features, labels = make_classification_data(500, 400)
    layers = [np.full((401, 2), 0.01), np.full((3, 1), 0.01)]
    tracemalloc.start()
    try:
        _, _, *gradients = network._losses_and_gradients(
            layers, features, labels, np.zeros(500, bool)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [gradient.shape for gradient in gradients] == [
        (401, 2),
        (3, 1),
    ] and peak_bytes < features.nbytes / 2


def test_tree_and_forest_cache_node_ids(fitted):
    assert all(fitted[name].models[0].getCacheNodeIds() for name in ("tree", "forest"))


def test_training_passes_skip_query_planning_and_updates_preserve_partitioning(
    spark, many_blocks, monkeypatch
):
    def get_partition_ids(_, ids):
        return (np.bincount(ids, minlength=500) * TaskContext.get().partitionId(),)

    training = create_examples(spark, make_classification_data(500))
    with blocks.Blocks(training, lambda _, __, ___, ids: (ids,)) as cached_blocks:
        monkeypatch.setattr(type(training.rows), "mapInArrow", None)
        (before,) = cached_blocks.total(get_partition_ids, {0: None})[0]
        cached_blocks.update(lambda _, ids: (ids[::-1],), {0: None})
        (after,) = cached_blocks.total(get_partition_ids, {0: None})[0]
    assert before.tolist() == after.tolist() and set(before) == {0, 1, 2, 3}
    assert not list(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
    )


def test_tree_aggregation_merges_sums_across_many_partitions(
    spark, many_blocks, monkeypatch
):
    monkeypatch.setattr("fungo.operators.batches.MERGE_FAN_IN", 2)
    monkeypatch.setattr(blocks, "_PARTITION_BYTES", 5_000)
    trials = [make_classification_data(300, seed=seed) for seed in range(3)]
    with blocks.Blocks(
        create_examples(spark, *trials), lambda _, features, *__: (features,)
    ) as cached_blocks:
        for factors in ({0: 1, 1: 2, 2: 3}, {1: 5}):
            sums = cached_blocks.total(
                lambda factor, features: (factor * features.sum(axis=0),), factors
            )
            assert sums.keys() == factors.keys()
            for trial, factor in factors.items():
                np.testing.assert_allclose(
                    sums[trial][0], factor * trials[trial][0].sum(axis=0)
                )


def test_boosting_recovers_from_checkpoints_after_unpersist(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 2)
    training = create_examples(spark, make_classification_data(200))
    learner = BoostedTrees(n_trees=5, depth=1, learning_rate=0.5)
    baseline_model = learner.fit(training)
    original_total = blocks.Blocks.total

    def total_after_unpersist(cached_blocks, *args):
        cached_blocks._blocks.unpersist(blocking=True)
        return original_total(cached_blocks, *args)

    monkeypatch.setattr(blocks.Blocks, "total", total_after_unpersist)
    np.testing.assert_array_equal(
        learner.fit(training).trees[0].value, baseline_model.trees[0].value
    )


def test_joint_boosting_refreshes_log_odds_before_tree_replay_exceeds_refresh_cost(
    spark, monkeypatch
):
    training = create_examples(spark, make_classification_data(200))
    learners = [
        BoostedTrees(n_trees=8, depth=1, learning_rate=rate / 10)
        for rate in range(1, 9)
    ]
    replayed_tree_counts = []
    original_total = blocks.Blocks.total

    def spy_total(cached_blocks, aggregate_fn, requests):
        replayed_tree_counts.append(len(requests[0][0].unstored.value))
        return original_total(cached_blocks, aggregate_fn, requests)

    baseline_models = BoostedTrees.fit_together(learners, training)
    monkeypatch.setattr(boosting, "_REFRESH_OVERHEAD", 0, raising=False)
    monkeypatch.setattr(blocks.Blocks, "total", spy_total)
    for model, baseline_model in zip(
        BoostedTrees.fit_together(learners, training), baseline_models
    ):
        np.testing.assert_array_equal(
            model.trees[0].value, baseline_model.trees[0].value
        )
    assert replayed_tree_counts == [0, 1, 2, 0, 1, 2, 0, 1]


def with_preprocessing_counter(training):
    """Return the examples with a no-op preprocessing UDF and an accumulator counting the rows it processes."""
    row_counter = training.rows.sparkSession.sparkContext.accumulator(0)
    return (
        training.mapped(
            F.udf(lambda features: row_counter.add(1) or features, "array<double>")(
                "features"
            )
        ),
        row_counter,
    )


def test_concurrent_fit_bins_calls_share_one_scan(spark):
    features, labels = make_classification_data(200)
    training, row_counter = with_preprocessing_counter(
        create_examples(spark, (features, labels))
    )
    for n_bins, bins in run_concurrently(
        spark, lambda n_bins: fit_bins(training, n_bins), [8, 64, 255]
    ).items():
        np.testing.assert_array_equal(
            bins.value[0].edges, Bins.of([*map(Sketch.of, features.T)], n_bins).edges
        )
    assert row_counter.value == 200


def test_cross_validate_with_trees_preprocesses_folds_once_for_all_learners(spark):
    folds = Trials.of_folds(
        create_examples(spark, make_classification_data(200)), seed=1, n_folds=2
    )
    training, row_counter = with_preprocessing_counter(folds.training)
    learners = {
        name: ALL_LEARNERS[name] for name in ("tree", "forest", "ridge", "bayes")
    }
    report_pdf = to_pandas(cross_validate(learners, Trials(training, folds.held_out)))
    assert report_pdf.n_rows.tolist() == [200] * 4 and row_counter.value == 200


def test_adaboost_scoring_does_not_rescale_features_per_stump(spark, fitted):
    df = create_examples(spark, make_classification_data(10)).rows.repartition(2)
    scaled_df = Scaler(*[{0: np.ones(5)}] * 3).transform(df)
    lambda_text = get_plan_lambda_text(
        fitted["adaboost"].score(scaled_df).select("probability")
    )
    assert lambda_text and "zip_with" not in lambda_text


@pytest.mark.parametrize("depth", [1, 5])
def test_sum_leaf_values_matches_per_tree_traversal_with_bounded_memory(depth):
    rng = np.random.default_rng(depth)
    features = rng.normal(size=(100_001, 4))
    node_values = rng.normal(size=(53, 2 ** (depth + 1)))
    features[::7, 2] = np.nan
    splits = rng.integers(4, size=(53, 2**depth)), rng.normal(size=(53, 2**depth))
    tracemalloc.start()
    try:
        sums = sum_leaf_values(features, *splits, node_values)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        sums,
        sum(
            values[leaf_indices]
            for values, leaf_indices in zip(
                node_values, iter_leaf_indices(features, *splits)
            )
        ),
    )
    assert peak_bytes < sums.nbytes + 2**20


def test_adaboost_blocks_store_raw_values_only_for_refined_features(spark, monkeypatch):
    features = np.random.default_rng(0).uniform(0, 30, (3000, 20))
    block_bytes = []
    original_total = blocks.Blocks.total

    def spy_total(cached_blocks, *args):
        block_bytes.extend(
            original_total(
                cached_blocks, lambda _, *block: (len(pickle.dumps(block)),), {0: None}
            )[0]
        )
        return original_total(cached_blocks, *args)

    monkeypatch.setattr(blocks.Blocks, "total", spy_total)
    (stump,) = (
        AdaBoost()
        .fit(create_examples(spark, (features, features[:, 7] > 13.37)))
        .stumps[0]
    )
    assert (stump.feature, stump.weighted_error) == (7, 0)
    assert block_bytes[1] < max(block_bytes[1:]) < features.nbytes / 4
