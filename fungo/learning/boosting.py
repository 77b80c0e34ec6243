"""Regularised second-order gradient-boosted trees with log loss (Chen and Guestrin, 2016).

MLlib's boosted trees use first derivatives only, do not regularise leaf values, and scan the data separately
for every fit. Here a single pass grows one tree level for every configuration in every trial: tasks aggregate
gradients by node, feature and bin, and splits are chosen from the resulting histograms. Tuning 26 configurations
on ten folds therefore takes as many passes as the longest single fit.

Each gradient and its hessian are packed into the real and imaginary parts of one complex number.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.numeric import sigmoid
from fungo.learning.binning import MAX_BINS, Bins, bin_features, fit_bins
from fungo.learning.blocks import Arrays, Blocks
from fungo.learning.histograms import Histograms
from fungo.operators.batches import compute_by_trial
from fungo.operators.examples import FULL_TRIAL, Examples, Weighting
from fungo.operators.trees import sum_leaf_values, iter_leaf_indices, get_node_indices

# Between refreshes of the cached log odds, tasks re-evaluate the few trees finished since the last refresh.
_PASSES_PER_REFRESH = 24
# A refresh costs roughly one single-row tree evaluation per cached byte, plus this many evaluations per core.
_REFRESH_OVERHEAD = 2**24
# Derivatives are rounded to multiples of 2^-20 so that their sums are exact and independent of partitioning.
_GRADIENT_SCALE = 2.0**20


class Trees(NamedTuple):
    """Complete binary trees, one per array row. ``value`` holds the log odds output of each internal or leaf node."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def part(self, start: int, stop: int) -> "Trees":
        return Trees(*(array[start:stop] for array in self))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum_leaf_values(features, *self)

    def binned_log_odds(
        self, bins: np.ndarray, rows: np.ndarray | slice
    ) -> np.ndarray | int:
        """Compute ``log_odds`` for the selected rows of a block. Thresholds must still be bin indices."""
        depth = self.feature.shape[1].bit_length() - 1
        return sum(
            value.take(get_node_indices(bins, *splits, depth)[rows])
            for *splits, value in zip(*self)
        )

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Attribute the change in node value at each split on a row's decision paths to the split feature."""
        attributions = np.zeros(features.size)
        row_offsets = np.arange(len(features)) * features.shape[1]
        for feature, value, node in zip(
            self.feature,
            self.value,
            iter_leaf_indices(features, self.feature, self.threshold),
        ):
            parent_feature = feature.repeat(2)
            delta = value - value[: len(feature)].repeat(2)
            while node[0] > 1:
                np.add.at(
                    attributions,
                    row_offsets + parent_feature.take(node),
                    delta.take(node),
                )
                node = node >> 1
        return attributions.reshape(features.shape)


@dataclass(frozen=True)
class BoostedModel:
    """Trees and per-feature split gains for each trial. The first tree includes the initial log odds."""

    trees: dict[int, Trees]
    gains: dict[int, np.ndarray]

    def score(self, rows: DataFrame) -> DataFrame:
        log_odds = compute_by_trial(
            rows, lambda trial, features: self.trees[trial].log_odds(features)
        )
        return rows.withColumn("probability", sigmoid(log_odds))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Decompose the full trial's log odds into ``baseline`` and per-feature ``contributions`` columns."""
        trees = self.trees[FULL_TRIAL]
        n_features = len(self.gains[FULL_TRIAL])
        contributions = compute_by_trial(
            rows, lambda _, features: trees.contributions(features), n_features
        )
        return rows.withColumns(
            {
                "baseline": F.lit(float(trees.value[:, 1].sum())),
                "contributions": contributions,
            }
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or uniform importances if there are no splits."""
        gains = (
            self.gains[FULL_TRIAL]
            if self.gains[FULL_TRIAL].any()
            else np.ones_like(self.gains[FULL_TRIAL])
        )
        return gains / gains.sum()

    def save(self, folder: str) -> dict:
        return {
            "trees": [array.tolist() for array in self.trees[FULL_TRIAL]],
            "gains": self.gains[FULL_TRIAL].tolist(),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> "BoostedModel":
        return cls(
            {FULL_TRIAL: Trees(*map(np.array, document["trees"]))},
            {FULL_TRIAL: np.array(document["gains"])},
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting learner that subsamples rows and features for each tree.

    ``l1`` and ``l2`` regularise leaf values. A split requires a gain above ``min_gain`` and a hessian sum of at
    least ``min_leaf_weight`` in each child. Candidate splits come from ``n_bins`` quantile bins per feature.
    """

    n_trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    min_leaf_weight: float = 1.0
    weighting: Weighting = "equal"
    n_bins: int = 64
    seed: int = 0

    def fit(self, examples: Examples) -> BoostedModel:
        return self.fit_together([self], examples)[0]

    @staticmethod
    def fit_together(
        learners: Sequence["BoostedTrees"], examples: Examples
    ) -> list[BoostedModel]:
        """Fit several learners in shared passes, with the same results as fitting each separately."""
        models = {}
        for n_bins in {learner.n_bins for learner in learners}:
            group = [learner for learner in learners if learner.n_bins == n_bins]
            with BoostingRun(group, examples) as run:
                run.grow({slot: learner.n_trees for slot, learner in enumerate(group)})
                models |= {
                    learner: run.model(slot) for slot, learner in enumerate(group)
                }
        return [models[learner] for learner in learners]


class BoostingRun:
    """Training state for learners with the same ``n_bins``. A learner's slot is its index in ``learners``.

    Use as a context manager. Callers can inspect the models between steps and stop training poor performers early.
    """

    def __init__(self, learners: Sequence[BoostedTrees], examples: Examples):
        (n_bins,) = {learner.n_bins for learner in learners}
        self._examples = examples
        self._growers = {
            trial: [
                _Grower(learner, slot, examples, trial)
                for slot, learner in enumerate(learners)
            ]
            for trial in examples.class_weights("equal")
        }
        self._bins = fit_bins(examples, n_bins)

        def encode(
            _: int, bins: np.ndarray, labels: np.ndarray, ids: np.ndarray
        ) -> Arrays:
            return (
                np.asfortranarray(bins.view(np.uint8)),
                labels.astype(np.uint8),
                _hash_ids(ids),
                {},
            )

        row_bytes = self._row_bytes(len(learners))
        self._blocks = Blocks(
            bin_features(examples, self._bins),
            encode,
            len(learners),
            stretch=2,
            row_bytes=row_bytes,
        )

    def __enter__(self) -> "BoostingRun":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.__exit__(*exc_info)

    def grow(self, n_trees: Mapping[int, int]) -> None:
        """Train only the slots in ``n_trees``, until each reaches its target tree count in every trial."""
        sizes = self._examples.sizes
        n_cores = self._examples.rows.sparkSession.sparkContext.defaultParallelism
        passes_until_refresh = recompute_cost = 0
        while True:
            active = {
                trial: [
                    grower
                    for grower in growers
                    if grower.n_finished < n_trees.get(grower.slot, 0)
                ]
                for trial, growers in self._growers.items()
            }
            if not any(active.values()):
                return
            recompute_cost += sum(
                sizes[trial] * grower.n_unstored
                for trial, growers in active.items()
                for grower in growers
            )
            cached_bytes = sum(
                sizes[trial] * self._row_bytes(len(growers))
                for trial, growers in active.items()
            )
            if (
                not passes_until_refresh
                or recompute_cost > cached_bytes + n_cores * _REFRESH_OVERHEAD
            ):
                self._refresh(active)
                passes_until_refresh = _PASSES_PER_REFRESH
                recompute_cost = 0
            passes_until_refresh -= 1
            requests = {
                trial: [grower.request() for grower in growers]
                for trial, growers in active.items()
            }
            for trial, histograms in self._blocks.total(
                _gradient_histograms, requests
            ).items():
                for grower, histogram in zip(active[trial], histograms):
                    grower.grow(histogram)

    def _row_bytes(self, n_models: int) -> int:
        """Return the size in bytes of one row's bins, label, hash key and per-model log odds."""
        return self._examples.width + 5 + 4 * n_models

    def _refresh(self, active: Mapping[int, list["_Grower"]]) -> None:
        """Update the cached log odds of active models. Evict the rest, since every pass reads the whole cache."""
        if not any(
            grower.n_finished for growers in active.values() for grower in growers
        ):
            return
        for trial, growers in self._growers.items():
            for inactive_grower in set(growers).difference(active[trial]):
                inactive_grower.n_stored = 0
        self._blocks.update(
            _add_trees,
            {trial: _take_pending_trees(growers) for trial, growers in active.items()},
        )

    def model(self, slot: int) -> BoostedModel:
        """Build a model from the trees finished so far for the given slot."""
        return BoostedModel(
            {
                trial: growers[slot].finished(self._bins.value[trial])
                for trial, growers in self._growers.items()
            },
            {
                trial: growers[slot].gains.copy()
                for trial, growers in self._growers.items()
            },
        )


class _HistogramRequest(NamedTuple):
    """Task inputs for building one model's gradient histograms at ``nodes``, given its current tree's ``splits``."""

    slot: int
    start: float
    unstored: Trees
    splits: tuple[np.ndarray, np.ndarray]
    nodes: np.ndarray
    class_weights: np.ndarray
    row_share: float
    row_salt: np.uint32
    n_bins: int


class _Grower:
    """Level-wise tree builder for one learner in one trial. Thresholds are bin indices during training."""

    def __init__(
        self, settings: BoostedTrees, slot: int, examples: Examples, trial: int
    ):
        self.settings, self.slot = settings, slot
        self.class_weights = np.array(examples.class_weights(settings.weighting)[trial])
        negative_weight, positive_weight = (
            self.class_weights * examples.class_counts[trial]
        )
        self.start = math.log(positive_weight / negative_weight)
        shape = settings.n_trees, 2**settings.depth
        empty_splits = np.zeros(shape, np.intp), np.full(shape, MAX_BINS, np.uint8)
        self.trees = Trees(
            *empty_splits, value=np.zeros((settings.n_trees, 2 ** (settings.depth + 1)))
        )
        self.gains = np.zeros(examples.width)
        self.random = np.random.default_rng([settings.seed, trial])
        self.n_finished = self.n_stored = 0
        self.is_past_median = None
        self._begin_tree()

    @property
    def n_unstored(self) -> int:
        return self.n_finished - self.n_stored

    def request(self) -> _HistogramRequest:
        return _HistogramRequest(
            self.slot,
            self.start,
            self.trees.part(self.n_stored, self.n_finished),
            (
                self.trees.feature[self.n_finished],
                self.trees.threshold[self.n_finished],
            ),
            self.nodes,
            self.class_weights,
            self.settings.row_share,
            self.row_salt,
            self.settings.n_bins,
        )

    def take_unstored(self) -> Trees:
        """Return the finished trees missing from the cached log odds. The caller must then add them to the cache."""
        start, self.n_stored = self.n_stored, self.n_finished
        return self.trees.part(start, self.n_finished)

    def grow(self, histograms: np.ndarray) -> None:
        """Split the requested level. Only the smaller child is aggregated; histogram subtraction gives its sibling."""
        nodes = self.nodes
        cumulative = histograms.cumsum(axis=2)
        if self.parents is not None:
            nodes = np.concatenate([nodes, nodes ^ 1])
            cumulative = np.concatenate([cumulative, self.parents - cumulative])
        totals = cumulative[:, 0, -1]
        if self.is_past_median is None:
            # At the first tree's root, hessian sums are proportional to weighted row counts.
            self.is_past_median = 2 * cumulative[0].imag > totals[0].imag
        feature, split_bin, gain = self._best_splits(cumulative, totals)
        left_sums = cumulative[np.arange(len(nodes)), feature, split_bin]
        should_split = gain > self.settings.min_gain

        features, thresholds, values = (array[self.n_finished] for array in self.trees)
        values[nodes] = self._value(totals)
        nodes, left_sums, right_sums = (
            nodes[should_split],
            left_sums[should_split],
            (totals - left_sums)[should_split],
        )
        features[nodes], thresholds[nodes] = (
            feature[should_split],
            split_bin[should_split],
        )
        values[2 * nodes], values[2 * nodes + 1] = self._value(left_sums), self._value(
            right_sums
        )
        np.add.at(self.gains, feature[should_split], gain[should_split])
        if len(nodes) and 2 * nodes[0] < len(features):
            self.nodes, self.parents = (
                2 * nodes + self.is_past_median[feature, split_bin][should_split],
                cumulative[should_split],
            )
        else:
            self._finish_tree()

    def finished(self, bins: Bins) -> Trees:
        """Return the finished trees with feature values as thresholds and the initial log odds added to the first."""
        feature, split_bin, value = self.trees.part(0, self.n_finished)
        upper_edges = np.full((len(bins.edges), MAX_BINS + 1), np.finfo(float).max)
        for row, edges in zip(upper_edges, bins.edges):
            row[: len(edges)] = edges
        return Trees(
            feature,
            upper_edges[feature, split_bin],
            np.vstack([value[:1] + self.start, value[1:]]),
        )

    def _begin_tree(self) -> None:
        n_features = len(self.gains)
        self.nodes, self.parents = np.array([1]), None
        self.unused_features = self.random.permutation(n_features)[
            max(1, round(self.settings.feature_share * n_features)) :
        ]
        self.row_salt = np.uint32(self.random.integers(2**32) | 1)

    def _finish_tree(self) -> None:
        """Propagate each unsplit node's value to the leaf that its rows reach."""
        values = self.trees.value[self.n_finished]
        for node in np.flatnonzero(self.trees.threshold[self.n_finished] == MAX_BINS):
            values[2 * node] = values[node]
        self.n_finished += 1
        self._begin_tree()

    def _best_splits(self, cumulative: np.ndarray, whole: np.ndarray) -> Arrays:
        """Find each node's best split from cumulative histograms, as (feature, last bin of the left child, gain)."""
        scores = self._merit(cumulative) + self._merit(
            whole[:, None, None] - cumulative
        )
        scores[:, self.unused_features] = -np.inf
        scores = scores.reshape(len(whole), -1)
        gains = scores.max(axis=1) - np.maximum(self._merit(whole), 0)
        return *np.divmod(scores.argmax(axis=1), self.settings.n_bins), gains

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        """Return the gradient sum after L1 soft-thresholding."""
        l1 = self.settings.l1
        return sums.real - sums.real.clip(-l1, l1) if l1 else sums.real

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the structure score: twice the reduction in regularised loss at the optimal leaf value."""
        score = np.square(self._pull(sums))
        score /= sums.imag + max(self.settings.l2, 1e-9)
        score[sums.imag < self.settings.min_leaf_weight] = -np.inf
        return score

    def _value(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf value after shrinkage, rounded to a multiple of 2^-16 so float32 sums are exact."""
        leaf_value = (
            -self.settings.learning_rate
            * self._pull(sums)
            / (sums.imag + max(self.settings.l2, 1e-9))
        )
        return np.rint(leaf_value * 2**16) / 2**16


def _take_pending_trees(growers: list[_Grower]) -> dict[int, Trees]:
    return {grower.slot: grower.take_unstored() for grower in growers}


def _gradient_histograms(
    requests: list[_HistogramRequest],
    bins: np.ndarray,
    labels: np.ndarray,
    keys: np.ndarray,
    stored: dict[int, np.ndarray],
) -> Arrays:
    """Sum one block's gradients and hessians by node, feature and bin for each request."""
    histograms, sums = Histograms(bins), []
    for request in requests:
        node_indices = get_node_indices(
            bins, *request.splits, int(request.nodes[0]).bit_length() - 1
        )
        if request.row_share < 1:
            node_indices *= keys * request.row_salt <= int(
                request.row_share * np.iinfo(np.uint32).max
            )
        node_rows = [
            np.flatnonzero(node_indices == node) for node in request.nodes.tolist()
        ]
        rows = (
            slice(None) if len(node_rows[0]) == len(bins) else np.concatenate(node_rows)
        )
        cached_log_odds = (
            stored[request.slot] if request.slot in stored else np.zeros(len(bins))
        )
        log_odds = cached_log_odds[rows].astype(
            float
        ) + request.unstored.binned_log_odds(bins, rows)
        node_derivatives = np.split(
            _derivatives(request, log_odds, labels[rows]),
            np.cumsum([*map(len, node_rows)])[:-1],
        )
        sums.append(
            np.array(
                [
                    histograms.of(*node, request.n_bins)
                    for node in zip(node_rows, node_derivatives)
                ]
            )
        )
    return tuple(sums)


def _derivatives(
    request: _HistogramRequest, log_odds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    probability = 1 / (1 + np.exp(-request.start - log_odds))
    weights = (request.class_weights * _GRADIENT_SCALE).take(labels)
    derivatives = np.empty(len(labels), complex)
    derivatives.real = np.rint(weights * (probability - labels)) * (1 / _GRADIENT_SCALE)
    derivatives.imag = np.rint(weights * probability * (1 - probability)) * (
        1 / _GRADIENT_SCALE
    )
    return derivatives


def _add_trees(
    finished: dict[int, Trees],
    bins: np.ndarray,
    labels: np.ndarray,
    keys: np.ndarray,
    stored: dict[int, np.ndarray],
) -> Arrays:
    log_odds = {slot: np.zeros(len(bins), np.float32) for slot in finished}
    for slot, trees in finished.items():
        log_odds[slot] += stored.get(slot, 0) + trees.binned_log_odds(bins, slice(None))
    return bins, labels, keys, log_odds


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash row ids to uniform keys. Multiplying a key by a tree's random odd salt gives the row's sampling value."""
    return pd.util.hash_array(ids).astype(np.uint32)
