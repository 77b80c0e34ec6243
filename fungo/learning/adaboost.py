"""Discrete AdaBoost with decision stumps (Freund and Schapire, 1997), which MLlib does not provide.

Each boosting round takes one pass shared by all trials: tasks return weighted class histograms, and the best split is
chosen from their sum. Extra passes refine any bin that could contain a significantly better split. Sample weights are
recomputed from the fitted stumps, so they are never stored and the lineage does not grow. Passes read one-byte bin
indices, plus raw values only for features whose bins have been refined.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import array_sum, evaluate_once, lookup_by_trial
from fungo.functions.numeric import sigmoid
from fungo.learning.binning import MAX_BINS, fit_bins
from fungo.learning.blocks import Arrays, Blocks
from fungo.operators.examples import FULL_TRIAL, Examples


class Stump(NamedTuple):
    """Predicts ``low_class`` if the value at index ``feature`` is at most ``threshold``, otherwise ``high_class``."""

    feature: int
    threshold: float
    low_class: int
    high_class: int
    weighted_error: float
    vote: float


@dataclass(frozen=True)
class StumpEnsemble:
    """Fitted stumps for each trial, over ``width`` features. Log odds are twice the normalized sum of signed votes."""

    stumps: dict[int, list[Stump]]
    width: int

    def score(self, df: DataFrame) -> DataFrame:
        def signed_vote(features: Column, stump: Column) -> Column:
            feature, threshold, left_vote, right_vote = (stump[i] for i in range(4))
            return F.when(
                F.get(features, feature.cast("int")) <= threshold, left_vote
            ).otherwise(right_vote)

        stump_params = lookup_by_trial(
            {trial: _stump_votes(stumps) for trial, stumps in self.stumps.items()},
            "array<array<double>>",
        )
        votes = evaluate_once(
            "features",
            lambda x: F.transform(stump_params, lambda stump: signed_vote(x, stump)),
        )
        return df.withColumn("probability", sigmoid(2 * array_sum(votes)))

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total vote weight."""
        feature_importances = np.zeros(self.width)
        for feature, _, vote, _ in _stump_votes(self.stumps[FULL_TRIAL]):
            feature_importances[feature] += abs(vote)
        return feature_importances

    def save(self, model_dir: str) -> dict:
        return {
            "stumps": [stump._asdict() for stump in self.stumps[FULL_TRIAL]],
            "width": self.width,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, metadata: dict
    ) -> "StumpEnsemble":
        return cls(
            {FULL_TRIAL: [Stump(**stump) for stump in metadata["stumps"]]},
            metadata["width"],
        )


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost learner. Stops early after a stump with zero error, or before one that is no better than chance.

    Each stump's weighted Gini impurity is within ``tolerance`` of the optimum. ``n_bins`` only sets the resolution of
    the first pass.
    """

    n_stumps: int = 50
    learning_rate: float = 0.1
    n_bins: int = MAX_BINS
    tolerance: float = 0.01

    def fit(self, examples: Examples) -> StumpEnsemble:
        examples.require_both_classes()
        bins = fit_bins(examples, self.n_bins)

        def encode(
            trial: int, features: np.ndarray, labels: np.ndarray, _: np.ndarray
        ) -> Arrays:
            label_order = np.argsort(labels, kind="stable")
            values = np.ascontiguousarray(features[label_order].T)
            return (
                values,
                bins.value[trial].numbers(values.T).T,
                labels[label_order].astype(bool),
            )

        stumps = {trial: [] for trial in examples.class_counts}
        with Blocks(examples, encode) as blocks:
            bin_stats = blocks.total(_block_bin_stats, stumps, _merge_stats)
            # Each pending trial maps to the ranges to refine, or to None if it needs histograms for all bins.
            pending, ranges, refined_features = dict.fromkeys(stumps), {}, set()
            blocks.narrow(_select_feature_values, dict.fromkeys(stumps, ()))
            while pending:
                required_features = {
                    feature
                    for to_refine in pending.values()
                    if to_refine
                    for feature in to_refine.feature.tolist()
                }
                if not required_features <= refined_features:
                    refined_features |= required_features
                    blocks.narrow(
                        _select_feature_values,
                        dict.fromkeys(stumps, sorted(refined_features)),
                    )
                requests = {
                    trial: (
                        stumps[trial],
                        _threshold_bins(stumps[trial], bin_stats[trial][1]),
                        to_refine,
                    )
                    for trial, to_refine in pending.items()
                }
                for trial, stats in blocks.total(
                    _class_weight_histograms, requests, _merge_stats
                ).items():
                    if pending[trial] is None:
                        candidates = _Ranges.of(
                            np.arange(examples.width), stats[0], *bin_stats[trial][1:]
                        )
                    else:
                        candidates = ranges[trial].extended(
                            _Ranges.of(pending[trial].feature, *stats)
                        )
                    stump, refine_mask = self._best_stump(
                        candidates, bins.value[trial].noise
                    )
                    if refine_mask.any():
                        pending[trial], ranges[trial] = candidates.where(
                            refine_mask
                        ), candidates.where(~refine_mask)
                        continue
                    pending[trial] = None
                    stumps[trial] += [stump] if stump else []
                    if (
                        stump is None
                        or stump.weighted_error == 0
                        or len(stumps[trial]) == self.n_stumps
                    ):
                        del pending[trial]
        return StumpEnsemble(stumps, examples.width)

    def _best_stump(
        self, ranges: "_Ranges", min_gap: np.ndarray
    ) -> tuple[Stump | None, np.ndarray]:
        """Return the best stump that splits between ranges, and a mask of ranges that could contain a better split.

        The stump is None if no split is better than chance.
        """
        weights_by_feature = np.split(
            ranges.weights, np.flatnonzero(np.diff(ranges.feature)) + 1
        )
        left = np.concatenate(
            [weights.cumsum(axis=0) for weights in weights_by_feature]
        )
        right = (
            left[np.searchsorted(ranges.feature, ranges.feature, "right") - 1] - left
        )
        gaps = np.where(
            np.diff(ranges.feature, append=-1) == 0,
            np.roll(ranges.least, -1) - ranges.most,
            0,
        )
        impurity = np.where(
            gaps > min_gap[ranges.feature], _gini(left) + _gini(right), np.inf
        )
        best = impurity.argmin()

        # Impurity is concave, so perfectly separating a range's two classes gives a lower bound for splits within it.
        lower_bounds = [
            _gini(left - delta) + _gini(right + delta)
            for delta in ranges.weights * np.eye(2)[:, None]
        ]
        is_splittable = ranges.most - ranges.least > min_gap[ranges.feature]
        refine_mask = is_splittable & (
            np.minimum(*lower_bounds) * (1 + self.tolerance) < impurity[best]
        )
        left, right = left[best], right[best]
        error = float((left.min() + right.min()) / (left.sum() + right.sum()))
        if np.isinf(impurity[best]) or error >= 0.5:
            return None, refine_mask
        vote = self.learning_rate * math.log((1 - error) / error) if error > 0 else 1.0
        threshold = float(ranges.most[best] + gaps[best] / 2)
        return (
            Stump(
                int(ranges.feature[best]),
                threshold,
                int(left.argmax()),
                int(right.argmax()),
                error,
                vote,
            ),
            refine_mask,
        )


class _Ranges(NamedTuple):
    """Disjoint value ranges with per-class weights, sorted by feature and value."""

    feature: np.ndarray
    weights: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        weights: np.ndarray,
        bin_mins: np.ndarray,
        bin_maxes: np.ndarray,
    ) -> "_Ranges":
        """Build ranges from one row of bins per feature, dropping empty bins."""
        bins = cls(
            np.repeat(features, MAX_BINS),
            weights.reshape(-1, 2),
            bin_mins.ravel(),
            bin_maxes.ravel(),
        )
        return bins.where(bins.least <= bins.most)

    def where(self, indexer: np.ndarray) -> "_Ranges":
        return _Ranges(*(column[indexer] for column in self))

    def extended(self, other: "_Ranges") -> "_Ranges":
        combined = _Ranges(*map(np.concatenate, zip(self, other)))
        return combined.where(np.lexsort((combined.least, combined.feature)))


def _stump_votes(stumps: list[Stump]) -> list[tuple[int, float, float, float]]:
    """Return each stump's feature, threshold, and normalized left and right votes. Votes for class 0 are negative."""
    total_vote = sum(stump.vote for stump in stumps)
    return [
        (
            feature,
            threshold,
            (2 * low_class - 1) * vote / total_vote,
            (2 * high_class - 1) * vote / total_vote,
        )
        for feature, threshold, low_class, high_class, _, vote in stumps
    ]


def _gini(weights: np.ndarray) -> np.ndarray:
    return weights.prod(axis=1) / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


def _threshold_bins(stumps: list[Stump], bin_mins: np.ndarray) -> list[int]:
    return [
        int(np.flatnonzero(bin_mins[stump.feature] <= stump.threshold)[-1])
        for stump in stumps
    ]


def _select_feature_values(
    features: Sequence[int], values: np.ndarray, bins: np.ndarray, labels: np.ndarray
) -> Arrays:
    return {feature: values[feature] for feature in features}, bins, labels


def _class_weight_histograms(
    request: tuple[list[Stump], list[int], _Ranges | None],
    values: dict[int, np.ndarray],
    bins: np.ndarray,
    labels: np.ndarray,
) -> Arrays:
    """Sum sample weights by bin and class for every feature.

    If the request has ranges to refine, return the weights, minimums and maximums of their equal-width sub-bins instead.
    """
    stumps, threshold_bins, to_refine = request
    log_weights = np.zeros(len(labels))
    for (feature, threshold, low_class, high_class, _, vote), threshold_bin in zip(
        stumps, threshold_bins
    ):
        # A threshold can only fall inside a bin if its feature has been refined.
        is_left = (
            values[feature] <= threshold
            if feature in values
            else bins[feature] <= threshold_bin
        )
        predicted = (
            bool(low_class) if low_class == high_class else is_left == bool(low_class)
        )
        log_weights += vote * (predicted != labels)
    weights = np.exp(log_weights)
    if to_refine is None:
        first_positive = labels.searchsorted(True)
        class_slices = slice(first_positive), slice(first_positive, None)
        by_class = [
            [np.bincount(bin_ids[rows], weights[rows], MAX_BINS) for bin_ids in bins]
            for rows in class_slices
        ]
        return (np.stack(by_class, axis=-1),)
    stats = []
    for feature, range_min, range_max in zip(
        to_refine.feature, to_refine.least, to_refine.most
    ):
        rows = np.flatnonzero(
            (values[feature] >= range_min) & (values[feature] <= range_max)
        )
        sub_bins = (
            (values[feature][rows] - range_min)
            / (range_max - range_min)
            * (MAX_BINS - 1)
        ).astype(np.uint8)
        stats.append(
            (
                _histogram(sub_bins, labels[rows], weights[rows]),
                *_min_max_by_bin(sub_bins, values[feature][rows]),
            )
        )
    return tuple(map(np.array, zip(*stats)))


def _histogram(
    numbers: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.bincount(2 * numbers.astype(np.intp) + labels, weights, 2 * MAX_BINS)


def _min_max_by_bin(numbers: np.ndarray, values: np.ndarray) -> Arrays:
    bin_mins = np.full(MAX_BINS, np.inf)
    bin_maxes = np.full(MAX_BINS, -np.inf)
    np.minimum.at(bin_mins, numbers, values)
    np.maximum.at(bin_maxes, numbers, values)
    return bin_mins, bin_maxes


def _block_bin_stats(
    _: object, values: np.ndarray, bins: np.ndarray, labels: np.ndarray
) -> Arrays:
    return np.array(len(labels)), *map(
        np.array, zip(*map(_min_max_by_bin, bins, values))
    )


def _merge_stats(one: Arrays, other: Arrays) -> Arrays:
    """Merge two partial aggregates of the form ``(sums,)`` or ``(sums, minimums, maximums)``."""
    return tuple(
        combine(a, b)
        for combine, a, b in zip((np.add, np.minimum, np.maximum), one, other)
    )
