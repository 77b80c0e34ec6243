"""Outlier detection with an isolation forest (Liu, Ting and Zhou, 2008)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.functions.arrays import lookup_by_trial
from fungo.operators.batches import compute_by_trial, fit_on_sample
from fungo.operators.examples import Examples
from fungo.operators.lookup import join_lookup
from fungo.operators.ordering import rank_rows
from fungo.operators.splits import ceil_percent
from fungo.operators.trees import sum_leaf_values
from fungo.sources.workspace import materialize

N_TREES = 100
ROWS_PER_TREE = 256
MAX_DEPTH = 8

_SCORE_BINS = 2_000
_OUTLIER_FLAG_BYTES = 32


class Forest(NamedTuple):
    """An isolation forest stored as complete binary trees, one per array row, with a path length for each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(cls, sample: np.ndarray, rng: np.random.Generator) -> "Forest":
        """Fit all trees together, level by level, each on its own random subsample of ``sample``."""
        subsample_size = min(ROWS_PER_TREE, len(sample))
        points = sample[
            np.concatenate(
                [
                    rng.choice(len(sample), subsample_size, replace=False)
                    for _ in range(N_TREES)
                ]
            )
        ]
        tree = np.repeat(np.arange(N_TREES), subsample_size)
        node = np.ones(len(points), int)
        depths = np.zeros(len(points))
        # A node that cannot be split keeps an infinite threshold, which routes all its rows to the left child.
        feature = np.zeros((N_TREES, 2**MAX_DEPTH), int)
        threshold = np.full((N_TREES, 2**MAX_DEPTH), np.inf)
        for _ in range(MAX_DEPTH):
            order = np.argsort(tree * 2**MAX_DEPTH + node, kind="stable")
            node_indices, starts = np.unique(
                (tree * 2**MAX_DEPTH + node)[order], return_index=True
            )
            low, high = (
                ufunc.reduceat(points[order], starts)
                for ufunc in (np.minimum, np.maximum)
            )
            split_features = np.where(high > low, rng.random(low.shape), -1).argmax(
                axis=1
            )
            low, high = (
                bounds[np.arange(len(node_indices)), split_features]
                for bounds in (low, high)
            )
            feature.flat[node_indices] = split_features
            threshold.flat[node_indices] = np.where(
                high > low, rng.uniform(low, high), np.inf
            )
            depths += np.isfinite(threshold[tree, node])
            node = 2 * node + (
                points[np.arange(len(points)), feature[tree, node]]
                > threshold[tree, node]
            )

        leaf = tree * 2 ** (MAX_DEPTH + 1) + node
        path_length = np.zeros((N_TREES, 2 ** (MAX_DEPTH + 1)))
        path_length.flat[leaf] = depths + _average_path_length(np.bincount(leaf)[leaf])
        return cls(
            feature,
            threshold,
            path_length,
            max(float(_average_path_length(np.array(subsample_size))), 1.0),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1; shorter paths give higher scores."""
        mean_path_length = (
            sum_leaf_values(points, self.feature, self.threshold, self.path_length)
            / N_TREES
        )
        return np.exp2(-mean_path_length / self.usual_length)


def flag_outliers(examples: Examples, percent: int, seed: int) -> DataFrame:
    """Add ``anomaly_score`` and flag each trial's top ``percent`` (rounded up) as ``is_outlier``; lower IDs win ties."""
    return _score_and_flag(examples, percent, seed, examples.rows.columns)


def without_outliers(examples: Examples, percent: int, seed: int) -> Examples:
    """Remove outliers. Features are not materialized, so rows shared between trials are not duplicated."""
    outliers = materialize(
        _score_and_flag(examples, percent, seed, ["trial", "id", "label"]).where(
            "is_outlier"
        )
    )
    outlier_counts = {
        (trial, label): n
        for trial, label, n in outliers.groupBy("trial", "label").count().collect()
    }
    inlier_counts = {
        trial: tuple(
            size - outlier_counts.get((trial, label), 0)
            for label, size in enumerate(sizes)
        )
        for trial, sizes in examples.class_counts.items()
    }
    outlier_flags = outliers.select("trial", "id", "is_outlier")
    flagged_df = join_lookup(
        examples.rows,
        outlier_flags,
        ["trial", "id"],
        _OUTLIER_FLAG_BYTES * sum(outlier_counts.values()),
    )
    inliers = flagged_df.where("is_outlier IS NULL").drop("is_outlier")
    return Examples(
        inliers,
        examples.width,
        {trial: sizes for trial, sizes in inlier_counts.items() if any(sizes)},
    )


def _score_and_flag(
    examples: Examples, percent: int, seed: int, columns: list[str]
) -> DataFrame:
    forests = fit_on_sample(
        examples,
        N_TREES * ROWS_PER_TREE,
        seed,
        lambda trial, sample, _: Forest.grow(
            sample, np.random.default_rng([seed, trial])
        ),
    )
    # Safe to broadcast: each forest is about 800 kB regardless of data size.
    broadcast_forests = examples.rows.sparkSession.sparkContext.broadcast(forests)
    anomaly_score = compute_by_trial(
        examples.rows,
        lambda trial, points: broadcast_forests.value[trial].score(points),
    )
    scored_df = materialize(
        examples.rows.select(*columns, anomaly_score.alias("anomaly_score"))
    )
    broadcast_forests.destroy()
    outlier_counts = {
        trial: ceil_percent(size, percent) for trial, size in examples.sizes.items()
    }
    cutoffs = _find_outlier_cutoffs(
        scored_df.select("trial", "id", "anomaly_score"), outlier_counts
    )
    cutoff_score = lookup_by_trial(
        {row.trial: row.anomaly_score for row in cutoffs}, "double"
    )
    cutoff_id = lookup_by_trial({row.trial: row.id for row in cutoffs}, "bigint")
    score = F.col("anomaly_score")
    is_outlier = (score > cutoff_score) | (
        (score == cutoff_score) & (F.col("id") <= cutoff_id)
    )
    return scored_df.withColumn("is_outlier", is_outlier.eqNullSafe(True))


def _find_outlier_cutoffs(scored_df: DataFrame, outlier_counts: dict[int, int]) -> list:
    """Return each trial's lowest-scoring outlier. A histogram locates its bin, so lower bins need no sorting."""
    binned_df = scored_df.withColumn(
        "bin", F.floor(F.col("anomaly_score") * _SCORE_BINS)
    )
    remaining, cutoff_bins = dict(outlier_counts), {}
    for trial, bin_index, n_rows in sorted(
        binned_df.groupBy("trial", "bin").count().collect(), reverse=True
    ):
        if remaining[trial] > 0:
            remaining[trial] -= n_rows
            cutoff_bins[trial] = bin_index
    candidates = binned_df.where(F.col("bin") >= lookup_by_trial(cutoff_bins, "bigint"))
    ranked_df = rank_rows(
        candidates, ["trial"], [F.desc("anomaly_score"), "id"], "place"
    )
    return ranked_df.where(
        F.col("place") == lookup_by_trial(outlier_counts, "bigint")
    ).collect()


def _average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n_clipped = np.maximum(n_rows, 3)
    return np.where(
        n_rows > 2,
        2 * (np.log(n_clipped - 1) + np.euler_gamma) - 2 * (n_clipped - 1) / n_clipped,
        n_rows - 1,
    )
