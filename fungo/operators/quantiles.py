"""Exact distributed quantiles over multiple columns.

Spark's ``percentile`` gathers all distinct values of a column in a single task. This module counts and
ranks them in distributed jobs and collects only the values at the target ranks.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.operators.examples import FULL_TRIAL, explode_features, assemble_features
from fungo.operators.ordering import running_totals


def feature_quantiles(
    df: DataFrame, n_features: int, levels: Sequence[float]
) -> dict[int, np.ndarray]:
    """Compute each trial's interpolated quantiles as a (level, feature) array, with NaN for all-null features."""
    counts = (
        explode_features(df, ["trial"])
        .groupBy("trial", "position", "value")
        .agg(F.count("*").alias("n"))
    )
    # A value spans the 0-based ranks from n_so_far - n to n_so_far - 1; keep values within 1 of a target rank.
    rank_filter = " OR ".join(
        f"{level}D * (n_total - 1) BETWEEN n_so_far - n - 1 AND n_so_far"
        for level in levels
    )
    candidates = defaultdict(list)
    for row in (
        running_totals(counts, ["trial", "position"], ["value"], ["n"])
        .where(rank_filter)
        .collect()
    ):
        candidates[row.trial, row.position, row.n_total].append(
            (row.n_so_far, row.value)
        )

    quantiles = defaultdict(lambda: np.full((len(levels), n_features), np.nan))
    for (trial, position, n_values), values in candidates.items():
        quantiles[trial][:, position] = [
            _interpolate(sorted(values), level * (n_values - 1)) for level in levels
        ]
    return dict(quantiles)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each numeric column, omitting all-null columns."""
    quantiles = feature_quantiles(assemble_features(df, columns), len(columns), [0.5])
    medians = quantiles[FULL_TRIAL][0].tolist() if quantiles else []
    return {
        name: median for name, median in zip(columns, medians) if not math.isnan(median)
    }


def _interpolate(values: list[tuple[int, float]], rank: float) -> float:
    low, high = (
        next(value for cum_count, value in values if cum_count > index)
        for index in (math.floor(rank), math.ceil(rank))
    )
    fraction = rank % 1
    return low if low == high else low * (1 - fraction) + high * fraction
