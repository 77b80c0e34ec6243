"""The schema shared by feature engineering and model training.

An example has an ``id``, a binary ``label``, a ``features`` array and a ``trial``. A trial is one independent
training set, such as the training portion of one cross-validation fold. Every step fits all trials of a table
in the same Spark jobs, so the job count does not grow with the number of folds.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.functions.arrays import columns_to_array, lookup_by_trial
from fungo.sources.workspace import materialize, temporary_table

# The trial that trains on all training rows; folds are numbered from 1.
FULL_TRIAL = 0
EXAMPLE_COLUMNS = ["trial", "id", "label", "features"]

Weighting = Literal["equal", "balanced", "ratio"]

_MIN_SHARD_ROWS = 8_000
_MAX_SHARD_BYTES = 128 * 2**20


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace ``feature_cols`` with a ``features`` array and assign all rows to ``FULL_TRIAL``."""
    return df.withColumns(
        {"trial": F.lit(FULL_TRIAL), "features": columns_to_array(feature_cols)}
    ).drop(*feature_cols)


def explode_features(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode ``features`` into one row per non-null ``value``, with its ``position``."""
    # With a non-outer explode, Catalyst infers a filter on the whole array, and deriving constraints from that
    # filter takes time exponential in the number of computed features.
    return df.selectExpr(
        *group_cols, "posexplode_outer(features) AS (position, value)"
    ).where("value IS NOT NULL")


@dataclass(frozen=True)
class Examples:
    """Training rows with per-trial class counts. IDs are unique within a trial.

    ``shares_rows`` indicates that all trials are read from one materialized copy of the rows, with no recomputation.
    """

    rows: DataFrame
    width: int
    class_counts: dict[int, tuple[int, int]]
    shares_rows: bool = False
    is_stored_by_trial: bool = False

    @classmethod
    def count(cls, df: DataFrame, n_features: int) -> "Examples":
        counts = (
            df.groupBy("trial")
            .agg(F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)"))
            .collect()
        )
        return cls(
            df.select(*EXAMPLE_COLUMNS),
            n_features,
            {trial: (n0, n1) for trial, n0, n1 in sorted(counts)},
        )

    @property
    def sizes(self) -> dict[int, int]:
        return {trial: sum(counts) for trial, counts in self.class_counts.items()}

    @property
    def shards(self) -> int:
        """Partitions per trial for iterative jobs. Depends only on the data, so seeded runs match across clusters."""
        max_trial_size = max(self.sizes.values(), default=0)
        target_shards = math.sqrt(
            max_trial_size / _MIN_SHARD_ROWS / max(len(self.class_counts), 1)
        )
        return math.ceil(
            max(1, target_shards, max_trial_size * self.width * 8 / _MAX_SHARD_BYTES)
        )

    def stored(self) -> "Examples":
        """Return a materialized copy to avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    @contextmanager
    def stored_by_trial(self) -> Iterator["Examples"]:
        """Temporarily materialize the examples if needed, so each trial can be read without computing the others."""
        if self.is_stored_by_trial or len(self.class_counts) <= 1:
            yield self
            return
        with temporary_table(self.rows.sortWithinPartitions("trial")) as df:
            yield replace(self, rows=df, is_stored_by_trial=True)

    def only(self, trials: Collection[int]) -> "Examples":
        counts = {
            trial: sizes
            for trial, sizes in self.class_counts.items()
            if trial in trials
        }
        return replace(
            self,
            rows=self.rows.where(F.col("trial").isin(list(trials))),
            class_counts=counts,
        )

    def of_class(self, labels: Mapping[int, int]) -> "Examples":
        """Filter each trial to the class given in ``labels``, dropping trials that are not listed."""
        counts = {
            t: (0, n1) if labels[t] else (n0, 0)
            for t, (n0, n1) in self.class_counts.items()
            if t in labels
        }
        df = self.rows.where(F.col("label") == lookup_by_trial(labels, "int"))
        return replace(
            self,
            rows=df,
            class_counts={
                trial: sizes for trial, sizes in counts.items() if any(sizes)
            },
        )

    def mapped(self, features: Column, n_features: int | None = None) -> "Examples":
        """Return a copy with the ``features`` column replaced."""
        return Examples(
            self.rows.withColumn("features", features),
            n_features or self.width,
            self.class_counts,
        )

    def class_weights(self, weighting: Weighting) -> dict[int, tuple[float, float]]:
        """Return per-trial class weights: uniform, balanced, or positives scaled by the negative-to-positive ratio."""
        self.require_both_classes()
        strategies = {
            "equal": lambda n0, n1: (1.0, 1.0),
            "balanced": lambda n0, n1: ((n0 + n1) / (2 * n0), (n0 + n1) / (2 * n1)),
            "ratio": lambda n0, n1: (1.0, n0 / n1),
        }
        return {
            trial: strategies[weighting](*counts)
            for trial, counts in self.class_counts.items()
        }

    def require_both_classes(self) -> None:
        if not self.class_counts or any(
            0 in counts for counts in self.class_counts.values()
        ):
            raise DataError(
                f"Training needs rows of both classes; the counts per trial are {self.class_counts}."
            )
