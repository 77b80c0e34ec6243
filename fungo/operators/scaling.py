"""Feature imputation and scaling, fitted on the training rows."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.functions.arrays import lookup_by_trial
from fungo.operators.examples import FULL_TRIAL, Examples, explode_features
from fungo.operators.quantiles import feature_quantiles


class Moments(NamedTuple):
    """Non-null count, mean and population variance of each feature."""

    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    def filled_up(self, n_rows: int, fill_values: np.ndarray) -> "Moments":
        """Return the moments of all ``n_rows`` rows after imputing nulls with ``fill_values``."""
        non_null_ratio = self.count / n_rows
        offset = self.mean - fill_values
        variance = non_null_ratio * (self.variance + (1 - non_null_ratio) * offset**2)
        return Moments(
            np.full(len(fill_values), n_rows),
            fill_values + non_null_ratio * offset,
            variance,
        )


def feature_moments(examples: Examples, group_cols: list[str]) -> dict[tuple, Moments]:
    """Collect feature moments for a small number of groups. Moments of constant features are exact."""
    moments_df = (
        explode_features(examples.rows, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.count("*"),
            F.expr("if(min(value) = max(value), min(value), avg(value))"),
            F.expr("if(min(value) = max(value), 0D, var_pop(value))"),
        )
    )
    moments_by_group = defaultdict(lambda: Moments(*np.zeros((3, examples.width))))
    for *key, position, count, mean, variance in moments_df.collect():
        for array, value in zip(moments_by_group[tuple(key)], (count, mean, variance)):
            array[position] = value
    return moments_by_group


def impute_medians(medians: dict[int, np.ndarray]) -> Column:
    """Replace each null feature value with that feature's median for the trial."""
    return F.zip_with(
        "features",
        lookup_by_trial(medians),
        lambda value, median: F.coalesce(value, median),
    )


@dataclass(frozen=True)
class Scaler:
    """Imputes, centres and scales features using per-trial, per-feature statistics."""

    fills: dict[int, np.ndarray]
    centres: dict[int, np.ndarray]
    spreads: dict[int, np.ndarray]

    @classmethod
    def standard(cls, examples: Examples, may_have_gaps: bool = True) -> "Scaler":
        """Fit a scaler that imputes the exact median, then standardizes to mean 0 and population variance 1.

        Medians are expensive, so the mean is used where nulls cannot occur: in every trial if the caller rules
        them out, and in the folds of null-free examples, since a fold only scores rows the other folds train on.
        """
        observed = feature_moments(examples, ["trial"])
        fills = {trial: observed[trial,].mean for trial in examples.sizes}
        if any(
            (observed[trial,].count < size).any()
            for trial, size in examples.sizes.items()
        ):
            fills = training_medians(examples)
        elif may_have_gaps and FULL_TRIAL in fills:
            fills |= training_medians(examples.only([FULL_TRIAL]))
        imputed = {
            trial: observed[trial,].filled_up(size, fills[trial])
            for trial, size in examples.sizes.items()
        }
        scales = {
            trial: _replace_zero_scales(np.sqrt(moments.variance))
            for trial, moments in imputed.items()
        }
        return cls(
            fills, {trial: moments.mean for trial, moments in imputed.items()}, scales
        )

    @classmethod
    def robust(cls, examples: Examples) -> "Scaler":
        """Fit a scaler using the exact median and interquartile range, so outliers do not dominate the scale."""
        raw_quartiles = feature_quantiles(
            examples.rows, examples.width, [0.25, 0.5, 0.75]
        )
        quartiles = {
            trial: np.nan_to_num(values) for trial, values in raw_quartiles.items()
        }
        medians = {trial: median for trial, (_, median, _) in quartiles.items()}
        return cls(
            medians,
            medians,
            {
                trial: _replace_zero_scales(q3 - q1)
                for trial, (q1, _, q3) in quartiles.items()
            },
        )

    def features(self) -> Column:
        """Return an expression for the imputed and scaled features."""
        params_by_trial = {
            trial: np.c_[self.fills[trial], self.centres[trial], self.spreads[trial]]
            for trial in self.centres
        }
        return F.zip_with(
            "features",
            lookup_by_trial(params_by_trial, "array<array<double>>"),
            lambda value, params: (F.coalesce(value, params[0]) - params[1])
            / params[2],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.features())

    def to_document(self) -> dict:
        return {
            name: values[FULL_TRIAL].tolist() for name, values in vars(self).items()
        }

    @classmethod
    def from_document(cls, document: dict) -> "Scaler":
        return cls(
            **{
                name: {FULL_TRIAL: np.array(values)}
                for name, values in document.items()
            }
        )


def training_medians(examples: Examples) -> dict[int, np.ndarray]:
    """Compute exact feature medians per trial, defaulting to 0 for all-null features."""
    medians = feature_quantiles(examples.rows, examples.width, [0.5])
    default = np.zeros((1, examples.width))
    return {
        trial: np.nan_to_num(medians.get(trial, default)[0])
        for trial in examples.class_counts
    }


def _replace_zero_scales(scales: np.ndarray) -> np.ndarray:
    return np.where(scales > 0, scales, 1.0)
