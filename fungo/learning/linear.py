"""Regularised logistic regression and ridge classification, fitted with Newton's method.

With a few dozen features, the full Hessian can be computed in one pass over the data. Newton's method then
converges in under ten passes for all trials together, whereas quasi-Newton solvers need hundreds per trial on
these highly collinear features.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.functions.arrays import nested_literal, dot, lookup_by_trial
from fungo.functions.numeric import sigmoid
from fungo.learning.blocks import Arrays, Blocks, UncachedBlocks
from fungo.operators.examples import FULL_TRIAL, Examples, Weighting

_MAX_PASSES = 60
_RELATIVE_GAIN = 1e-8
_MAX_LASSO_STEPS = 5_000


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight vector per trial: the feature coefficients followed by the intercept."""

    weights: dict[int, np.ndarray]

    def decision_value(self) -> Column:
        coefficients = lookup_by_trial(
            {trial: weights[:-1] for trial, weights in self.weights.items()}
        )
        intercept = lookup_by_trial(
            {trial: weights[-1] for trial, weights in self.weights.items()}, "double"
        )
        return dot(F.col("features"), coefficients) + intercept

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("probability", sigmoid(self.decision_value()))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Decompose the full trial's log odds into ``baseline`` and per-feature ``contributions`` columns."""
        *coefficients, intercept = self.weights[FULL_TRIAL].tolist()
        terms = F.zip_with(
            "features",
            nested_literal(coefficients, "array<double>"),
            lambda value, weight: value * weight,
        )
        return rows.withColumns({"baseline": F.lit(intercept), "contributions": terms})

    def importances(self) -> np.ndarray:
        return np.abs(self.weights[FULL_TRIAL][:-1])

    def save(self, folder: str) -> dict:
        return {"weights": self.weights[FULL_TRIAL].tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> "LinearModel":
        return cls({FULL_TRIAL: np.array(document["weights"], float)})


@dataclass(frozen=True)
class _RidgePenalty:
    strength: float

    def value(self, weights: np.ndarray) -> float:
        return self.strength * weights[:-1] @ weights[:-1] / 2

    def best_weights(
        self, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Minimise the penalty plus the quadratic approximation of the loss at ``weights``."""
        strengths = np.append(np.full(len(weights) - 1, self.strength), 0)
        return weights - np.linalg.solve(
            hessian + np.diag(strengths), gradient + strengths * weights
        )


@dataclass(frozen=True)
class _LassoPenalty:
    strength: float

    def value(self, weights: np.ndarray) -> float:
        return self.strength * np.abs(weights[:-1]).sum()

    def best_weights(
        self, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Minimise the L1-penalised quadratic approximation using FISTA with restarts (Beck and Teboulle, 2009)."""
        step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
        thresholds = np.append(np.full(len(weights) - 1, step_size * self.strength), 0)
        iteration_matrix = np.eye(len(weights)) - step_size * hessian
        offset = step_size * (hessian @ weights - gradient)
        current = weights
        lookahead = weights
        momentum_steps = 0
        for _ in range(_MAX_LASSO_STEPS):
            unthresholded = iteration_matrix @ lookahead + offset
            updated = unthresholded - np.minimum(
                np.maximum(unthresholded, -thresholds), thresholds
            )
            proximal_step = updated - lookahead
            delta = updated - current
            momentum_steps = momentum_steps + 1 if proximal_step @ delta > 0 else 0
            current = updated
            lookahead = updated + momentum_steps / (momentum_steps + 3) * delta
            if proximal_step @ proximal_step < 1e-22:
                break
        return current


class _LinearLearner(ABC):
    weighting: Weighting

    @abstractmethod
    def losses(self, decision: np.ndarray, signed_labels: np.ndarray) -> Arrays:
        """Return per-row losses for +1/-1 labels, and their first and second derivatives with respect to ``decision``."""

    @abstractmethod
    def regulariser(self) -> _RidgePenalty | _LassoPenalty:
        """Return the penalty added to the weighted sum of losses."""

    def fit(self, examples: Examples) -> LinearModel:
        return self.fit_together([self], examples)[0]

    @staticmethod
    def fit_together(
        learners: Sequence["_LinearLearner"], examples: Examples
    ) -> list[LinearModel]:
        """Fit several linear models in shared passes, with the same results as fitting each separately."""
        solvers = {
            trial: [_NewtonSolver(learner, examples, trial) for learner in learners]
            for trial in examples.class_weights("equal")
        }

        def encode(
            _: int, features: np.ndarray, labels: np.ndarray, __: np.ndarray
        ) -> Arrays:
            return np.c_[features, np.ones(len(labels))], labels

        with (
            UncachedBlocks(examples, encode)
            if examples.shares_rows
            else Blocks(examples, encode, len(learners))
        ) as blocks:
            for _ in range(_MAX_PASSES):
                active = {
                    trial: [solver for solver in group if not solver.is_done]
                    for trial, group in solvers.items()
                }
                if not any(active.values()):
                    break
                for trial, sums in blocks.total(_derivatives, active).items():
                    for solver, *derivatives in zip(active[trial], *sums):
                        solver.step(*derivatives)
            else:
                raise DataError(
                    f"A linear model had not converged after {_MAX_PASSES} passes."
                )
        return [
            LinearModel(
                {trial: group[slot].accepted for trial, group in solvers.items()}
            )
            for slot in range(len(learners))
        ]


@dataclass(frozen=True)
class Logistic(_LinearLearner):
    """Minimises ``c`` times the weighted log loss, plus the coefficients' L1 norm or half their squared L2 norm."""

    c: float = 1.0
    penalty: Literal["l2", "l1"] = "l2"
    weighting: Weighting = "balanced"

    def losses(self, decision: np.ndarray, signed_labels: np.ndarray) -> Arrays:
        loss = np.logaddexp(0, -signed_labels * decision)
        error_probability = -np.expm1(-loss)
        return (
            loss,
            -signed_labels * error_probability,
            error_probability * (1 - error_probability),
        )

    def regulariser(self) -> _RidgePenalty | _LassoPenalty:
        return (
            _LassoPenalty(1 / self.c)
            if self.penalty == "l1"
            else _RidgePenalty(1 / self.c)
        )


@dataclass(frozen=True)
class Ridge(_LinearLearner):
    """Minimises the weighted squared error on +1/-1 labels, plus ``alpha`` times the coefficients' squared L2 norm.

    The output probability is just the sigmoid of the decision value: suitable for ranking, but not calibrated.
    """

    alpha: float = 1.0
    weighting: Weighting = "balanced"

    def losses(self, decision: np.ndarray, signed_labels: np.ndarray) -> Arrays:
        return (
            (decision - signed_labels) ** 2 / 2,
            decision - signed_labels,
            np.ones_like(decision),
        )

    def regulariser(self) -> _RidgePenalty:
        return _RidgePenalty(self.alpha)


class _NewtonSolver:
    """Newton solver for one model in one trial. Backtracks by halving any step that increases the objective."""

    def __init__(self, learner: _LinearLearner, examples: Examples, trial: int):
        self.learner = learner
        self.class_weights = np.array(examples.class_weights(learner.weighting)[trial])
        self.proposal = self.accepted = np.zeros(examples.width + 1)
        self.lowest, self.is_done = np.inf, False

    def measure(self, design: np.ndarray, labels: np.ndarray) -> Arrays:
        """Compute one block's contribution to the loss, gradient and Hessian at the proposed weights."""
        row_weights = self.class_weights.take(labels)
        loss, grad, hess = self.learner.losses(design @ self.proposal, 2.0 * labels - 1)
        return (
            row_weights @ loss,
            (row_weights * grad) @ design,
            (design.T * (row_weights * hess)) @ design,
        )

    def step(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        penalty = self.learner.regulariser()
        weights = self.proposal
        objective = loss + penalty.value(weights)
        if objective > self.lowest:
            self.proposal = (weights + self.accepted) / 2
            return
        self.proposal = penalty.best_weights(weights, gradient, hessian)
        delta = self.proposal - weights
        predicted_gain = (
            penalty.value(weights)
            - penalty.value(self.proposal)
            - (gradient + hessian @ delta / 2) @ delta
        )
        self.is_done = predicted_gain <= _RELATIVE_GAIN * objective
        self.accepted, self.lowest = (
            self.proposal if self.is_done else weights
        ), objective


def _derivatives(
    solvers: list[_NewtonSolver], design: np.ndarray, labels: np.ndarray
) -> Arrays:
    """Return one block's losses, gradients and Hessians, each stacked by solver."""
    return tuple(
        map(np.array, zip(*(solver.measure(design, labels) for solver in solvers)))
    )
