"""A small fully connected ReLU network, trained with full-batch Adam (Kingma and Ba, 2015).

MLlib's perceptron takes an unpredictable number of passes per iteration and scans each fold separately. Here each
step is exactly one pass for all trials, and the same pass computes the loss used for early stopping.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fungo.functions.numeric import sigmoid
from fungo.learning.blocks import Arrays, Blocks
from fungo.operators.batches import compute_by_trial
from fungo.operators.examples import FULL_TRIAL, Examples

# One weight matrix per layer, with the biases in the last row.
Layers = list[np.ndarray]


@dataclass(frozen=True)
class NetworkModel:
    layers: dict[int, Layers]

    def score(self, rows: DataFrame) -> DataFrame:
        def predict_log_odds(trial: int, features: np.ndarray) -> np.ndarray:
            # Round off floating-point noise: matrix products vary slightly with a row's position in its batch.
            return _activations(self.layers[trial], features)[-1][:, 0].round(9)

        return rows.withColumn(
            "probability", sigmoid(compute_by_trial(rows, predict_log_odds))
        )

    def importances(self) -> None:
        return None

    def save(self, folder: str) -> dict:
        return {"layers": [layer.tolist() for layer in self.layers[FULL_TRIAL]]}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> "NetworkModel":
        return cls({FULL_TRIAL: [np.array(layer) for layer in document["layers"]]})


@dataclass(frozen=True)
class NeuralNetwork:
    """Multilayer perceptron trained with log loss for at most ``max_passes`` epochs.

    A fraction of the rows is held out for validation. Training stops when validation loss has not improved for
    ``patience`` epochs, and the best weights are kept. If the validation set is empty, training loss is used instead.
    """

    hidden_layers: tuple[int, ...] = (64, 32)
    max_passes: int = 200
    patience: int = 10
    learning_rate: float = 0.01
    held_back_share: float = 0.1
    seed: int = 0

    def fit(self, examples: Examples) -> NetworkModel:
        examples.require_both_classes()
        rng = np.random.default_rng(self.seed)
        shapes = pairwise([examples.width, *self.hidden_layers, 1])
        initial_layers = [
            np.vstack([rng.normal(0, 0.5 / m**0.5, (m, n)), np.zeros(n)])
            for m, n in shapes
        ]
        optimizers = {
            trial: _AdamOptimizer(initial_layers, self.learning_rate)
            for trial in examples.class_counts
        }

        def encode(
            _: int, features: np.ndarray, labels: np.ndarray, ids: np.ndarray
        ) -> Arrays:
            return (
                features,
                labels,
                pd.util.hash_array(ids + self.seed) < self.held_back_share * 2.0**64,
            )

        with Blocks(examples, encode, n_models=len(initial_layers) + 1) as blocks:
            for _ in range(self.max_passes):
                active = {
                    trial: opt.layers
                    for trial, opt in optimizers.items()
                    if opt.stale_passes < self.patience
                }
                if not active:
                    break
                for trial, (losses, counts, *gradients) in blocks.total(
                    _losses_and_gradients, active
                ).items():
                    optimizers[trial].step(losses, counts, gradients)
        return NetworkModel({trial: opt.best for trial, opt in optimizers.items()})


class _AdamOptimizer:
    """Adam state for one trial: the current weights, moment estimates and best weights so far."""

    def __init__(self, layers: Layers, rate: float):
        self.layers = layers
        self.best = layers
        self.rate = rate
        self.means = self.squares = [0.0] * len(layers)
        self.lowest_loss = np.inf
        self.stale_passes = 0
        self.steps = 0

    def step(self, losses: np.ndarray, counts: np.ndarray, gradients: Layers) -> None:
        loss = losses[1] if counts[1] else losses[0]
        self.stale_passes, self.steps = self.stale_passes + 1, self.steps + 1
        if loss < self.lowest_loss:
            self.best, self.lowest_loss, self.stale_passes = self.layers, loss, 0
        self.means = [
            0.9 * mean + 0.1 * gradient for mean, gradient in zip(self.means, gradients)
        ]
        self.squares = [
            0.999 * square + 0.001 * gradient**2
            for square, gradient in zip(self.squares, gradients)
        ]
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        updates = (
            step_size * mean / (np.sqrt(square) + 1e-8)
            for mean, square in zip(self.means, self.squares)
        )
        self.layers = [layer - update for layer, update in zip(self.layers, updates)]


def _activations(layers: Layers, features: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the input to each layer, followed by the log odds."""
    activations = [features]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def _losses_and_gradients(
    layers: Layers, features: np.ndarray, labels: np.ndarray, is_held_back: np.ndarray
) -> Arrays:
    """Return the training and validation loss sums and row counts, followed by each layer's training gradient."""
    *inputs, log_odds = _activations(layers, features)
    losses = np.logaddexp(0, log_odds[:, 0]) - labels * log_odds[:, 0]
    errors = (0.5 + 0.5 * np.tanh(log_odds / 2) - labels[:, None]) * ~is_held_back[
        :, None
    ]
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(inputs)):
        gradients.append(np.vstack([layer_input.T @ errors, errors.sum(axis=0)]))
        if layer is not layers[0]:
            errors = errors @ layer[:-1].T * (layer_input > 0)
    return (
        np.bincount(is_held_back, losses, 2),
        np.bincount(is_held_back, minlength=2),
        *reversed(gradients),
    )
