"""Shared training utilities for the text classifiers: labelled document sampling and gradient-based optimizers."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.functions.draws import shuffle_key
from fungo.sources.tables import create_small_df

_BATCH_ROWS = 128
_LBFGS_HISTORY_SIZE = 30
_TOLERANCE = 1e-6


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (``doc_id``, ``label``) row for each id that is unambiguously labelled 0 or 1."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by seeded hash and return their documents with a ``label`` column.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. The sampled labels are
    broadcast to avoid shuffling the texts.
    """
    sampled_labels = (
        clean_labels(labels, label_col)
        .orderBy(shuffle_key(seed, "labelled", "doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = sampled_labels.selectExpr("doc_id", "int(label)").collect()
    return docs.join(
        F.broadcast(create_small_df(docs.sparkSession, rows, "doc_id long, label int")),
        "doc_id",
    )


def collect_features(
    sample: DataFrame, features: Column, n_features: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's serialized ``features`` as a matrix, along with its labels: one row per id, sorted by id."""
    features_df = sample.select("doc_id", "label", features.alias("features"))
    table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    order = np.argsort(table["doc_id"].to_numpy())
    matrix = np.empty((len(order), n_features), dtype)
    labels = table["label"].to_numpy()[order]
    for matrix_idx, table_idx in enumerate(order):
        matrix[matrix_idx] = np.frombuffer(table["features"][table_idx].as_py(), dtype)
    # Arrow's memory pool would otherwise retain the collected table's memory for the lifetime of the application.
    del table
    pa.default_memory_pool().release_unused()
    return matrix, labels


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimize_adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_rows: int,
    steps: int,
    rate: float,
    seed: int,
) -> None:
    """Update ``params`` in place using Adam with linear learning rate decay.

    ``gradient_fn`` receives the row indices of a random mini-batch.
    """
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1) if n_rows else ():
        batch_idx = rng.integers(n_rows, size=_BATCH_ROWS)
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradient_fn(batch_idx), strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6
            param -= (
                rate * (1 - (step - 1) / steps) / (1 - 0.9**step) * first_moment / scale
            )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from ``params`` until the expected decrease in loss is within tolerance.

    ``objective`` must return a convex loss and its gradient.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    # Choose the initial step size so that a linear approximation of the loss reaches 0.
    scale = loss / (gradient @ gradient or 1.0)
    step = -scale * gradient
    while (expected_decrease := -gradient @ step) > _TOLERANCE * max(loss, 1.0):
        new_loss, new_gradient = objective(params + step)
        if loss - new_loss < 1e-4 * expected_decrease:
            step = step / 2
            continue
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
            scale = step @ gradient_delta / (gradient_delta @ gradient_delta)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step = _lbfgs_step(gradient, history, scale)
    return params


def _lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]], scale: float
) -> np.ndarray:
    """Compute the quasi-Newton step from past parameter and gradient deltas, using the L-BFGS two-loop recursion."""
    step, alphas = -gradient, []
    for param_delta, gradient_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ gradient_delta))
        step -= alphas[-1] * gradient_delta
    step *= scale
    for param_delta, gradient_delta in history:
        step += (
            alphas.pop() - gradient_delta @ step / (param_delta @ gradient_delta)
        ) * param_delta
    return step
