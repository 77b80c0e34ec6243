"""Document quality classifier based on a factorisation machine (Rendle, 2010).

Each document is a feature vector of hashed words, structural statistics and hashed metadata. Every pair of features
interacts through the inner product of two low-rank factor vectors, so a high symbol ratio can lower the score in
combination with some words but not others. The sum over all pairs equals half of (the square of the sum minus the
sum of the squares), which takes linear time. Scoring reads full texts in a single pass, without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.llm.ragged import RaggedArray
from fungo.llm.tasks import make_udf, to_utf8_bytes
from fungo.llm.training import collect_features, minimize_adam, labelled_sample, sigmoid
from fungo.llm.words import row_value_counts, word_hashes

WORD_BUCKETS, METADATA_BUCKETS = 1024, 64
# ASCII character classes whose ratios are features. Remaining ASCII and non-ASCII bytes form two more classes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,",
    "!?",
    "|",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
N_STATISTICS = N_CHARACTER_CLASSES + 6
N_FEATURES = N_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        N_CHARACTER_CLASSES - 1 - (byte < 128),
    )
    for byte in range(256)
)
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class FactorisationMachine:
    """Parameters of a fitted quality model.

    ``centre`` and ``spread`` standardise the features; ``metadata`` holds the SQL expressions used in training.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return (features.astype(np.float32) - self.centre) / self.spread

    def margins(self, x: np.ndarray) -> np.ndarray:
        interactions = np.square(x @ self.factors).sum(axis=1) - np.square(
            x
        ) @ np.square(self.factors).sum(axis=1)
        return self.bias + x @ self.weights + interactions / 2


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    penalty: float = 1e-3,
    sample_rows: int = 12_000,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit the model with L2-regularised log loss on documents that ``labels`` marks as high (1) or low (0) quality.

    ``metadata`` lists SQL expressions over ``docs`` to use as categorical features, with null as its own category.
    At most ``sample_rows`` labelled documents are used, and 2.2 kB of features are collected for each, regardless of
    its length. Null and conflicting labels are ignored, and a duplicate id counts once. With no labelled documents,
    the model scores every document 0.95 so that none is filtered out.
    """
    inputs = docs.select(
        "doc_id",
        to_utf8_bytes().alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )

    def encode_features(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for chunk in _extract_features(texts, buckets)
                for row in chunk
            ],
            pa.binary(),
        )

    features_col = make_udf(docs.sparkSession, encode_features, "binary")(
        "text", "metadata"
    )
    sample = labelled_sample(inputs, labels, label, sample_rows, seed)
    features, targets = collect_features(sample, features_col, N_FEATURES, np.float16)

    mean = np.zeros(N_FEATURES, np.float32)
    scale = np.ones(N_FEATURES, np.float32)
    factors = np.zeros((N_FEATURES, rank))
    if len(targets):
        statistics = features[:, :N_STATISTICS].astype(float)
        mean[:N_STATISTICS], scale[:N_STATISTICS] = (
            statistics.mean(axis=0),
            statistics.std(axis=0) + 0.05,
        )
        factors += np.random.default_rng(seed).normal(0, 0.02, factors.shape)
    model = FactorisationMachine(
        np.full(1, 3.0), np.zeros(N_FEATURES), factors, mean, scale, tuple(metadata)
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        x = model.standardised(features[batch]).astype(float)
        errors = (sigmoid(model.margins(x)) - targets[batch]) / len(batch)
        factor_grad = (
            x.T @ (errors[:, None] * (x @ factors))
            - factors * (errors @ np.square(x))[:, None]
        )
        return [
            errors.sum(keepdims=True),
            errors @ x + penalty * model.weights,
            factor_grad + penalty * factors,
        ]

    minimize_adam(
        [model.bias, model.weights, factors],
        compute_gradients,
        len(targets),
        steps=800,
        rate=0.03,
        seed=seed,
    )
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, score: str = "score"
) -> DataFrame:
    """Add each document's probability of being high quality as ``score``, replacing any column of that name.

    A null text is scored as empty. Rows are scored independently, including duplicates; other columns pass through.
    """

    def predict_proba(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        margins = [
            model.margins(model.standardised(chunk).astype(float))
            for chunk in _extract_features(texts, buckets)
        ]
        # Round off floating-point noise: matrix products vary slightly with a row's position in its batch.
        return pa.array(sigmoid(np.concatenate(margins)).round(9))

    score_udf = make_udf(docs.sparkSession, predict_proba, "double")
    return docs.withColumn(
        score, score_udf(to_utf8_bytes(), _metadata_buckets(model.metadata))
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(index), F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    ]
    return F.array(
        *(F.pmod(digest, F.lit(METADATA_BUCKETS)) for digest in hashes)
    ).cast("array<int>")


def _extract_features(texts: pa.Array, buckets: pa.Array) -> Iterator[np.ndarray]:
    """Yield a feature matrix per chunk of rows: text statistics, square-root word frequencies, metadata indicators."""
    for start in range(0, len(texts), _CHUNK_ROWS):
        chunk = RaggedArray.of_bytes(texts.slice(start, _CHUNK_ROWS))
        metadata = RaggedArray.of_lists(buckets.slice(start, _CHUNK_ROWS))
        words = word_hashes(chunk)
        word_counts = _histograms(
            words, (words.values % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        )
        word_freqs = word_counts / np.maximum(words.lengths, 1)[:, None]
        indicators = _histograms(metadata, metadata.values, METADATA_BUCKETS)
        yield np.hstack(
            [_text_statistics(chunk, words), np.sqrt(word_freqs), indicators],
            dtype=np.float16,
        )


def _text_statistics(texts: RaggedArray, words: RaggedArray) -> np.ndarray:
    char_classes = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = np.array(
        [
            np.bincount(text, minlength=N_CHARACTER_CLASSES)
            for text in np.split(char_classes, texts.offsets[1:-1])
        ]
    )
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    n_lines = class_counts[:, CHARACTER_CLASSES.index("\n")] + 1
    distinct_words, word_counts = row_value_counts(words)
    max_word_counts = np.ones(texts.size, np.int64)
    np.maximum.at(max_word_counts, distinct_words.owners, word_counts)
    row_indices = words.owners
    adjacent_repeat_rows = row_indices[1:][
        (words.values[1:] == words.values[:-1]) & (row_indices[1:] == row_indices[:-1])
    ]
    repetition_counts = [
        words.lengths - distinct_words.lengths,
        max_word_counts - 1,
        np.bincount(adjacent_repeat_rows, minlength=texts.size),
    ]
    length_stats = [n_words, n_bytes / n_words, n_words / n_lines]
    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            *np.sqrt(repetition_counts / n_words),
            *np.log(length_stats),
        ]
    )


def _histograms(rows: RaggedArray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    return np.bincount(
        rows.owners * n_bins + bins, minlength=rows.size * n_bins
    ).reshape(rows.size, n_bins)
