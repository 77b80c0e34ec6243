"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature is an n-gram's log count in the lowercased text, multiplied by the log ratio of its frequencies in toxic
and clean documents, so regularization is weakest where naive Bayes is most confident. Inflected and concatenated
words share their stem's n-grams. Features are normalized by only the fourth root of the text length, which offsets
chance matches in a long document without diluting the signal from a few insults.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from fungo.llm.tasks import Batches, make_udf, map_batches, to_utf8_bytes
from fungo.llm.training import clean_labels, labelled_sample, minimize_lbfgs, sigmoid
from fungo.llm.words import GOLDEN_RATIO, row_value_counts, mix_hashes, shingle_sets
from fungo.operators.batches import (
    STATE_SCHEMA,
    pack_states,
    reduce_trials,
    unpack_states,
    column_to_numpy,
)
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import materialize, scratch_tables

NGRAM_SIZES = (3, 4, 5)
# Critical value of the likelihood-ratio test (p = 0.001) for independence between an n-gram and the label.
SIGNIFICANCE_THRESHOLD = 10.83

_CHUNK_BYTES = 2**17
_COUNT_BATCH_SIZE = 2**21
# Bytes of input text per cached block of training features, and per partition of those blocks.
_BLOCK_BYTES = 2**19
_PARTITION_BYTES = 2**24
_N_LSH_BANDS = 32
_SHINGLE_WORDS = 3
_PREFILTER_BITS = 20
_TYPICAL_DOC_BYTES = 1500


@dataclass(frozen=True)
class NgramClassifier:
    """A linear n-gram model. ``grams`` holds the sorted n-gram hashes, aligned with ``ratios`` and ``weights``."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def occurrences(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format (row indices, feature indices, values), before scaling by ``ratios``."""
        matches = []
        for size, hashes in _ngram_hashes(texts):
            positions = np.flatnonzero(
                self._sieve.take(_prefilter_slots(hashes.values))
            )
            row_idx = np.searchsorted(hashes.offsets, positions, "right") - 1
            feature_idx = np.searchsorted(self.grams[:-1], hashes.values[positions])
            is_match = (self.grams[feature_idx] == hashes.values[positions]) & (
                positions + size <= hashes.offsets[row_idx + 1]
            )
            matches.append(row_idx[is_match] << 32 | feature_idx[is_match])
        packed_pairs = np.sort(np.concatenate(matches))
        runs = run_offsets(packed_pairs)
        row_idx, feature_idx = np.divmod(packed_pairs[runs[:-1]], 2**32)
        return (
            row_idx,
            feature_idx,
            np.log1p(np.diff(runs))
            * (_TYPICAL_DOC_BYTES / texts.lengths[row_idx]) ** 0.25,
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(self.grams)] = True
        return prefilter


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    penalty: float = 1.0,
    sample_rows: int = 24_000,
    seed: int = 0,
) -> NgramClassifier:
    """Fit a logistic regression model on the documents that ``labels`` marks as toxic (1) or clean (0).

    At most ``sample_rows`` distinct texts are used. Spark counts their n-grams, keeps the significant ones as sparse
    features and aggregates the gradients. The objective is the total log loss plus an L2 term of ``penalty`` times
    half the sum of squared weights.

    Duplicates are not treated as independent samples. Exact duplicates count once with their majority label, or are
    dropped on a tie. Near-duplicates with the same label are all kept, with sample weights that sum to about 1. Null
    and conflicting labels are ignored and duplicate ids count once. With no labelled documents, the model scores
    every text about 0.05, so a downstream filter keeps them all.
    """
    with scratch_tables(docs.sparkSession):
        sample = _add_duplicate_weights(
            materialize(_distinct_sample(docs, labels, label, sample_rows, seed))
        )
        ngrams, ratios = _log_count_ratios(sample)
        return _fit_weights(
            NgramClassifier(ngrams, ratios, np.zeros(len(ngrams)), np.full(1, -3.0)),
            sample,
            penalty,
        )


def score_toxicity(
    docs: DataFrame, model: NgramClassifier, score: str = "score"
) -> DataFrame:
    """Add each full text's toxicity probability as the ``score`` column, overwriting any column of that name.

    A null or empty text has no n-grams and gets the model's base score. Every row is scored independently, including
    duplicates, and other columns pass through. No shuffle is required.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        margins = np.empty(len(texts))
        for rows, chunk in RaggedArray.of_bytes(texts).chunks(_CHUNK_BYTES):
            row_idx, feature_idx, values = model.occurrences(chunk)
            terms = values * (model.ratios * model.weights)[feature_idx]
            margins[rows] = model.bias + np.bincount(row_idx, terms, chunk.size)
        return pa.array(sigmoid(margins))

    return docs.withColumn(
        score, make_udf(docs.sparkSession, predict_proba, "double")(to_utf8_bytes())
    )


def _distinct_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample (``doc_id``, ``label``, ``text``) rows, deduplicating first so duplicates do not displace other texts."""
    texts = docs.select("doc_id", "text")
    digest = F.sha2(to_utf8_bytes(), 256)
    digests = (
        texts.select("doc_id", digest.alias("digest"))
        .groupBy("doc_id")
        .agg(F.min("digest").alias("digest"))
    )
    labelled = digests.join(clean_labels(labels, label), "doc_id")
    votes = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("vote")
    )
    majority_labels = votes.where("vote != 0.5").selectExpr(
        "doc_id", "vote > 0.5 AS label"
    )
    sample = labelled_sample(texts, majority_labels, "label", max_rows, seed)
    return sample.groupBy("doc_id", "label").agg(F.min_by("text", digest).alias("text"))


def _add_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Encode texts as bytes and add ``share``, a sample weight equal to 1 / (near-duplicate cluster size).

    Cluster size is estimated as the median, over a text's LSH bands, of the number of texts with its key and label.
    """
    spark = sample.sparkSession
    sample = sample.withColumn("text", to_utf8_bytes())
    signatures = sample.select(
        "doc_id",
        "label",
        make_udf(spark, _lsh_band_keys, "binary")("text").alias("keys"),
    )
    signatures = signatures.toArrow()
    band_keys = np.frombuffer(
        b"".join(signatures["keys"].to_pylist()), np.int64
    ).reshape(-1, _N_LSH_BANDS)
    band_buckets = (
        np.unique_all(band ^ column_to_numpy(signatures, "label"))
        for band in band_keys.T
    )
    cluster_sizes = np.median(
        [buckets.counts[buckets.inverse_indices] for buckets in band_buckets], axis=0
    )
    sample_weights = create_small_df(
        spark,
        zip(signatures["doc_id"].to_pylist(), (1 / cluster_sizes).tolist()),
        "doc_id long, share double",
    )
    return sample.join(F.broadcast(sample_weights), "doc_id")


def _lsh_band_keys(texts: pa.Array) -> pa.Array:
    """Compute LSH band keys of two MinHashes each. Texts with Jaccard similarity above 0.7 tend to share most keys."""
    sets = shingle_sets(RaggedArray.of_bytes(texts), _SHINGLE_WORDS)
    hashes = sets.values.view(np.uint64)
    nonempty_idx = np.flatnonzero(sets.lengths)
    minhashes = np.zeros((sets.size, 2 * _N_LSH_BANDS), np.uint64)
    for column in minhashes.T:
        hashes = mix_hashes(hashes + GOLDEN_RATIO)
        column[nonempty_idx] = np.minimum.reduceat(hashes, sets.offsets[nonempty_idx])
    return RaggedArray.of_matrix(
        mix_hashes(minhashes[:, ::2]) + minhashes[:, 1::2]
    ).as_binary()


def _fit_weights(
    model: NgramClassifier, sample: DataFrame, penalty: float
) -> NgramClassifier:
    """Return the model with fitted bias and weights. Features stay cached in Spark; only aggregates are collected."""
    n_bytes = sample.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if not n_bytes:
        return model
    parallelism = min(
        sample.sparkSession.sparkContext.defaultParallelism, n_bytes / _BLOCK_BYTES
    )
    n_partitions = math.ceil(max(parallelism, n_bytes / _PARTITION_BYTES))

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            for rows, chunk in RaggedArray.of_bytes(batch["text"]).chunks(_BLOCK_BYTES):
                row_idx, feature_idx, values = model.occurrences(chunk)
                sparse_features = (
                    np.bincount(row_idx, minlength=chunk.size),
                    np.int32(feature_idx),
                    np.float32(values),
                )
                yield pack_states(
                    {
                        0: (
                            *sparse_features,
                            column_to_numpy(batch, "label")[rows],
                            column_to_numpy(batch, "share")[rows],
                        )
                    }
                )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        coefficients = model.ratios * weights
        sums = reduce_trials(
            blocks,
            lambda _, batch: _loss_and_gradient(batch, bias, coefficients),
            np.add,
            n_partitions,
        )[0]
        loss = sums[0] + penalty / 2 * (weights @ weights)
        return loss, np.append(sums[1], model.ratios * sums[2:] + penalty * weights)

    partitioned = sample.repartitionById(
        n_partitions, F.expr(f"int(pmod(xxhash64(doc_id), {n_partitions}))")
    )
    blocks = map_batches(
        partitioned.sortWithinPartitions("doc_id"),
        extract_features,
        STATE_SCHEMA.simpleString(),
    ).persist()
    try:
        fitted_params = minimize_lbfgs(objective, np.append(model.bias, model.weights))
    finally:
        blocks.unpersist()
    return replace(model, bias=fitted_params[:1], weights=fitted_params[1:])


def _loss_and_gradient(
    blocks: pa.RecordBatch, bias: float, coefficients: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss of ``blocks``, followed by its gradient with respect to the bias and coefficients."""
    sums = np.zeros(2 + len(coefficients))
    for _, (lengths, feature_idx, values, labels, sample_weights) in unpack_states(
        blocks
    ):
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        margins = bias + np.bincount(
            row_idx, values * coefficients[feature_idx], len(lengths)
        )
        residuals = sample_weights * (sigmoid(margins) - labels)
        sums[:2] += (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins),
            residuals.sum(),
        )
        sums[2:] += np.bincount(
            feature_idx, values * residuals[row_idx], len(coefficients)
        )
    return sums


def _log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all significant n-grams and the log ratios of their smoothed class frequencies."""
    class_sizes = sample.selectExpr(
        "sum(share * label)", "sum(share * (1 - label))"
    ).first()
    if not all(class_sizes):
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = map_batches(
        sample.drop("doc_id"), _count_ngrams, "gram long, toxic double, clean double"
    )
    counts = counts.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    significant = counts.where(
        _likelihood_ratio(F.col("toxic"), F.col("clean"), *class_sizes)
        >= SIGNIFICANCE_THRESHOLD
    )
    ngrams, toxic_counts, clean_counts = (
        column.to_numpy() for column in significant.toArrow().columns
    )
    # Additive smoothing: one pseudocount, split in proportion to class size, shrinks rare n-grams' log ratios toward 0.
    prior = 1 / sum(class_sizes)
    ratios = np.log(
        (toxic_counts / class_sizes[0] + prior)
        / (clean_counts / class_sizes[1] + prior)
    )
    order = np.argsort(ngrams.view(np.uint64))
    return ngrams.view(np.uint64)[order], ratios[order]


def _count_ngrams(batches: Batches) -> Batches:
    """Yield partial counts of the toxic and clean documents that contain each n-gram, weighted by ``share``."""
    for batch in batches:
        labels = column_to_numpy(batch, "label")
        sample_weights = column_to_numpy(batch, "share")
        for rows, chunk in RaggedArray.of_bytes(batch["text"]).chunks(
            _COUNT_BATCH_SIZE
        ):
            for size, hashes in _ngram_hashes(chunk):
                distinct, _ = row_value_counts(
                    hashes.cut(
                        hashes.offsets[:-1], np.maximum(hashes.lengths - size + 1, 0)
                    )
                )
                ngrams = pc.dictionary_encode(distinct.values.view(np.int64))
                bin_idx = 2 * ngrams.indices.to_numpy() + np.repeat(
                    labels[rows], distinct.lengths
                )
                counts = np.bincount(
                    bin_idx,
                    np.repeat(sample_weights[rows], distinct.lengths),
                    2 * len(ngrams.dictionary),
                )
                clean_counts, toxic_counts = counts.astype(float).reshape(-1, 2).T
                yield pa.record_batch(
                    {
                        "gram": ngrams.dictionary,
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                    }
                )


def _ngram_hashes(texts: RaggedArray) -> Iterator[tuple[int, RaggedArray]]:
    """Yield each n-gram size with the hash of the n-gram at every character position, with the low bit cleared.

    Texts are lowercased and padded with one space on each side. The last ``size - 1`` hashes of a text cross into
    the next text, so the caller must discard them.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.as_binary().view(pa.string())), "", " "
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    concatenated = RaggedArray.of_bytes(padded).values.tobytes().decode() + " " * max(
        NGRAM_SIZES
    )
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = np.uint64(2**32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = mix_hashes(hashes + code_points[size - 1 : size - 1 + offsets[-1]])
        if size in NGRAM_SIZES:
            yield size, RaggedArray(hashes & ~np.uint64(1), offsets)


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _likelihood_ratio(
    toxic_count: Column, clean_count: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute the G-test statistic for the contingency table of class and n-gram occurrence."""

    def log_likelihood(successes: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (successes, total - successes)
        )

    per_class_log_likelihood = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        clean_count, n_clean
    )
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
