"""Discretize features into quantile bins, which the boosting learners use to find splits."""

import threading
from collections.abc import Iterator
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fungo.errors import SetupError
from fungo.operators.batches import map_trials, feature_matrix, reduce_trials
from fungo.operators.examples import Examples

# Bin indices are stored in one byte, with one value reserved for "no split".
MAX_BINS = 255
_SKETCH_BUCKETS = 4_096
_ROUNDING_TOLERANCE = 1e-9

_sketch_cache: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


class Sketch(NamedTuple):
    """A mergeable quantile sketch of one feature, storing the maximum and count of each of a bounded number of buckets.

    Doubles are bucketed by their leading bits, keeping as many bits as the bucket limit allows (Epicoco et al., 2020).
    The result is therefore independent of partitioning and merge order.
    """

    tops: np.ndarray
    counts: np.ndarray
    dropped_bits: int

    @classmethod
    def of(cls, values: np.ndarray) -> "Sketch":
        return cls(
            np.sort(values + 0.0), np.ones(len(values), np.int64), 0
        )._compacted()

    def merged(self, other: "Sketch") -> "Sketch":
        maxes = np.append(self.tops, other.tops)
        counts = np.append(self.counts, other.counts)
        order = np.argsort(maxes)
        return Sketch(
            maxes[order], counts[order], max(self.dropped_bits, other.dropped_bits)
        )._compacted()

    def _compacted(self) -> "Sketch":
        bits = self.tops.view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        shift = self.dropped_bits
        if len(bit_diffs) >= _SKETCH_BUCKETS:
            shift = max(
                shift,
                int(
                    np.partition(bit_diffs, -_SKETCH_BUCKETS)[-_SKETCH_BUCKETS]
                ).bit_length(),
            )
        end_indices = np.append(
            np.flatnonzero(bit_diffs >> np.uint64(shift)), len(bit_diffs)
        )
        return Sketch(
            self.tops[end_indices],
            np.diff(np.cumsum(self.counts)[end_indices], prepend=0),
            shift,
        )


class Bins(NamedTuple):
    """Upper bin edges for each feature, and the tolerance (``noise``) within which two values are treated as equal.

    Values above the last edge fall into an overflow bin.
    """

    edges: list[np.ndarray]
    noise: np.ndarray

    @classmethod
    def of(cls, sketches: list[Sketch], n_bins: int) -> "Bins":
        """Place edges just above observed values, so no split separates values that differ only by rounding error."""
        tolerances = np.array(
            [
                _ROUNDING_TOLERANCE * np.average(np.abs(maxes), weights=counts)
                for maxes, counts, _ in sketches
            ]
        )
        edges = []
        for (upper_bounds, counts, _), tolerance in zip(sketches, tolerances):
            if len(upper_bounds) >= n_bins:
                ranks = np.arange(1, n_bins) * counts.sum() // n_bins
                upper_bounds = np.unique(
                    upper_bounds[np.searchsorted(np.cumsum(counts), ranks)]
                )
            edges.append(upper_bounds + tolerance)
        return cls(edges, tolerances)

    def numbers(self, features: np.ndarray) -> np.ndarray:
        """Return the one-byte bin index of every value, in column-major order so each feature is contiguous."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ],
            np.uint8,
        ).T


def fit_bins(examples: Examples, n_bins: int) -> Broadcast:
    """Fit and broadcast ``Bins`` for each trial using all its rows. Few edges per feature keep the broadcast small."""
    if not 2 <= n_bins <= MAX_BINS:
        raise SetupError(
            f"The number of bins must be from 2 to {MAX_BINS}, not {n_bins}."
        )
    bins = {
        trial: Bins.of(sketches, n_bins)
        for trial, sketches in _get_sketches(examples.rows).items()
    }
    return examples.rows.sparkSession.sparkContext.broadcast(bins)


def _get_sketches(df: DataFrame) -> dict[int, list[Sketch]]:
    """Return sketches by trial and feature, cached per DataFrame so that even concurrent learners share one scan."""

    def sketch_batch(_: int, batch: pa.RecordBatch) -> list[Sketch]:
        return [Sketch.of(values) for values in feature_matrix(batch).T]

    lock, sketches = _sketch_cache.setdefault(df, (threading.Lock(), {}))
    with lock:
        if not sketches:
            sketches |= reduce_trials(
                df.select("trial", "features"),
                sketch_batch,
                lambda a, b: [*map(Sketch.merged, a, b)],
            )
    return sketches


def bin_features(examples: Examples, bins: Broadcast) -> Examples:
    """Replace feature values with bin indices stored as signed bytes, reducing their shuffle size eightfold."""

    def bin_batch(trial: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bin_ids = bins.value[trial].numbers(feature_matrix(batch))
        binned = pa.ListArray.from_arrays(
            np.arange(len(bin_ids) + 1) * bin_ids.shape[1],
            bin_ids.ravel().view(np.int8),
        )
        yield batch.drop_columns("features").append_column("features", binned)

    schema = f"{examples.rows.drop('features').schema.toNullable().toDDL()}, features ARRAY<TINYINT>"
    return Examples(
        map_trials(examples.rows, bin_batch, schema),
        examples.width,
        examples.class_counts,
    )
