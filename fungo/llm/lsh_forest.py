"""LSH forest (Bawa, Condie and Ganesan, 2005) implemented as range-partitioned, sorted MinHash labels.

A signature is an array of 16-bit MinHash digits. Each tree labels a set with eight digits and is represented by the
sort order of those labels, so sets with the longest common prefix are adjacent. A *region* is the bucket of sets
that share the first four digits. In a sparse region, all pairs are candidates. In a crowded region, each set's prefix
is extended until few enough sets match, and it is paired with those sets and its two neighbours in sort order.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.llm.ragged import RaggedArray, concat_ranges, run_offsets
from fungo.llm.tasks import Batches, map_batches

# Number of digits in a label's prefix (``stem``, the region key) and in its suffix (``branch``). Each fills one long.
PREFIX_DIGITS = 4
SPARSE_PAIR, CROWDED_PAIR, CROWDED_MEMBER = range(3)

_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Forest:
    """MinHash LSH forest. ``leaf_size`` is the maximum number of sets in a sparse region."""

    trees: int = 64
    leaf_size: int = 12
    seed: int = 0

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one label prefix per set and tree. Each tree uses the next tree's prefix as its suffix."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.trees * PREFIX_DIGITS, dtype=np.uint32) | 1
        )
        digits = np.zeros((sets.size, len(multipliers)), np.uint16)
        for row_slice, chunk in sets.chunks(_HASH_BATCH_SIZE):
            non_empty = np.flatnonzero(chunk.lengths)
            # Multiplying by an odd number permutes the odd numbers modulo 2**32.
            values = chunk.values.astype(np.uint32) | 1
            starts = chunk.offsets[non_empty]
            for offset in range(0, len(multipliers), PREFIX_DIGITS):
                prefix_slice = slice(offset, offset + PREFIX_DIGITS)
                min_hashes = np.minimum.reduceat(
                    multipliers[prefix_slice, None] * values, starts, axis=1
                )
                digits[row_slice.start + non_empty, prefix_slice] = min_hashes.T >> 1
        return digits.view(np.int64)

    def least_shared_regions(
        self, similarity: float, false_negative_rate: float
    ) -> int:
        """Return a lower bound on the number of trees in which two sets with this similarity share a region.

        The bound fails with probability at most ``false_negative_rate``.
        """
        p, n = similarity**PREFIX_DIGITS, self.trees
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= false_negative_rate for probability in cdf)

    def neighbours(self, signatures_df: DataFrame) -> DataFrame:
        """Generate candidate pairs from rows of ``node`` and ``signature``.

        The result has ``kind``, ``node``, ``other`` and the number of ``trees`` that produced the row. For pairs,
        ``other`` is the smaller node id. For ``CROWDED_MEMBER`` rows, it identifies the crowded region containing the
        node. Range partitioning can split a region, so even very large regions are distributed across tasks.
        """
        entries = signatures_df.select(
            "node", "signature", F.posexplode("signature").alias("tree", "stem")
        )
        entries = entries.selectExpr(
            "stem", "tree", f"signature[(tree + 1) % {self.trees}] AS branch", "node"
        )
        # Sorting by stem before tree keeps regions contiguous and rarely requires comparing a second column.
        sorted_entries = entries.repartitionByRange(
            *entries.columns
        ).sortWithinPartitions(*entries.columns)
        candidates = map_batches(
            sorted_entries, self._walk, "kind tinyint, node long, other long"
        )
        return candidates.groupBy("kind", "node", "other").agg(
            F.count("*").alias("trees")
        )

    def _walk(self, batches: Batches) -> Batches:
        """Scan a sorted partition for candidates, carrying the tail of each batch over to the next.

        The first and last regions may span a partition boundary, so they are treated as crowded.
        """
        carryover = np.zeros((4, 0), np.int64)
        starts_mid_region = True
        for batch in batches:
            entries = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            last_region_start = run_offsets(*entries[:2])[-2]
            split_index = max(last_region_start, entries.shape[1] - self.leaf_size)
            if split_index:
                yield self._meet(
                    entries[:, :split_index],
                    starts_mid_region,
                    goes_on=split_index > last_region_start,
                )
                starts_mid_region = split_index > last_region_start
            carryover = entries[:, split_index:]
        if carryover.size:
            yield self._meet(carryover, starts_mid_region, goes_on=True)

    def _meet(
        self, entries: np.ndarray, starts_mid_region: bool, goes_on: bool
    ) -> pa.RecordBatch:
        prefix, tree, suffix, node = entries
        sizes = np.diff(run_offsets(prefix, tree))
        crowded = sizes > self.leaf_size
        crowded[0] |= starts_mid_region
        crowded[-1] |= goes_on
        indices = np.arange(len(node))
        crowded = np.repeat(crowded, sizes)

        n_pairs = np.zeros(len(node), np.int64)
        for depth in range(PREFIX_DIGITS, -1, -1):
            suffix_keys = [suffix >> 16 * (PREFIX_DIGITS - depth)] if depth else []
            offsets = run_offsets(prefix, tree, *suffix_keys)
            sizes = np.diff(offsets)
            n_following = np.repeat(offsets[1:], sizes) - indices - 1
            fits_in_leaf = np.repeat(sizes <= self.leaf_size, sizes)
            n_pairs = np.where(
                fits_in_leaf, n_following, np.maximum(n_pairs, n_following > 0)
            )

        left = np.repeat(node, n_pairs)
        right = node[concat_ranges(indices + 1, n_pairs)]
        kinds = np.r_[
            np.repeat(np.where(crowded, CROWDED_PAIR, SPARSE_PAIR), n_pairs),
            [CROWDED_MEMBER] * crowded.sum(),
        ]
        return pa.record_batch(
            {
                "kind": kinds.astype(np.int8),
                "node": np.r_[np.maximum(left, right), node[crowded]],
                "other": np.r_[np.minimum(left, right), (prefix + tree)[crowded]],
            }
        )
