"""Exact Jaccard similarity over a materialized table of sets, each row holding a ``node`` and its sorted ``shingles``."""

import math
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fungo.llm.groups import with_group_facts
from fungo.llm.ragged import RaggedArray, concat_ranges
from fungo.llm.tasks import Batches, map_batches, sorted_groups
from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import materialize

SHINGLES_PER_BLOCK = 2_000_000
VISITORS_PER_SET = 4096


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity is at least ``threshold``.

    Build-side sets (``other``) are hash-partitioned into task-sized blocks. Each probe-side set (``node``) is shuffled
    to a block once, regardless of how many candidates it has there. Skewed keys are salted: a build-side set with
    many candidates is replicated across several blocks, and each of its pairs is assigned to one of them.
    """
    n_blocks = math.ceil((sets.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_BLOCK)
    skewed_keys = (
        pairs.groupBy("other")
        .agg(F.ceil(F.count("*") / VISITORS_PER_SET).alias("lanes"))
        .where("lanes > 1")
    )
    block_id = F.expr(f"pmod(hash(other, pmod(hash(node), lanes)), {n_blocks})")
    pairs = join_lookup(pairs, materialize(skewed_keys), ["other"]).withColumn(
        "block", block_id
    )
    build_side = pairs.selectExpr(
        "other AS node", "block", "false AS visits", "bigint(NULL) AS other"
    )
    grouped = build_side.union(
        pairs.selectExpr("node", "block", "true", "other")
    ).groupBy("node", "block", "visits")
    joined = grouped.agg(F.collect_set("other").alias("partners")).join(
        sets.select("node", "shingles"), "node"
    )

    def verify_partition(batches: Batches) -> Batches:
        for _, sides in groupby(
            sorted_groups(batches, "block", "visits"), lambda group: group[0][0]
        ):
            build_batch = pa.concat_batches(list(next(sides)[1])).sort_by("node")
            ids, build_sets = build_batch["node"].to_numpy(), RaggedArray.of_lists(
                build_batch["shingles"]
            )
            yield from (
                _find_similar_pairs(ids, build_sets, batch, threshold)
                for _, probe_batches in sides
                for batch in probe_batches
            )

    partitioned = joined.repartitionById(n_blocks, "block").sortWithinPartitions(
        "block", "visits"
    )
    return map_batches(partitioned, verify_partition, "node long, other long")


def cross_group_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of sets with different ``root`` values, using prefix and positional filtering.

    The result is a superset of the similar pairs. Shingles are ordered by ascending frequency, and those that occur
    in only one group are dropped. The overlap of two sets is bounded by the number of shingles remaining in either
    one from their first common shingle onward, so only the rarest few are needed as join keys (Xiao et al., 2008).
    Boilerplate shared by many otherwise different texts therefore produces no candidates.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    exploded = sets.selectExpr(
        "node", "version", "root", "size", "explode(shingles) AS shingle"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.expr("count(*) AS uses"), F.expr("min(root) < max(root) AS shared")
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("uses"), F.desc("shingle")
    )
    shared = with_group_facts(exploded, shingle_stats.where("shared"))
    ranked = shared.withColumn("remaining", F.row_number().over(frequency_window))
    columns = ["shingle", "node", "root", "size", "remaining"]
    prefixes = materialize(
        ranked.where(f"{denominator}L * remaining >= {numerator} * size").select(
            *columns
        )
    )

    # Prune rows that cannot meet the threshold even against the smallest set with the same shingle. Each shingle's
    # largest group appears on only one side of the join, which avoids generating pairs within that group.
    group_stats = prefixes.groupBy("shingle", "root").agg(
        F.expr("count(*) AS members"), F.min("size").alias("smallest")
    )
    largest_root = F.max(F.struct("members", "root"))["root"]
    prefix_stats = group_stats.groupBy("shingle").agg(
        largest_root.alias("largest"), F.min("smallest").alias("smallest")
    )
    prefixes = with_group_facts(prefixes, prefix_stats).where(
        f"{denominator + numerator}L * remaining >= {numerator} * (size + smallest)"
    )
    other_prefixes = prefixes.where("root != largest").select(*columns)
    other_prefixes = other_prefixes.toDF(
        "shingle", "other", "other_root", "other_size", "other_remaining"
    )
    positional_filter = f"{denominator + numerator}L * least(remaining, other_remaining) >= {numerator} * (size + other_size)"
    pairs = prefixes.join(other_prefixes, "shingle").where(
        f"root != other_root AND {positional_filter}"
    )
    return pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _find_similar_pairs(
    ids: np.ndarray,
    build_sets: RaggedArray,
    probe_batch: pa.RecordBatch,
    threshold: Fraction,
) -> pa.RecordBatch:
    probe_sets = RaggedArray.of_lists(probe_batch["shingles"])
    candidates = RaggedArray.of_lists(probe_batch["partners"])
    starts, ends = (
        np.searchsorted(ids, candidates.values, side) for side in ("left", "right")
    )
    probe_idx = np.repeat(candidates.owners, ends - starts)
    build_idx = concat_ranges(starts, ends - starts)
    size_sums = probe_sets.lengths[probe_idx] + build_sets.lengths[build_idx]
    overlaps = np.array(
        [
            _intersection_size(probe_sets.row(i), build_sets.row(j))
            for i, j in zip(probe_idx.tolist(), build_idx.tolist())
        ],
        np.int64,
    )
    is_similar = threshold.denominator * overlaps >= threshold.numerator * (
        size_sums - overlaps
    )
    return pa.record_batch(
        {
            "node": probe_batch["node"].take(probe_idx[is_similar]),
            "other": ids[build_idx[is_similar]],
        }
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
