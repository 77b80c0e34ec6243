"""Near-duplicate detection using a MinHash LSH forest, with candidate pairs verified on full shingle sets.

1. Documents with identical shingle sets are linked directly, and only one representative is indexed in the forest.
2. Each set is compared with a few of its nearest neighbours in the forest and with the most central set of its dense
   regions. This connects most components in linear time, including copies that are similar only to a common original.
3. Remaining candidate pairs are verified only if they span different components. A dense region that still contains
   several components is searched exactly, so capping the number of neighbours per set does not reduce recall.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fungo.functions.cells import quoted
from fungo.llm.components import connected_components, add_component_root
from fungo.llm.groups import with_group_facts
from fungo.llm.lsh_forest import CROWDED_MEMBER, CROWDED_PAIR, SPARSE_PAIR, Forest
from fungo.llm.ragged import RaggedArray
from fungo.llm.set_similarity import verify_pairs, cross_group_candidates
from fungo.llm.tasks import (
    Batches,
    map_batches,
    short_lived_shuffles,
    unique_column_name,
    to_utf8_bytes,
)
from fungo.llm.words import shingle_sets
from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import keeps_only_result, materialize

NODES_PER_ROSTER = 2**16


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss: float = 1e-6,
    forest: Forest = Forest(),
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept``.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least ``similarity``. Words are
    split on ASCII whitespace, lowercased (A-Z only) and compared by 64-bit hash. The false negative probability is
    at most ``miss`` for a pair exactly at the threshold, and far lower for more similar pairs.

    A text with too few words forms a single shingle. A null or blank text has no shingles and is never linked. A row
    with a null id is kept, with a null component. Rows that share an id count as one document, linked through any
    of its texts, and each gets an output row. Other columns are ignored.
    """
    min_shared_regions = forest.least_shared_regions(similarity, miss)
    if not min_shared_regions:
        raise ValueError(
            f"{forest.trees} trees are too few to find pairs of similarity {similarity}."
        )
    # A similar pair shares at least min_sparse sparse regions or at least min_dense dense regions.
    min_sparse = max(1, min_shared_regions // 3)
    min_dense = min_shared_regions + 1 - min_sparse
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), to_utf8_bytes().alias("text")
    )

    with short_lived_shuffles(docs.sparkSession):
        signatures = materialize(_compute_signatures(texts, shingle_words, forest))
        valid_signatures = signatures.where("size > 0 AND node IS NOT NULL")
        agg_exprs = map(
            F.expr,
            [
                "min(node) AS node",
                "first(signature) AS signature",
                "count(*) AS copies",
            ],
        )
        representatives = materialize(
            valid_signatures.groupBy("digest").agg(*agg_exprs)
        )
        duplicates = with_group_facts(
            valid_signatures,
            representatives.where("copies > 1").selectExpr("digest", "node AS other"),
        )

        neighbours = forest.neighbours(representatives).where(
            f"kind != {SPARSE_PAIR} OR trees >= {min_sparse}"
        )
        neighbours = materialize(neighbours)
        sparse_pairs = neighbours.where(f"kind = {SPARSE_PAIR}").select("node", "other")
        members = neighbours.where(f"kind = {CROWDED_MEMBER}").selectExpr(
            "node", "other AS region"
        )
        n_salts = math.ceil(
            (members.groupBy("region").count().agg(F.max("count")).first()[0] or 1)
            / NODES_PER_ROSTER
        )
        candidates = materialize(
            _select_candidate_pairs(neighbours, min_dense).union(
                _pair_with_centres(members, n_salts, min_dense)
            )
        )
        candidate_nodes = (
            candidates.union(sparse_pairs)
            .selectExpr("explode(array(node, other)) AS node")
            .distinct()
        )
        sets = materialize(_get_shingle_sets(candidate_nodes, texts, shingle_words))
        edges = verify_pairs(candidates.where("node != other"), sets, threshold)
        components = connected_components(
            edges.union(duplicates.select("node", "other"))
        )

        cross_component_pairs = add_component_root(
            add_component_root(sparse_pairs, components, "node"),
            components,
            "other",
            "other_root",
        ).where("root != other_root")
        unresolved_sets = sets.join(
            materialize(
                _find_cross_group_nodes(members, n_salts, components, min_dense)
            ),
            "node",
        )
        remaining_pairs = materialize(
            cross_component_pairs.select("node", "other").union(
                cross_group_candidates(unresolved_sets, threshold)
            )
        )
        components = connected_components(
            verify_pairs(remaining_pairs, sets, threshold).union(components)
        )
    return add_component_root(signatures, components, "node").selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "root AS component_id",
        "node <=> root AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_groups`` component, with all its columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    kept_col = unique_column_name(docs, "kept")
    id_counts = (
        near_duplicate_groups(docs, **options)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.where("NOT kept OR count > 1").select(
            "doc_id", F.col("kept").alias(kept_col)
        )
    )
    flagged = join_lookup(docs, duplicate_ids, ["doc_id"])
    deduplicated = flagged.where(F.col(kept_col).isNull())
    if not duplicate_ids.where(kept_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(kept_col).dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*map(quoted, docs.columns))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(RaggedArray.of_bytes(batch["text"]), shingle_words)
            signatures = RaggedArray.of_matrix(forest.signatures(sets))
            digests = pa.array(
                [xxh3_128_digest(sets.row(row)) for row in range(sets.size)],
                pa.binary(),
            )
            columns = {
                "node": batch["node"],
                "size": sets.lengths,
                "digest": digests,
                "signature": signatures.as_lists(),
            }
            yield pa.record_batch(columns)

    return map_batches(
        texts,
        hash_batches,
        "node long, size long, digest binary, signature array<long>",
    )


def _get_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets for the given nodes only. ``version`` distinguishes texts that share an id."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(RaggedArray.of_bytes(batch["text"]), shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": sets.lengths,
                    "shingles": sets.as_lists(),
                }
            )

    selected_texts = join_lookup(
        texts, materialize(nodes.withColumn("wanted", F.lit(True))), ["node"]
    ).where("wanted")
    sets = map_batches(
        selected_texts, shingle_batches, "node long, size long, shingles array<long>"
    )
    return sets.withColumn("version", F.xxhash64("shingles")).dropDuplicates(
        ["node", "version"]
    )


def _select_candidate_pairs(neighbours: DataFrame, min_dense: int) -> DataFrame:
    """Pair each eligible node with up to three lower-id neighbours: the most frequent, the smallest and a random one.

    A node with no lower-id neighbour is paired with itself.
    """
    pair_filter = f"FILTER (WHERE kind IN ({SPARSE_PAIR}, {CROWDED_PAIR}))"
    # Break frequency ties by hash so they do not all resolve to the same neighbour.
    pair_hash = "xxhash64(node, other)"
    candidate_exprs = [
        f"max_by(other, trees + {pair_hash} / 2e19) {pair_filter}",
        f"min(other) {pair_filter}",
        f"min_by(other, {pair_hash}) {pair_filter}",
    ]
    is_eligible = f"bool_or(kind = {SPARSE_PAIR}) OR count_if(kind = {CROWDED_MEMBER}) >= {min_dense}"
    nodes = neighbours.groupBy("node").agg(
        F.array(*map(F.expr, candidate_exprs)).alias("picks"),
        F.expr(is_eligible).alias("open"),
    )
    candidates = nodes.where("open").selectExpr(
        "node", "explode(array_distinct(picks)) AS other"
    )
    return candidates.selectExpr("node", "coalesce(other, node) AS other")


def _collect_region_members(
    members: DataFrame, n_salts: int, member_col: Column | str, *agg_exprs: Column
) -> DataFrame:
    """Collect each region's ``members`` into up to ``n_salts`` salted lists, computing ``agg_exprs`` for each list.

    Region-level aggregates can then be computed from, and joined to, these few rows instead of every member.
    """
    salted_groups = members.withColumn(
        "lane", F.expr(f"pmod(xxhash64(node), {n_salts})")
    ).groupBy("region", "lane")
    return materialize(
        salted_groups.agg(F.collect_list(member_col).alias("members"), *agg_exprs)
    )


def _pair_with_centres(members: DataFrame, n_salts: int, min_dense: int) -> DataFrame:
    """Pair each node in at least ``min_dense`` dense regions with the most central member across those regions.

    A node's centrality is the total size of its regions. On a tie, both the smallest and the largest id are used.
    """
    member_lists = _collect_region_members(members, n_salts, "node")
    with_sizes = with_group_facts(
        member_lists,
        member_lists.groupBy("region").agg(F.expr("sum(size(members)) AS count")),
    )
    with_sizes = with_sizes.selectExpr("region", "count", "explode(members) AS node")
    nodes = with_sizes.groupBy("node").agg(
        F.collect_list("region").alias("regions"), F.sum("count").alias("centrality")
    )
    with_centrality = nodes.where(F.size("regions") >= min_dense).selectExpr(
        "node", "centrality", "explode(regions) AS region"
    )
    centre_exprs = F.expr("min((-centrality, node)) AS first"), F.expr(
        "max((centrality, node)) AS last"
    )
    member_lists = _collect_region_members(
        with_centrality, n_salts, "node", *centre_exprs
    )
    centres = member_lists.groupBy("region").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    candidate_centres = with_group_facts(
        member_lists.select("region", "members"), centres
    ).withColumn("node", F.explode("members"))
    best_centres = candidate_centres.groupBy("node").agg(
        F.expr("array_distinct(array(min(first).node, max(last).node)) AS picks")
    )
    return best_centres.selectExpr("node", "explode(picks) AS other")


def _find_cross_group_nodes(
    members: DataFrame, n_salts: int, components: DataFrame, min_dense: int
) -> DataFrame:
    """Return nodes that share at least ``min_dense`` dense regions with other components, along with their roots."""
    root_bounds = F.min("root").alias("lowest"), F.max("root").alias("highest")
    member_lists = _collect_region_members(
        add_component_root(members, components, "node"),
        n_salts,
        F.struct("node", "root"),
        *root_bounds,
    )
    mixed_regions = (
        member_lists.groupBy("region")
        .agg(F.expr("min(lowest) < max(highest) AS mixed"))
        .where("mixed")
    )
    counts = (
        with_group_facts(member_lists, mixed_regions)
        .select(F.inline("members"))
        .groupBy("node", "root")
        .count()
    )
    return counts.where(F.col("count") >= min_dense).drop("count")
