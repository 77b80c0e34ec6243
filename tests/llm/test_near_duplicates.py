import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fungo.llm import components, near_duplicates, set_similarity
from fungo.llm.groups import with_group_facts
from fungo.llm.lsh_forest import CROWDED_MEMBER, Forest
from fungo.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fungo.llm.ragged import RaggedArray
from fungo.llm.words import shingle_sets
from fungo.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text


def build_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[offset : offset + shingle_size])
        for offset in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_similar_pairs(sets):
    pairs = combinations(
        [(n, shingles) for n, shingles in enumerate(sets) if shingles], 2
    )
    return [
        (b, a)
        for (a, left), (b, right) in pairs
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]


def find_groups_brute_force(texts, shingle_size):
    sets = [build_shingles(text, shingle_size) for text in texts]
    roots = find_component_roots(range(len(texts)), find_similar_pairs(sets))
    return [
        (n, len(shingles), roots[n], roots[n] == n) for n, shingles in enumerate(sets)
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def build_edge_case_corpus():
    """Build a shuffled corpus of edge cases for near-duplicate detection.

    Includes edge-case texts, pairs at and just below the similarity threshold, a transitive chain,
    a large cluster of borderline near-duplicates, and texts with shared boilerplate.
    """
    numbered_words = [f"w{n}" for n in range(1000)]
    at_threshold = [" ".join(numbered_words[:103]), " ".join(numbered_words[:83])]
    below_threshold = [
        " ".join(numbered_words[200:303]),
        " ".join(numbered_words[200:282]),
    ]
    chain = [
        " ".join(numbered_words[start : start + 103]) for start in range(400, 800, 10)
    ]
    cluster = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 5, seed)
        for seed in range(200)
    ]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(1000 + seed, 4 + seed % 40)}"
        for seed in range(200)
    ]
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *cluster,
        *boilerplate,
        *[generate_text(4, 30)] * 150,
    ]
    texts += [
        "ONE",
        "É",
        "é",
        "a b",
        "a  b\n",
        "a b c",
        long_text,
        apply_random_edits(long_text, 500, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("leaf_size", "broadcast_bytes"), [(12, 2**25), (1, 2**12)])
def test_groups_match_brute_force(spark, monkeypatch, leaf_size, broadcast_bytes):
    monkeypatch.setattr("fungo.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    texts = build_edge_case_corpus()
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts),
        shingle_words=4,
        forest=Forest(leaf_size=leaf_size),
    )
    assert sorted(map(tuple, groups_df.collect())) == find_groups_brute_force(texts, 4)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    rows = [
        (5, a),
        (9, apply_random_edits(a, 1, 0)),
        (3, b),
        (3, b),
        (4, b),
        (None, a),
        (None, a),
        (7, None),
        (8, ""),
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.select(
        F.lit("clash").alias("kept"), F.lit(None).cast("int").alias("a.b"), "*"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        3,
        5,
        7,
        8,
    ]


def test_empty_input_has_no_groups_and_undersized_forest_raises(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        near_duplicate_groups(create_documents_df(spark, []), similarity=0.3)


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [generate_text(0, 300), apply_random_edits(generate_text(0, 300), 10, 0)]
    left, right = (build_shingles(text, 5) for text in texts)
    sets = shingle_sets(RaggedArray.of_bytes([text.encode() for text in texts]), 5)
    minhashes = Forest(trees=2000).signatures(sets).view(np.uint16)
    assert np.mean(minhashes[0] == minhashes[1]) == pytest.approx(
        len(left & right) / len(left | right), abs=0.02
    )


def test_neighbour_count_is_bounded_in_dense_regions(spark):
    branches = np.random.default_rng(0).integers(40, size=3000) << 48
    signatures_df = create_small_df(
        spark,
        [(n, [7, int(b)]) for n, b in enumerate(branches)],
        "node long, signature array<long>",
    )
    neighbours_df = Forest(trees=2).neighbours(signatures_df)
    assert neighbours_df.where(f"kind = {CROWDED_MEMBER}").count() == 6000
    assert neighbours_df.where(f"kind != {CROWDED_MEMBER}").count() < 7000


def test_exact_search_and_blocked_comparison_find_all_cross_group_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(set_similarity, "SHINGLES_PER_BLOCK", 500)
    monkeypatch.setattr(set_similarity, "VISITORS_PER_SET", 5)
    rng = random.Random(1)
    sets = [set(rng.sample(range(16), rng.randint(8, 14))) for _ in range(150)]
    rows = [
        (n, 0, min(n, 100), len(shingles), sorted(shingles))
        for n, shingles in enumerate(sets)
    ]
    sets_df = create_small_df(
        spark,
        rows,
        "node long, version long, root long, size long, shingles array<long>",
    )
    edges_df = set_similarity.verify_pairs(
        set_similarity.cross_group_candidates(sets_df, Fraction(4, 5)),
        sets_df,
        Fraction(4, 5),
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        pair for pair in find_similar_pairs(sets) if min(pair) < 100
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    path = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(200, 350)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = components.connected_components(
        create_small_df(spark, edges, "a long, b long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_region_joins_batch_large_cluster_into_few_bounded_member_lists(
    spark, monkeypatch
):
    join_results = []

    def spy_with_group_facts(df, facts_df):
        joined_df = with_group_facts(df, facts_df)
        if facts_df.columns[0] == "region":
            join_results.append(joined_df.toPandas())
        return joined_df

    monkeypatch.setattr(near_duplicates, "with_group_facts", spy_with_group_facts)
    monkeypatch.setattr(near_duplicates, "NODES_PER_ROSTER", 100, raising=False)
    texts = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 5, seed)
        for seed in range(300)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), shingle_words=4
    )
    assert sorted(map(tuple, groups_df.collect())) == find_groups_brute_force(texts, 4)
    assert len(join_results) == 3
    for joined in join_results:
        assert (
            2 <= joined.region.value_counts().max() <= 3
            and joined.members.map(len).max() < 130
        )
