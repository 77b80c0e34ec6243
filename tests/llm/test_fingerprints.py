import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fungo.llm.fingerprints import (
    changed_paragraphs,
    changed_sections,
    add_fingerprints,
    dice_similarity,
)
from fungo.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_workers,
)


def compute_reference_hashes(text):
    """Return the root hash and the set of all node hashes of the text's Merkle tree."""
    node_hashes = []
    section_hashes = []
    section_buffer = ""
    lines = (text or "").split("\n")
    for line_number, line in enumerate(lines, 1):
        sentence_hashes = [
            sha256(f"sentence:{sentence}".encode()).hexdigest()[:32]
            for sentence in re.split("(?<=[.!?]) ", line)
        ]
        node_hashes += [
            *sentence_hashes,
            sha256(f"paragraph:{''.join(sentence_hashes)}".encode()).hexdigest()[:32],
        ]
        section_buffer += node_hashes[-1]
        if not line or node_hashes[-1][0] in "0123" or line_number == len(lines):
            section_hashes.append(
                sha256(f"section:{section_buffer}".encode()).hexdigest()[:32]
            )
            section_buffer = ""
    root = sha256(f"root:{''.join(section_hashes)}".encode()).hexdigest()
    return root, {root, *section_hashes, *node_hashes}


def compare(spark, pairs):
    pairs_df = create_small_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, new string, old string",
    )
    pairs_df = add_fingerprints(add_fingerprints(pairs_df, "new", "a"), "old", "b")
    tree_cols = (F.col("a"), F.col("b"))
    result_df = pairs_df.select(
        "n",
        dice_similarity(*tree_cols),
        changed_paragraphs(*tree_cols),
        F.size(changed_sections(*tree_cols)),
    )
    return [tuple(row[1:]) for row in sorted(result_df.collect())]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n",
        "\none",
        "a\nb",
        "b\na",
        "a.",
        "a. ",
        "a.  ",
        "a.\n",
        generate_text(0, 60_000, 2),
    ]
    fingerprints_df = add_fingerprints(
        create_documents_df(spark, texts).withColumn("tree", F.lit("clash"))
    )
    roots = [
        root
        for _, root in sorted(fingerprints_df.select("doc_id", "tree.root").collect())
    ]
    assert roots == [compute_reference_hashes(text)[0] for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert (
        not uses_python_workers(fingerprints_df)
        and add_fingerprints(create_documents_df(spark, [])).collect() == []
    )


def test_edit_is_located_and_other_sections_are_unchanged(spark):
    lines = generate_text(1, 60_000, 6).split("\n")
    changed = [*lines[:700], "changed", *lines[701:]]
    inserted = [*lines[:5], "inserted", *lines[5:]]
    edits = [changed, inserted, lines[:9] + lines[10:]]
    results = compare(spark, [("\n".join(edit), "\n".join(lines)) for edit in edits])
    assert [paragraphs for _, paragraphs, _ in results] == [[700], [5], []]
    assert all(
        0.99 < similarity < 1 and n_changed_sections <= 2
        for similarity, _, n_changed_sections in results
    )


def test_similarity_is_dice_coefficient_of_node_hashes(spark):
    text = generate_text(2, 400)
    pairs = [
        (text, text),
        (None, ""),
        (text, generate_text(3, 400)),
        (text, text[:1500]),
        ("a\nb", "b\na"),
        ("a. b", "a."),
    ]
    node_hashes = [
        [compute_reference_hashes(side)[1] for side in pair] for pair in pairs
    ]
    similarities = [similarity for similarity, _, _ in compare(spark, pairs)]
    assert similarities == pytest.approx(
        [2 * len(a & b) / (len(a) + len(b)) for a, b in node_hashes]
    )
    assert similarities[:3] == [1, 1, 0] and all(
        0 < similarity < 1 for similarity in similarities[3:]
    )
