"""Merkle trees over paragraphs and sections, in SQL functions alone: roots test equality, branches locate edits.

A paragraph is what stands between line feeds, and its sentences are the leaves, so that even a text of one long
line has parts to compare. A section ends with a blank paragraph or with one whose hash says so, on average every
fourth. Those ends depend on content and not on position, so inserting a paragraph changes one section and does not
shift the others. Each level hashes under its own tag, so no leaf can pass for a branch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.llm.expressions import count_at_most, let

# Hashes below the root keep 128 bits, and a quarter of all hexadecimal hashes sort before "4".
_BRANCH_DIGITS = 32
_SECTION_BOUNDARY_THRESHOLD = "4"
_SENTENCE_BREAK = " (?<=[.!?] )"


def merkle_tree(text: Column | str) -> Column:
    """The tree of a whole text: its ``root`` and ``sections``, each a ``hash`` and ``paragraphs``.

    A paragraph has its ``number`` in the text from 0, its ``chars``, its ``hash`` and those of its ``sentences``.
    Roots are equal exactly if the texts are. Null counts as the empty text, which has one empty paragraph.
    """

    def crown(sections: Column) -> Column:
        return F.struct(
            _hash("root", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    return let(
        let(
            F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph_node),
            _build_sections,
        ),
        crown,
    )


def add_fingerprints(
    docs: DataFrame, text: str = "text", tree: str = "tree"
) -> DataFrame:
    """Add each row's ``merkle_tree`` as ``tree``, in place of any column of that name. Repeated rows stay."""
    return docs.withColumn(tree, merkle_tree(text))


def dice_similarity(tree: Column, other: Column) -> Column:
    """The Dice coefficient of two trees' distinct hashes: 1 only for equal texts, 0 without a common sentence."""

    def dice(ours: Column, theirs: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(ours, theirs))
            / (F.size(ours) + F.size(theirs))
        )

    unequal = let(
        _distinct_hashes(tree),
        lambda ours: let(_distinct_hashes(other), lambda theirs: dice(ours, theirs)),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(unequal)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """The numbers of the paragraphs of ``tree`` that stand in no changed section of ``other``.

    Only sections whose hashes differ are opened. Paragraphs that were merely moved or repeated are not listed;
    ``changed_sections`` shows those edits too. Swap the trees to find what was taken out.
    """
    ours, theirs = (
        F.flatten(changed_sections(a, b)["paragraphs"])
        for a, b in ((tree, other), (other, tree))
    )
    return _unmatched_nodes(ours, theirs)["number"]


def changed_sections(tree: Column, other: Column) -> Column:
    """The sections of ``tree`` whose hash ``other`` lacks, in order."""
    return _unmatched_nodes(tree["sections"], other["sections"])


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _branch_hash(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children, "")).substr(1, _BRANCH_DIGITS)


def _paragraph_node(text: Column, number: Column) -> Column:
    def branch(sentences: Column) -> Column:
        digest = _branch_hash("paragraph", sentences).alias("hash")
        return F.struct(
            number.alias("number"),
            F.length(text).alias("chars"),
            digest,
            sentences.alias("sentences"),
        )

    sentences = F.split(text, _SENTENCE_BREAK)
    return let(
        F.transform(
            sentences,
            lambda sentence: _hash("sentence", sentence).substr(1, _BRANCH_DIGITS),
        ),
        branch,
    )


def _build_sections(paragraphs: Column) -> Column:
    def closes(paragraph: Column) -> Column:
        is_last = paragraph["number"] == F.size(paragraphs) - 1
        return (
            (paragraph["chars"] == 0)
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | is_last
        )

    def branch(members: Column) -> Column:
        return F.struct(
            _branch_hash("section", members["hash"]).alias("hash"),
            members.alias("paragraphs"),
        )

    def between(ends: Column) -> Column:
        def section(end: Column, index: Column) -> Column:
            before = F.coalesce(F.get(ends, index - 1), F.lit(-1))
            return let(F.slice(paragraphs, before + 2, end - before), branch)

        return F.transform(ends, section)

    return let(F.filter(paragraphs, closes)["number"], between)


def _distinct_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = F.flatten(sections["paragraphs"])
    levels = (
        F.array(tree["root"]),
        sections["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    )
    return F.array_distinct(F.concat(*levels))


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """The nodes whose hash none of the others has, by binary search so that long texts cost no square."""

    def without(known: Column) -> Column:
        def is_absent(node: Column) -> Column:
            return ~F.get(known, count_at_most(known, node["hash"]) - 1).eqNullSafe(
                node["hash"]
            )

        return F.filter(nodes, is_absent)

    return let(F.sort_array(others["hash"]), without)
