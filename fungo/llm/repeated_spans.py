"""Exact substring deduplication (Lee et al., 2022) using a logarithmic number of suffix array levels.

1. Exact duplicates, identified by SHA-256, are marked as fully repeated, and only one copy is processed further.
2. Texts are split into content-defined fragments, so identical windows get identical keys (``fragments``). Only keys
   are shuffled at first: a fragment whose key is unique in the corpus cannot match, so its text is never indexed.
3. Skewed keys are split using longer anchors until no shard would be oversized.
4. Fragments are indexed in batches (``suffix_levels``), and the index compares the actual bytes. Keys only control
   partitioning, so a hash collision costs time but never changes the result.

The ``place`` column is a byte offset with a hash of the text in its upper 32 bits, which distinguishes rows that
share an id.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.cells import quoted
from fungo.llm.fragments import MIN_ANCHOR_BYTES, Fragments, extract_fragments
from fungo.llm.groups import with_group_facts
from fungo.llm.ragged import RaggedArray
from fungo.llm.suffix_levels import SPAN_COLUMNS, SuffixLevels, deduplicate_fragments
from fungo.llm.tasks import (
    Batches,
    make_udf,
    map_batches,
    short_lived_shuffles,
    unique_column_name,
    to_utf8_bytes,
)
from fungo.operators.batches import column_to_numpy
from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import keeps_only_result, materialize, temporary_table

SUFFIXES_PER_SHARD = 400_000
FRAGMENTS_PER_KEY = 4096

# Segment schema: a row is a fragment or, if its key is null, a span already known to be repeated.
_STRETCHES = "doc_id long, place long, size long, key long"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4, spans: str = "spans"
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by repeated substrings of at least ``min_bytes``.

    Spans are in ascending order, each with a ``start`` and an exclusive ``end`` offset into the UTF-8 text. Every
    occurrence counts, including the first, overlapping ones and those within a single document; matches never cross
    document boundaries. ``batches`` is the number of indexing batches and does not affect the result.

    A null, empty or short text has no spans. Every row is a document, even with a null or duplicate ``doc_id``, so
    duplicate rows match each other. ``spans`` replaces any column of that name, and other columns pass through.
    """
    if min_bytes < MIN_ANCHOR_BYTES or batches < 1:
        raise ValueError(
            f"Matches must have at least {MIN_ANCHOR_BYTES} bytes, and there must be a batch."
        )
    id_col, origin_col, boundaries_col = (
        unique_column_name(docs, name)
        for name in ("span_owner", "span_origin", "span_borders")
    )
    keyed = docs.withColumns(
        {
            id_col: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
            origin_col: _text_base_offset(),
        }
    )
    texts = keyed.select(id_col, origin_col, to_utf8_bytes()).toDF(
        "doc_id", "place", "text"
    )
    boundaries = _find_span_boundaries(texts, min_bytes, batches).toDF(
        id_col, origin_col, boundaries_col
    )
    starts_expr = (
        f"filter(coalesce({boundaries_col}, array()), (border, n) -> n % 2 = 0)"
    )
    spans_expr = F.expr(
        f"transform({starts_expr}, (border, n) -> named_struct('start', border, 'end', {boundaries_col}[2 * n + 1]))"
    )
    joined = join_lookup(keyed, boundaries, [id_col, origin_col]).select(
        *map(quoted, docs.columns), boundaries_col
    )
    return joined.withColumn(spans, spans_expr).drop(boundaries_col)


def bytes_outside_spans(
    rows: DataFrame, spans: str = "spans", whole_characters: bool = False
) -> Column:
    """Return each row's text bytes with its spans removed. ``whole_characters`` also drops partial characters."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            boundaries = [
                0,
                *(boundary for span in text_spans for boundary in span.values()),
                len(text),
            ]
            parts = [
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            if whole_characters and text_spans:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            cleaned_texts.append(b"".join(parts))
        return pa.array(cleaned_texts, pa.binary())

    return make_udf(rows.sparkSession, remove_spans, "binary")(to_utf8_bytes(), spans)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    A character partly covered by a span is removed entirely. A text may become empty; one without repeats is unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    with_spans = find_repeats(docs, min_bytes, batches, spans_col)
    cleaned_text = bytes_outside_spans(
        with_spans, spans_col, whole_characters=True
    ).cast("string")
    return with_spans.withColumn(
        "text", F.when(F.size(spans_col) > 0, cleaned_text).otherwise(F.col("text"))
    ).drop(spans_col)


def _text_base_offset() -> Column:
    return F.shiftleft(F.hash("text").cast("long"), 32)


@keeps_only_result
def _find_span_boundaries(texts: DataFrame, length: int, batches: int) -> DataFrame:
    """Return the id, base offset and a sorted list of span starts and ends for each text with repeats."""
    anchor_bytes = max(MIN_ANCHOR_BYTES, 2 ** (length.bit_length() - 2))
    with short_lived_shuffles(texts.sparkSession):
        duplicates = _exact_duplicate_spans(texts, length)
        flagged = join_lookup(
            texts, duplicates.where("is_spare").drop("size"), ["doc_id", "place"]
        )
        deduplicated = flagged.where("is_spare IS NULL").drop("is_spare")
        segments = _split_skewed_keys(
            _candidates(deduplicated, length, anchor_bytes), length, anchor_bytes
        )
        span_dfs = [
            duplicates.select(SPAN_COLUMNS),
            segments.where("key IS NULL").select(SPAN_COLUMNS),
        ]
        fragments = segments.where("key IS NOT NULL")
        n_suffixes = fragments.agg(F.sum(F.col("size") - length + 1)).first()[0] or 0
        with SuffixLevels(math.ceil(n_suffixes / SUFFIXES_PER_SHARD), length) as levels:
            for batch in range(batches if n_suffixes else 0):
                batch_fragments = fragments.where(
                    f"pmod(hash(doc_id), {batches}) = {batch}"
                )
                span_dfs.append(levels.add(batch_fragments, keep=batch < batches - 1))

    spans = _decode_positions(reduce(DataFrame.union, span_dfs)).withColumn(
        "end", F.col("start") + F.col("size")
    )
    span_window = Window.partitionBy("doc_id", "origin").orderBy("start", "end")
    running_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spans = spans.withColumn("reach", running_max_end)
    merged_start = F.when(
        F.col("start") > F.lag("reach", default=-1).over(span_window), F.col("start")
    )
    merged_end = F.when(
        F.col("reach") < F.lead("start", default=2**32).over(span_window),
        F.col("reach"),
    )
    grouped = spans.withColumns({"opens": merged_start, "closes": merged_end}).groupBy(
        "doc_id", "origin"
    )
    return grouped.agg(
        F.sort_array(F.concat(F.collect_list("opens"), F.collect_list("closes"))).alias(
            "borders"
        )
    )


def _exact_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each duplicated text of at least ``length`` bytes.

    ``is_spare`` is true for every copy except the one with the smallest id.
    """
    digests = texts.selectExpr(
        "doc_id",
        "place",
        "bigint(length(text)) AS size",
        "unhex(sha2(text, 256)) AS digest",
    )
    with temporary_table(digests.where(F.col("size") >= length)) as digests:
        groups = digests.groupBy("digest").agg(
            F.expr("count(*) AS copies"), F.min("doc_id").alias("first")
        )
        duplicates = with_group_facts(digests, groups.where("copies > 1"))
        return materialize(
            duplicates.selectExpr(
                *SPAN_COLUMNS, "doc_id != first AS is_spare"
            ).distinct()
        )


def _candidates(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return fragments whose key occurs more than once, with their text, plus all periodic segments."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            yield _build_fragment_batch(
                batch,
                extract_fragments(
                    RaggedArray.of_bytes(batch["text"]), length, anchor_bytes
                ),
            )

    with temporary_table(map_batches(texts, extract_segments, _STRETCHES)) as segments:
        fragments = segments.where("key IS NOT NULL")
        repeated = with_group_facts(
            fragments, fragments.groupBy("key").count().where("count > 1")
        ).drop("count")
        segments_by_doc = _decode_positions(
            repeated.unionByName(segments.where("key IS NULL"))
        ).groupBy("doc_id", "origin")
        segments_by_doc = materialize(
            segments_by_doc.agg(
                F.collect_set(F.struct("start", "size", "key")).alias("cuts")
            )
        )
    joined = texts.withColumnRenamed("place", "origin").join(
        segments_by_doc, ["doc_id", "origin"]
    )
    return materialize(
        joined.select("doc_id", "origin", "text", F.inline("cuts")).selectExpr(
            "doc_id",
            "origin + start AS place",
            "size",
            "key",
            "if(key IS NULL, NULL, substring(text, int(start) + 1, int(size))) AS text",
        )
    )


def _split_skewed_keys(
    segments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Re-split the fragments of skewed keys with progressively longer anchors until no key is skewed.

    A skewed key is salted into bounded groups, within which identical fragments are deduplicated immediately.
    Distinct fragments spread across different keys as the anchor length approaches the window length.
    """
    unskewed_dfs = []
    while True:
        counts = (
            segments.where("key IS NOT NULL")
            .groupBy("key")
            .count()
            .where(f"count > {FRAGMENTS_PER_KEY}")
        )
        skewed_keys = materialize(
            counts.selectExpr("key", f"ceil(count / {FRAGMENTS_PER_KEY}) AS salts")
        )
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, segments)
        flagged = join_lookup(segments, skewed_keys, ["key"])
        unskewed_dfs.append(flagged.where("salts IS NULL").drop("salts"))
        salted = flagged.where("salts IS NOT NULL").withColumn(
            "salt", F.expr("pmod(hash(doc_id, place), salts)")
        )
        anchor_bytes = length - (length - anchor_bytes) // 3
        segments = materialize(
            _resplit_fragments(
                salted.repartition("key", "salt").sortWithinPartitions("key"),
                length,
                anchor_bytes,
            )
        )


def _resplit_fragments(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    def resplit_batches(batches: Batches) -> Batches:
        for batch in batches:
            batch, duplicate_spans = deduplicate_fragments(batch)
            texts = RaggedArray.of_bytes(batch["text"])
            splits = extract_fragments(texts, length, anchor_bytes)
            raw, starts = (
                texts.values.tobytes(),
                texts.offsets[splits.rows] + splits.starts,
            )
            split_texts = [
                raw[start:end]
                for start, end in zip(starts.tolist(), (starts + splits.sizes).tolist())
            ]
            split_batch = _build_fragment_batch(batch, splits).append_column(
                "text", pa.array(split_texts, pa.binary())
            )
            deduplicated, new_duplicate_spans = deduplicate_fragments(
                split_batch.filter(~splits.periodic)
            )
            spans = np.hstack([duplicate_spans, new_duplicate_spans])
            null_columns = [
                pa.nulls(spans.shape[1], dtype) for dtype in (pa.int64(), pa.binary())
            ]
            yield from (
                deduplicated,
                split_batch.filter(splits.periodic),
                pa.record_batch([*spans, *null_columns], schema=split_batch.schema),
            )

    return map_batches(
        fragments.select("doc_id", "place", "text"),
        resplit_batches,
        f"{_STRETCHES}, text binary",
    )


def _build_fragment_batch(
    texts: pa.RecordBatch, fragments: Fragments
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": column_to_numpy(texts, "doc_id")[fragments.rows],
            "place": column_to_numpy(texts, "place")[fragments.rows] + fragments.starts,
            "size": fragments.sizes,
            "key": pa.array(fragments.keys, mask=fragments.periodic),
        }
    )


def _decode_positions(segments: DataFrame) -> DataFrame:
    """Unpack ``place`` into the text's base offset (``origin``) and the byte offset within that text (``start``)."""
    start = F.col("place").bitwiseAND(2**32 - 1)
    return segments.withColumns(
        {"origin": F.col("place") - start, "start": start}
    ).drop("place")
