"""Split a corpus into byte-balanced shards with histogram sort (Kale and Krishnan, 1993), using only SQL functions.

Documents are sorted by text hash and then by id, which randomizes the corpus order and keeps duplicates adjacent.
Each iteration counts the exact bytes below a set of probe keys and adds probes only where a splitter is still too
far from its target. Iterations scan only keys and sizes; the texts are shuffled once, after all splitters are known.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.llm.expressions import count_at_most, let
from fungo.llm.tasks import shuffle_partitions, unique_column_name
from fungo.sources.workspace import temporary_table

PROBES_PER_SPLITTER = 32
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

Key = tuple[int, int]


class Splitter(NamedTuple):
    """A range boundary key, with the exact byte and row counts below it."""

    key: Key
    bytes_below: int
    rows_below: int


def shard(
    docs: DataFrame, shards: int, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 length plus one), ``shard`` and ``slot`` (the 0-based row number in the shard).

    Each shard boundary is within ``tolerance`` (a fraction of one shard's bytes) of its target, or otherwise at the
    nearest document. Duplicate texts share a shard unless that would exceed the tolerance, in which case they are
    split by ``doc_id``. Each shard is sorted as several ranges of similar byte size, so parallelism is not limited
    to ``shards`` tasks.

    A null text has size 1 and a null ``doc_id`` sorts first. Rows with the same id and text get adjacent slots in
    one shard. If there are fewer documents than shards, some shards are empty. Existing ``size``, ``shard`` and
    ``slot`` columns are overwritten.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative."
        )
    text = F.coalesce("text", F.lit(""))
    tiebreaker = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), text).alias("digest"), tiebreaker.alias("tie")
    )
    size = F.octet_length(text).cast("long") + 1
    ranges_per_shard = -(-shuffle_partitions(docs.sparkSession) // shards)
    with temporary_table(
        docs.select(sort_key.alias("key"), size.alias("size"))
    ) as sizes:
        splitters = find_splitters(sizes, shards * ranges_per_shard, tolerance / shards)

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - rows_below[index - index % ranges_per_shard]
        for index, offset in enumerate(rows_below)
    ]
    key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "sort_range")
    keyed_docs = docs.withColumn(key_col, sort_key).withColumn(
        range_col,
        _range_index([splitter.key for splitter in splitters], F.col(key_col)),
    )
    row_index = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    new_columns = {
        "size": size,
        "shard": F.floor(F.col(range_col) / ranges_per_shard).cast("int"),
        "slot": nested_literal(slot_offsets, "array<bigint>")[F.col(range_col)]
        + row_index,
    }
    return (
        keyed_docs.repartitionById(shards * ranges_per_shard, range_col)
        .withColumns(new_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard`` to a new directory as Parquet, partitioned by shard with files in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def find_splitters(sizes: DataFrame, n_ranges: int, tolerance: float) -> list[Splitter]:
    """Return sorted splitters that divide (``key``, ``size``) rows into ``n_ranges`` byte-balanced ranges.

    ``tolerance`` is a fraction of the total bytes. The probes for each target depend only on the data, so the shard
    boundaries are deterministic.
    """
    splitters: dict[int, Splitter] = {}
    probes = {(digest, _LOWEST) for digest in _evenly_spaced_ints(_LOWEST, _HIGHEST)}
    while len(splitters) < n_ranges - 1:
        buckets = _histogram(sizes, sorted(probes))
        if not buckets:
            return []
        bytes_below = list(accumulate((bucket.bytes for bucket in buckets), initial=0))
        rows_below = accumulate((bucket.rows for bucket in buckets), initial=0)
        boundaries = list(
            map(
                Splitter,
                (tuple(bucket.first) for bucket in buckets),
                bytes_below,
                rows_below,
            )
        )
        probes = set()
        for index in set(range(1, n_ranges)).difference(splitters):
            target = bytes_below[-1] * index / n_ranges
            bucket_idx = bisect_right(bytes_below, target) - 1
            nearest = min(
                boundaries[bucket_idx : bucket_idx + 2],
                key=lambda boundary: abs(boundary.bytes_below - target),
            )
            refined_probes = _probes_within(buckets[bucket_idx])
            if (
                abs(nearest.bytes_below - target) <= tolerance * bytes_below[-1]
                or not refined_probes
            ):
                splitters[index] = nearest
            else:
                probes.update(
                    refined_probes,
                    (
                        boundary.key
                        for boundary in boundaries[bucket_idx : bucket_idx + 2]
                    ),
                )
    return sorted(splitters.values())


def _histogram(sizes: DataFrame, probes: Sequence[Key]) -> list[Row]:
    """Collect the byte count, row count and min/max keys between adjacent probes, using map-side aggregation."""
    buckets = sizes.groupBy(_range_index(probes, F.col("key")).alias("cell")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(buckets.collect())


def _probes_within(bucket: Row) -> list[Key]:
    """Return probes that subdivide a bucket by text hash, or by id if all its rows have the same hash."""
    if bucket.first.digest < bucket.last.digest:
        return [
            (digest, _LOWEST)
            for digest in _evenly_spaced_ints(bucket.first.digest, bucket.last.digest)
        ]
    return [
        (bucket.first.digest, tiebreaker)
        for tiebreaker in _evenly_spaced_ints(bucket.first.tie, bucket.last.tie)
    ]


def _evenly_spaced_ints(low: int, high: int) -> set[int]:
    """Return evenly spaced integers in the interval ``(low, high]``."""
    return {
        low + (high - low) * step // PROBES_PER_SPLITTER
        for step in range(PROBES_PER_SPLITTER + 1)
    } - {low}


def _range_index(boundaries: Sequence[Key], key: Column) -> Column:
    records = [
        {"digest": digest, "tie": tiebreaker} for digest, tiebreaker in boundaries
    ]
    return let(
        key,
        lambda bound_key: count_at_most(
            nested_literal(records, "array<struct<digest: long, tie: long>>"), bound_key
        ),
    )
