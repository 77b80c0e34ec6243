"""An incremental index of sharded suffix arrays, based on the logarithmic method (Bentley and Saxe, 1980).

Each level is a materialized table with one suffix array per shard, and holds 1, 2, 4, ... batches. Suffix arrays are
built for each new batch and merge-scanned against every level to find long matches. Levels of equal size are then
merged, as in a binary counter, so n batches occupy at most log2(n) + 1 levels and no suffix is sorted twice.
"""

import pickle
from contextlib import ExitStack
from functools import reduce
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.llm.ragged import RaggedArray
from fungo.llm.suffix_array import SuffixArray
from fungo.llm.tasks import prepare_tasks
from fungo.operators.batches import column_to_numpy
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import materialize, temporary_table

SPAN_COLUMNS = ["doc_id", "place", "size"]
_SHARD_RESULT_SCHEMA = "shard int, suffixes binary, spans array<struct<doc_id: long, place: long, size: long>>"


class SuffixLevels:
    """An index that finds duplicate windows of ``depth`` bytes across fragment batches. Use as a context manager."""

    def __init__(self, shards: int, depth: int):
        self.shards, self.depth = shards, depth
        self._levels: dict[int, tuple[DataFrame, ExitStack]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for level in list(self._levels):
            self._drop(level)

    @property
    def sizes(self) -> list[int]:
        """The number of batches in each level."""
        return [2**level for level in sorted(self._levels)]

    def add(self, fragments: DataFrame, keep: bool = True) -> DataFrame:
        """Index fragments (``key``, ``doc_id``, ``place``, ``text``) and return the newly detected duplicate spans.

        Spans may overlap and may belong to this batch or earlier ones. With ``keep=False`` the batch is scanned but
        not added to the index, which is useful for the final batch.
        """
        spark, depth = fragments.sparkSession, self.depth
        target_level = next(level for level in count() if level not in self._levels)

        def update_shard(
            shard_key: tuple, batch: pa.Table, stored_levels: pa.Table
        ) -> pa.Table:
            suffix_array, spans = _build_suffix_array(batch, depth)
            levels = dict(
                zip(
                    stored_levels["level"].to_pylist(),
                    (
                        pickle.loads(blob.as_buffer())
                        for blob in stored_levels["suffixes"]
                    ),
                )
            )
            for older in levels.values():
                suffix_array, matches = suffix_array.scan(older)
                spans = np.hstack([spans, matches])
            lower_levels = [
                levels[level] for level in sorted(levels) if level < target_level
            ]
            serialized = (
                pickle.dumps(
                    reduce(SuffixArray.merge, lower_levels, suffix_array.compacted())
                )
                if keep
                else None
            )
            span_list = pa.ListArray.from_arrays(
                [0, spans.shape[1]], pa.StructArray.from_arrays(spans, SPAN_COLUMNS)
            )
            return pa.table(
                {
                    "shard": pa.array(shard_key),
                    "suffixes": pa.array([serialized], pa.binary()),
                    "spans": span_list,
                }
            )

        prepare_tasks(spark)
        level_dfs = (
            df.selectExpr("shard", f"{level} AS level", "suffixes")
            for level, (df, _) in self._levels.items()
        )
        stored_levels = reduce(
            DataFrame.union,
            level_dfs,
            create_small_df(spark, [], "shard int, level int, suffixes binary"),
        )
        sharded = fragments.selectExpr(
            f"pmod(hash(key), {self.shards}) AS shard", "doc_id", "place", "text"
        )
        shard_results = (
            sharded.groupBy("shard")
            .cogroup(stored_levels.groupBy("shard"))
            .applyInArrow(update_shard, _SHARD_RESULT_SCHEMA)
        )
        with ExitStack() as stack:
            shard_results = stack.enter_context(temporary_table(shard_results))
            spans = materialize(shard_results.select(F.inline("spans")))
            if keep:
                for level in range(target_level):
                    self._drop(level)
                self._levels[target_level] = shard_results, stack.pop_all()
        return spans

    def _drop(self, level: int) -> None:
        self._levels.pop(level)[1].close()


def deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one fragment per distinct text, and the spans of all fragments whose full text occurs more than once."""
    codes = fragments["text"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    spans = [
        column_to_numpy(fragments, "doc_id"),
        column_to_numpy(fragments, "place"),
        RaggedArray.of_bytes(fragments["text"]).lengths,
    ]
    return fragments.take(first_idx), np.stack(spans)[:, counts[codes] > 1]


def _build_suffix_array(batch: pa.Table, depth: int) -> tuple[SuffixArray, np.ndarray]:
    """Build a shard's suffix array for one batch and return it with the duplicate spans within that batch."""
    if not batch.num_rows:
        spans = np.zeros((3, 0), np.int64)
        return (
            SuffixArray(
                RaggedArray.of_bytes([]),
                spans[0],
                spans[1],
                depth,
                np.zeros(0, np.int32),
            ),
            spans,
        )
    distinct, duplicate_fragment_spans = deduplicate_fragments(
        pa.concat_batches(batch.to_batches())
    )
    texts = RaggedArray.of_bytes(distinct["text"])
    suffix_array, spans = SuffixArray.build(
        texts,
        column_to_numpy(distinct, "doc_id"),
        column_to_numpy(distinct, "place"),
        depth,
    )
    return suffix_array, np.hstack([duplicate_fragment_spans, spans])
