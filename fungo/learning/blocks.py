"""Training rows cached as NumPy blocks, for learners that aggregate statistics over many passes."""

import math
import pickle
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fungo.functions.arrays import lookup_by_trial
from fungo.operators.batches import (
    STATE_SCHEMA,
    feature_matrix,
    pack_states,
    reduce_states,
    reduce_trials,
    column_to_numpy,
)
from fungo.operators.examples import Examples
from fungo.sources.workspace import cached, checkpointed, ship_package

Arrays = tuple[np.ndarray, ...]

# Target number of feature values per block, which is also the minimum workload that justifies a task.
BLOCK_VALUES = 2**20
_PARTITION_BYTES = 2**27


def _add(left: Arrays, right: Arrays) -> Arrays:
    return tuple(a + b for a, b in zip(left, right, strict=True))


class Blocks:
    """A cached RDD of blocks, built by calling ``encode(trial, features, labels, ids)`` on bounded chunks of each trial.

    An RDD passes its bytes directly to Python, whereas a DataFrame is replanned and converted on every pass.

    Use as a context manager. Blocks lost to executor failure are recomputed from the underlying stored data. Learners
    with a compact encoding can pass a small ``row_bytes`` to get fewer partitions, and ``stretch`` to multiply the
    block size.
    """

    def __init__(
        self,
        examples: Examples,
        encode: Callable[..., Arrays],
        n_models: int = 1,
        stretch: int = 1,
        row_bytes: int | None = None,
    ):
        self._spark = examples.rows.sparkSession
        ship_package(self._spark)
        n_trials = len(examples.sizes)
        n_rows = sum(examples.sizes.values())
        n_values = n_rows * examples.width
        n_cores = self._spark.sparkContext.defaultParallelism
        n_bytes = n_rows * (row_bytes or 8 * examples.width)
        self._partitions = math.ceil(
            max(
                min(n_cores, n_values * n_models / BLOCK_VALUES),
                n_bytes / _PARTITION_BYTES,
            )
        )
        if self._partitions > n_cores:
            self._partitions += -self._partitions % n_cores
        blocks_per_trial = max(
            math.ceil(n_values / n_trials / BLOCK_VALUES / stretch),
            self._partitions // n_trials,
        )
        # The largest partition determines pass time, so pad the block count to avoid skew when that adds few blocks.
        if blocks_per_trial > (
            block_multiple := self._partitions // math.gcd(self._partitions, n_trials)
        ):
            blocks_per_trial += -blocks_per_trial % block_multiple

        def encode_block(table: pa.Table) -> pa.Table:
            trial = table.column("trial")[0].as_py()
            block = encode(
                trial,
                feature_matrix(table),
                column_to_numpy(table, "label"),
                column_to_numpy(table, "id"),
            )
            return pa.table(pack_states({trial: block}))

        # Co-locate consecutive blocks in a partition so each task returns partial aggregates for only a few trials.
        block_offset = lookup_by_trial(
            {trial: i * blocks_per_trial for i, trial in enumerate(examples.sizes)},
            "bigint",
        )
        assigned_df = examples.rows.withColumn(
            "block", block_offset + F.expr(f"pmod(xxhash64(id), {blocks_per_trial})")
        ).withColumn(
            "partition",
            F.expr(
                f"int(block * {self._partitions} div {blocks_per_trial * n_trials})"
            ),
        )
        grouped = assigned_df.repartitionById(self._partitions, "partition").groupBy(
            "block", "partition"
        )
        blocks_rdd = grouped.applyInArrow(encode_block, STATE_SCHEMA).rdd.mapValues(
            pickle.loads
        )
        self._held = ExitStack()
        self._narrowed = ExitStack()
        self._blocks = self._whole = self._held.enter_context(cached(blocks_rdd))

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._narrowed.close()
        self._held.close()

    def total(
        self,
        compute_stats: Callable[..., Arrays],
        params: Mapping,
        merge: Callable[[Arrays, Arrays], Arrays] = _add,
    ) -> dict[int, Arrays]:
        """Aggregate ``compute_stats(params[trial], *block)`` over the blocks of each trial in ``params``."""

        def summarise(trial: int, block: Arrays) -> Arrays | None:
            return compute_stats(params[trial], *block) if trial in params else None

        return reduce_states(self._blocks, summarise, merge)

    def update(self, transform: Callable[..., Arrays], params: Mapping) -> None:
        """Replace each block with ``transform(params[trial], *block)`` and checkpoint to truncate the lineage."""
        checkpoint = checkpointed(
            self._spark, self._blocks, _make_block_mapper(transform, params)
        )
        with self._held.pop_all(), self._narrowed.pop_all():
            self._blocks = self._whole = self._held.enter_context(checkpoint)

    def narrow(self, select: Callable[..., Arrays], params: Mapping) -> None:
        """Cache the projection ``select(params[trial], *block)`` for later passes. Each call starts from full blocks."""
        self._narrowed.close()
        self._blocks = self._narrowed.enter_context(
            cached(self._whole.map(_make_block_mapper(select, params)))
        )


def _make_block_mapper(transform: Callable[..., Arrays], params: Mapping) -> Callable:
    return lambda record: (record[0], transform(params[record[0]], *record[1]))


class UncachedBlocks(AbstractContextManager):
    """Aggregates like ``Blocks`` without shuffling or caching, for a few passes over rows that are cheap to read."""

    def __init__(self, examples: Examples, encode: Callable[..., Arrays]):
        self._rows, self._encode = examples.rows, encode

    def __exit__(self, *_) -> None:
        """No resources to release."""

    def total(
        self, compute_stats: Callable[..., Arrays], params: Mapping
    ) -> dict[int, Arrays]:
        encode = self._encode

        def summarise(trial: int, batch: pa.RecordBatch) -> Arrays:
            block = encode(
                trial,
                feature_matrix(batch),
                column_to_numpy(batch, "label"),
                column_to_numpy(batch, "id"),
            )
            return compute_stats(params[trial], *block)

        return reduce_trials(self._rows, summarise, _add)
