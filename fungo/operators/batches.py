"""Run NumPy on Arrow batches of examples, for matrix operations that SQL cannot express.

Rows stay on the executors. Only a bounded-size aggregation state per trial is collected to the driver.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructType

from fungo.functions.arrays import lookup_by_trial
from fungo.functions.draws import uniform
from fungo.operators.examples import Examples
from fungo.sources.workspace import ship_package

State = TypeVar("State")

MERGE_FAN_IN = 32
STATE_SCHEMA = StructType().add("trial", IntegerType()).add("state", BinaryType())


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the feature matrix of a non-empty batch, one row per example, with nulls converted to NaN."""
    features = batch.column("features")
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def compute_by_trial(
    df: DataFrame,
    compute: Callable[[int, np.ndarray], np.ndarray],
    width: int | None = None,
) -> Column:
    """Return a column that applies ``compute(trial, features)`` to ``df``: a double or an array of ``width`` doubles."""
    ship_package(df.sparkSession)

    @F.arrow_udf(ArrayType(DoubleType()) if width else DoubleType())
    def compute_udf(trial: pa.Array, features: pa.Array) -> pa.Array:
        trials = trial.to_numpy()
        values = np.empty((len(trials), width) if width else len(trials))
        for trial_id, batch in _split_by_trial(
            [pa.record_batch({"trial": trial, "features": features})]
        ):
            values[trials == trial_id] = compute(trial_id, feature_matrix(batch))
        flat_values = pa.array(values.ravel())
        return (
            pa.ListArray.from_arrays(np.arange(len(trials) + 1) * width, flat_values)
            if width
            else flat_values
        )

    return compute_udf("trial", "features")


def map_trials(
    df: DataFrame,
    transform: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to every batch, one trial at a time."""
    ship_package(df.sparkSession)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_loaded_modules()
        for trial, batch in _split_by_trial(batches):
            yield from transform(trial, batch)

    return df.mapInArrow(transform_partition, schema)


def reduce_trials(
    df: DataFrame,
    aggregate: Callable[[int, pa.RecordBatch], State | None],
    merge: Callable[[State, State], State],
    num_partitions: int | None = None,
) -> dict[int, State]:
    """Aggregate each batch and merge the partial states by trial, using a tree reduction for many partitions."""
    ship_package(df.sparkSession)
    num_partitions = num_partitions or df.rdd.getNumPartitions()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_loaded_modules()
        yield pack_states(
            _merge_states(
                (
                    (trial, aggregate(trial, batch))
                    for trial, batch in _split_by_trial(batches)
                ),
                merge,
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_states(
            _merge_states(
                (state for batch in batches for state in unpack_states(batch)), merge
            )
        )

    states_df = df.mapInArrow(aggregate_partition, STATE_SCHEMA)
    if num_partitions <= MERGE_FAN_IN:
        collected = states_df.collect()
    else:
        while num_partitions > MERGE_FAN_IN:
            num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
            keyed_df = states_df.withColumn(
                "merger", F.expr(f"int(spark_partition_id() div {MERGE_FAN_IN})")
            )
            states_df = keyed_df.repartitionById(num_partitions, "merger").mapInArrow(
                merge_partition, STATE_SCHEMA
            )
        # Every partition may now hold every trial; repartition by trial to collect only one state per trial.
        merged_rdd = (
            states_df.repartition("trial").mapInArrow(merge_partition, STATE_SCHEMA).rdd
        )
        collected = merged_rdd.collect()
        # Clean up now: waiting for garbage collection lets shuffle files accumulate over hundreds of training passes.
        merged_rdd.cleanShuffleDependencies()
    return _merge_states(
        ((trial, pickle.loads(state)) for trial, state in collected), merge
    )


def reduce_states(
    rdd: RDD,
    aggregate: Callable[..., State | None],
    merge: Callable[[State, State], State],
) -> dict[int, State]:
    """Aggregate like ``reduce_trials``, for an RDD of (trial, value) pairs in which each trial is contiguous."""

    def aggregate_partition(
        partition_id: int, pairs: Iterator[tuple]
    ) -> Iterator[tuple]:
        _freeze_loaded_modules()
        for trial, state in _merge_states(
            ((trial, aggregate(trial, value)) for trial, value in pairs), merge
        ).items():
            yield (trial, partition_id), state

    states_rdd = rdd.mapPartitionsWithIndex(aggregate_partition)
    num_partitions = num_reducers = rdd.getNumPartitions()
    while num_reducers > MERGE_FAN_IN:
        num_reducers = math.ceil(num_reducers / MERGE_FAN_IN)
        keyed_rdd = states_rdd.map(
            lambda pair, fan_in=MERGE_FAN_IN: (
                (pair[0][0], pair[0][1] // fan_in),
                pair[1],
            )
        )
        states_rdd = keyed_rdd.reduceByKey(merge, num_reducers)
    collected = states_rdd.collect()
    if num_reducers < num_partitions:
        states_rdd.cleanShuffleDependencies()
    return _merge_states(((trial, state) for (trial, _), state in collected), merge)


def fit_on_sample(
    examples: Examples,
    sample_size: int,
    seed: int,
    fit: Callable[[int, np.ndarray, np.ndarray], State],
) -> dict[int, State]:
    """Call ``fit(trial, features, ids)`` on a seeded sample of about ``sample_size`` rows per trial, one task each."""
    ship_package(examples.rows.sparkSession)
    fraction = lookup_by_trial(
        {trial: sample_size / num_rows for trial, num_rows in examples.sizes.items()},
        "double",
    )

    def fit_trial(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("id")
        trial = sample.column("trial")[0].as_py()
        return pa.table(
            pack_states(
                {
                    trial: fit(
                        trial, feature_matrix(sample), column_to_numpy(sample, "id")
                    )
                }
            )
        )

    sampled_df = examples.rows.where(uniform(seed, "sample", "id") < fraction)
    by_trial = sampled_df.repartitionById(
        max(examples.sizes, default=0) + 1, "trial"
    ).groupBy("trial")
    return dict(unpack_states(by_trial.applyInArrow(fit_trial, STATE_SCHEMA).toArrow()))


def pack_states(states: Mapping[int, State]) -> pa.RecordBatch:
    pickled = [
        pickle.dumps(state, pickle.HIGHEST_PROTOCOL) for state in states.values()
    ]
    return pa.record_batch(
        {
            "trial": pa.array(list(states), pa.int32()),
            "state": pa.array(pickled, pa.binary()),
        }
    )


def unpack_states(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, State]]:
    return (
        (trial.as_py(), pickle.loads(state.as_buffer()))
        for trial, state in zip(batch["trial"], batch["state"])
    )


@cache
def _freeze_loaded_modules() -> None:
    """Exclude imported libraries from the full garbage collection that follows every task. Runs once per worker.

    Traversing them takes about 50 ms, which is longer than the computation in a short training pass.
    """
    gc.collect()
    gc.freeze()


def _split_by_trial(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        trials = column_to_numpy(batch, "trial")
        distinct_trials = np.flatnonzero(np.bincount(trials))
        for trial in distinct_trials:
            yield int(trial), (
                batch if len(distinct_trials) == 1 else batch.filter(trials == trial)
            )


def _merge_states(
    states: Iterable[tuple[int, State | None]], merge: Callable[[State, State], State]
) -> dict[int, State]:
    merged = {}
    for trial, state in states:
        if state is not None:
            merged[trial] = merge(merged[trial], state) if trial in merged else state
    return merged
