"""Utilities for passing text to Python tasks in size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.llm.ragged import run_offsets
from fungo.operators.batches import column_to_numpy
from fungo.sources.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8, treating null as empty and replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents it sends each worker tens of megabytes per batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold peak memory when idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def run(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    prepare_tasks(df.sparkSession)
    return df.mapInArrow(run, schema)


def make_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so it runs once per row even if both filtered on and selected."""

    def run(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        release_memory()
        return result

    prepare_tasks(spark)
    return F.arrow_udf(run, return_type).asNondeterministic()


def sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group a sorted partition by ``keys``, streaming each group's batches so that it does not have to fit in memory."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [column_to_numpy(batch, key) for key in keys]
            for start, end in pairwise(run_offsets(*columns).tolist()):
                yield tuple(column[start].item() for column in columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Intended for blocks that materialize every step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
