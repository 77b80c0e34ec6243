"""Create a SparkSession and share it across concurrent jobs."""

import contextvars
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_TASK_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("fungo").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_shuffle_tasks(spark: SparkSession, shuffled_bytes: int) -> Iterator[None]:
    """Temporarily use small partitions to bound per-task memory for shuffles of up to ``shuffled_bytes``.

    Spark sizes tasks by compressed bytes, which underestimates memory for rows that expand 20x when decompressed.
    """
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(shuffled_bytes / _SMALL_TASK_BYTES),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES,
    }
    # Do not override values that are already set on the session.
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 12,
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool to submit Spark jobs concurrently. Return results keyed by item.

    Threads inherit the caller's scratch scope and job group, so canceling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
