"""Distributed row numbers and running totals for windows too large for a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.functions.numeric import totals
from fungo.sources.workspace import materialize, get_scan_size_bytes

WINDOW_ROWS = 250_000
# Materialized tables of at most WINDOW_ROWS times this many bytes are small enough to skip the row count.
_LEAST_ROW_BYTES = 8
_LEAST_TASK_BYTES = 128 * 2**10


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with far too few input splits, to increase parallelism before expensive per-row work."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        get_scan_size_bytes(df) // _LEAST_TASK_BYTES,
    )
    return (
        df.repartition(n_partitions)
        if n_partitions >= 3 and n_partitions >= 3 * df.rdd.getNumPartitions()
        else df
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers and return the result with its row count.

    Rows are range-partitioned, sorted and materialized with IDs that are consecutive within each partition. Only
    partition sizes and first IDs are collected, to compute offsets. ``order`` must have no ties between distinct rows.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    starts = list(accumulate((size for _, size, _ in partition_stats), initial=0))
    offsets = {
        index: start - first_id
        for (index, _, first_id), start in zip(partition_stats, starts)
    }
    offset_array = nested_literal(
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return (
        partitioned_df.withColumn(
            output_col, F.col("_place") + offset_array[F.col("_range")]
        ).drop("_range", "_place"),
        starts[-1],
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group inclusive running total, ``<column>_so_far``, and ``<column>_total`` for each of ``sum_cols``.

    ``order`` must be unique within a group. If no group exceeds ``WINDOW_ROWS``, a plain window is used.
    Otherwise rows are range-partitioned to that size, and each partition is offset by the preceding partitions' totals.
    """
    rows = materialize(rows)
    if get_scan_size_bytes(rows) <= WINDOW_ROWS * _LEAST_ROW_BYTES:
        return _window_running_totals(rows, group_cols, order, sum_cols)
    max_group_size, n_rows = (
        rows.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_group_size or 0) <= WINDOW_ROWS:
        return _window_running_totals(rows, group_cols, order, sum_cols)

    partitioned_df = rows.repartitionByRange(
        math.ceil(n_rows / WINDOW_ROWS), *group_cols, *order
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_cols = [*group_cols, "_range"]
    offsets_df = _window_running_totals(
        partitioned_df.groupBy(*partition_cols).agg(*totals(sum_cols)),
        group_cols,
        ["_range"],
        sum_cols,
    ).selectExpr(
        *(f"{name} AS _of_{name}" for name in partition_cols),
        *(f"{name}_so_far - {name} AS {name}_so_far" for name in sum_cols),
        *(f"{name}_total" for name in sum_cols),
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _of_{name}" for name in partition_cols)
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_cols = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(window)
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, join_condition)
        .withColumns(cumulative_cols)
        .drop("_range", *(f"_of_{name}" for name in partition_cols))
    )


def rank_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group. Groups can be of any size."""
    ranked_df = running_totals(
        rows.withColumn("_row", F.lit(1)), group_cols, order, ["_row"]
    )
    return ranked_df.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )


def _window_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for suffix, frame in frames.items()
            for name in sum_cols
        }
    )
