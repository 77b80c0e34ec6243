"""Data profiling: null counts, distinct counts, quartiles, histograms, class balance and correlations."""

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fungo.operators.correlation import column_moments, defined, strongest_first
from fungo.sources.tables import create_small_df

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1/4000.
_QUANTILE_ACCURACY = 4_000
_BIN_EDGE_TOLERANCE = 1e-9

# Storage type and lossless cast for each data type, used when unpivoting all columns into one table.
_STORAGE_TYPES = {
    "int": ("bigint", "bigint({})"),
    "bigint": ("bigint", "{}"),
    "boolean": ("bigint", "bigint({})"),
    "date": ("bigint", "bigint(unix_date({}))"),
    "timestamp": ("bigint", "unix_micros({})"),
    "double": ("double", "{}"),
}


def numeric_columns(df: DataFrame, leave_out: Collection[str] = ()) -> list[str]:
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in leave_out]


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's data type, null count and exact distinct count in a single scan."""
    struct_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes):
        storage_type, cast_template = _STORAGE_TYPES.get(
            dtype, ("string", "string({})")
        )
        field_exprs = (
            f"{cast_template.format(name) if field_type == storage_type else f'{field_type}(NULL)'} AS as_{field_type}"
            for field_type in ("bigint", "double", "string")
        )
        struct_exprs.append(
            f"struct({position} AS position, {name} IS NOT NULL AS is_present, {', '.join(field_exprs)})"
        )
    unpivoted_df = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    counts = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(
            F.expr("sum(if(is_present, 0, n)) AS n_missing"),
            F.expr("sum(if(is_present, n, 0)) AS n_present"),
            F.expr("count_if(is_present) AS n_distinct"),
        )
    )
    dtype_counts = Counter(dtype for _, dtype in df.dtypes)
    schema_df = create_small_df(
        df.sparkSession,
        [
            (position, name, dtype, dtype_counts[dtype])
            for position, (name, dtype) in enumerate(df.dtypes)
        ],
        "position INT, column_name STRING, data_type STRING, n_same_type INT",
    )
    return schema_df.join(counts, "position", "left").fillna(0).drop("position")


def approximate_distinct(
    df: DataFrame, group_col: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and a HyperLogLog distinct count estimate per group and column."""
    sketch = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_DISTINCT_SKETCH_BITS})"
    # An unmerged sketch's estimate depends on update order. A self-union makes it depend only on the registers.
    estimate = F.hll_sketch_estimate(F.hll_union("approx_distinct", "approx_distinct"))
    return _aggregate_per_column(
        df, group_col, columns, f"{sketch} AS approx_distinct"
    ).withColumn("approx_distinct", estimate)


def approximate_quartiles(
    df: DataFrame, group_col: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and approximate quartiles per group and numeric column."""
    sketch = f"percentile_approx(double({{0}}), array(0.25D, 0.5D, 0.75D), {_QUANTILE_ACCURACY}) AS quartiles"
    quartiles = {
        name: F.get("quartiles", index)
        for index, name in enumerate(["q25", "q50", "q75"])
    }
    return (
        _aggregate_per_column(df, group_col, columns, sketch)
        .withColumns(quartiles)
        .drop("quartiles")
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str], label_col: str, n_bins: int = 30
) -> DataFrame:
    """Compute per-class histograms over shared equal-width bins, including empty bins."""
    min_max = df.agg(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    ).first()
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, min_max)
        if low is not None
    }
    bins = create_small_df(
        df.sparkSession,
        [
            (
                name,
                index + 1,
                label,
                low + index * (high - low) / n_bins,
                low + (index + 1) * (high - low) / n_bins,
            )
            for (name, (low, high)), index, label in product(
                ranges.items(), range(n_bins), (0, 1)
            )
        ],
        f"feature STRING, bin_no INT, {label_col} BIGINT, bin_low DOUBLE, bin_high DOUBLE",
    )
    if not ranges:
        return bins.withColumn("n_rows", F.lit(0).cast("bigint"))
    bin_exprs = [
        f"if({name} IS NULL, NULL, int(least({n_bins}, "
        f"1 + floor({n_bins} * ({name} - {low}D) / {high - low}D + {_BIN_EDGE_TOLERANCE}D)))) AS {name}"
        for name, (low, high) in ranges.items()
    ]
    binned_df = df.selectExpr(label_col, *bin_exprs).unpivot(
        label_col, list(ranges), "feature", "bin_no"
    )
    counts = binned_df.groupBy("feature", "bin_no", label_col).agg(
        F.count("*").alias("n_rows")
    )
    return bins.join(counts, ["feature", "bin_no", label_col], "left").fillna(
        {"n_rows": 0}
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Compute the row count, share, balanced weight and imbalance ratio for each class of a 0/1 label."""
    counts = df.agg(
        F.expr(f"count_if({label_col} = 0) AS n0"),
        F.expr(f"count_if({label_col} = 1) AS n1"),
    )
    return (
        counts.selectExpr("*", f"stack(2, 0L, n0, 1L, n1) AS ({label_col}, n_rows)")
        .where("n_rows > 0")
        .selectExpr(
            label_col,
            "n_rows",
            "n_rows / (n0 + n1) AS class_share",
            "(n0 + n1) / ((sign(n0) + sign(n1)) * n_rows) AS balanced_weight",
            f"if({label_col} = 0, 1D, n0 / n_rows) AS ratio_weight",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation and pairwise non-null count for every ordered pair of columns."""
    moments = column_moments(df, columns)
    correlation = moments.correlation
    return create_small_df(
        df.sparkSession,
        [
            (a, b, int(moments.count[i, j]), defined(correlation[i, j]))
            for (i, a), (j, b) in product(enumerate(columns), repeat=2)
        ],
        "column_a STRING, column_b STRING, n_pairs BIGINT, correlation DOUBLE",
    )


def top_correlations(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, top_n: int = 20
) -> DataFrame:
    """Return the correlation matrix of the ``top_n`` features by absolute label correlation, with the label last."""
    columns = [*feature_cols, label_col]
    correlation = column_moments(df, columns).correlation
    abs_correlations = abs(correlation[:-1, -1])
    top_indices = strongest_first(abs_correlations, feature_cols)[
        : min(top_n, np.isfinite(abs_correlations).sum())
    ]
    pairs = product(enumerate([*top_indices, len(feature_cols)], start=1), repeat=2)
    return create_small_df(
        df.sparkSession,
        [
            (columns[a], columns[b], rank_a, rank_b, defined(correlation[a, b]))
            for (rank_a, a), (rank_b, b) in pairs
        ],
        "feature_a STRING, feature_b STRING, rank_a INT, rank_b INT, correlation DOUBLE",
    )


def _aggregate_per_column(
    df: DataFrame, group_col: Column, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate all columns before unpivoting, so only one row per group and task is shuffled."""
    struct_exprs = (
        f"struct('{name}' AS column_name, count({name}) AS n_present, {agg_template.format(name)})"
        for name in columns
    )
    aggregated_df = df.groupBy(group_col).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS lines")
    )
    return aggregated_df.select("*", F.inline("lines")).drop("lines")
