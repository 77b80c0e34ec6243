"""Skew-aware joins against lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.001


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, using the actual lengths of its strings and numeric arrays."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
    return F.expr(" + ".join(size_exprs))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int | None = None,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per join key and be cheap to rescan.

    The lookup table is broadcast if it is small; its size is estimated unless ``lookup_bytes`` is given. For larger
    tables, only the entries for hot keys (at most ``1 / HOT_KEY_SHARE``) are broadcast and the rest use a shuffle
    join, so a hot key, including null, is never shuffled to a single task. Hot keys cannot be detected on a stream,
    so streaming callers must pass ``is_hot_key``, a predicate that matches only a few keys.
    """
    join_keys = list(join_keys)
    if lookup_bytes is None:
        lookup_bytes = (
            lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
        )
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), join_keys, "left")

    if is_hot_key is None:
        key_hash = f"xxhash64({', '.join(join_keys)})"
        hot_hashes = (
            rows.selectExpr(f"{key_hash} AS digest")
            .freqItems(["digest"], HOT_KEY_SHARE)
            .first()[0]
        )
        is_hot_key = F.expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )
    is_hot_key = F.coalesce(is_hot_key, F.lit(True))
    hot_joined_df = rows.where(is_hot_key).join(
        F.broadcast(lookup_df.where(is_hot_key)), join_keys, "left"
    )
    return (
        rows.where(~is_hot_key)
        .join(lookup_df, join_keys, "left")
        .unionByName(hot_joined_df)
    )
