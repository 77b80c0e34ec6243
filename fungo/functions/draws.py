"""Deterministic pseudo-random values derived from a seeded hash of a row's key.

Unlike ``rand``, they are unaffected by row order, partitioning and recomputation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a pseudo-random 64-bit integer. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(seed, salt, *key_cols), 11) / float(2**53)
