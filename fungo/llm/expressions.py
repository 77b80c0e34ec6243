"""Two building blocks for operators that stay within SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once. Inside a lambda it would be computed again for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_at_most(bounds: Column, key: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""

    def advance(count: Column, bit: Column) -> Column:
        further = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(bounds, further - 1) <= key, further).otherwise(count)

    return F.aggregate(
        F.sequence(F.length(F.bin(F.size(bounds))) - 1, F.lit(0), F.lit(-1)),
        F.lit(0),
        advance,
    )
