"""Expressions for working with feature arrays and embedding fitted parameters as literals in the query plan."""

import json
from collections.abc import Callable, Iterable, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from fungo.functions.cells import quoted


def nested_literal(values: list, ddl: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string that Catalyst parses once during optimization."""
    return F.from_json(F.lit(json.dumps(values, allow_nan=False)), ddl)


def lookup_by_trial(
    values: Mapping[int, ArrayLike], ddl: str = "array<double>"
) -> Column:
    """Look up the row's ``trial`` in ``values``, returning null if it is missing."""
    trial_ids = range(max(values, default=0) + 1)
    lookup_table = [
        np.asarray(values[trial]).tolist() if trial in values else None
        for trial in trial_ids
    ]
    return F.get(nested_literal(lookup_table, f"array<{ddl}>"), "trial")


def columns_to_array(col_names: Iterable[str]) -> Column:
    """Combine numeric or boolean columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in col_names)})"
    )


def array_to_columns(
    col_names: Iterable[str], array_col: str = "features"
) -> list[Column]:
    """Expand an array into one named column per element."""
    return [
        F.expr(f"{array_col}[{index}] AS {quoted(name)}")
        for index, name in enumerate(col_names)
    ]


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst would otherwise recompute an expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))
