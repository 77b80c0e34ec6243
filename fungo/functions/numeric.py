"""Safe arithmetic helpers. Operands are SQL strings, which keeps long formulas readable."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDPOINT_TOLERANCE = 1e-9


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise 0."""
    return F.expr(f"if(({denominator}) > 0, ({numerator}) / ({denominator}), 0D)")


def totals(col_names: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and coalescing null sums to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def round_half_even(value: str, decimals: int) -> Column:
    """Apply banker's rounding, treating values within floating-point tolerance of a midpoint as exact ties.

    This makes the result independent of the order in which partitions were summed.
    """
    scale = 10**decimals
    scaled = f"({value}) * {scale}D"
    midpoint = f"(floor({scaled}) + 0.5D)"
    snapped = f"if(abs({scaled} - {midpoint}) <= {MIDPOINT_TOLERANCE * scale}D, {midpoint}, {scaled})"
    # Adding zero turns -0.0 into 0.0.
    return F.expr(f"rint({snapped}) / {scale}D + 0D")


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))
