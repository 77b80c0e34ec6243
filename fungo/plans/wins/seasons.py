"""Time-based training, validation and test splits, so that models are evaluated on later games."""

import logging
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.operators.splits import ordered_split

log = logging.getLogger(__name__)

YearRanges = Mapping[str, tuple[int, int]]

# Inclusive year range of each split. Validation and test overlap in 2022; pass custom ranges to make them disjoint.
SPLIT_YEARS: YearRanges = {
    "train": (2000, 2020),
    "validation": (2021, 2022),
    "test": (2022, 2024),
}
MIN_SPLIT_ROWS = 10


@dataclass(frozen=True)
class Split:
    """Games with ``in_train``, ``in_validation`` and ``in_test`` flags, plus the split rule and row counts."""

    games: DataFrame
    rule: str
    sizes: dict[str, int]

    def checked(self) -> "Split":
        """Warn about small splits and raise ``DataError`` if the training split is empty."""
        for name, size in self.sizes.items():
            if size < MIN_SPLIT_ROWS:
                log.warning("The %s split has only %d rows.", name, size)
        if self.sizes["train"] == 0:
            raise DataError("The training split is empty.")
        return self

    def memberships(self) -> DataFrame:
        """Return one row per (game, split) membership."""
        return explode_splits(self.games, list(self.sizes)).withColumn(
            "split_rule", F.lit(self.rule)
        )

    def report(self) -> DataFrame:
        """Report row count, date range and class balance for the full table and each split, including empty ones."""
        summary_exprs = [
            f"""struct('{name}' AS split_name, count_if({predicate}) AS n_rows,
                       count_if({predicate} AND game_date IS NULL) AS n_undated, count_if({predicate} AND win = 1) AS n_wins,
                       min(if({predicate}, game_date, NULL)) AS first_date,
                       max(if({predicate}, game_date, NULL)) AS last_date,
                       try_divide(count_if({predicate}), count(*)) AS row_share)"""
            for name, predicate in {
                "all": "true",
                **{name: f"in_{name}" for name in self.sizes},
            }.items()
        ]
        return (
            self.games.agg(F.expr(f"array({', '.join(summary_exprs)}) AS lines"))
            .select(F.inline("lines"))
            .selectExpr(
                "*",
                "try_divide(n_wins, n_rows) AS win_share",
                f"n_rows < {MIN_SPLIT_ROWS} AS too_small",
            )
        )


def split_by_year(
    games: DataFrame,
    key_cols: Sequence[str] = ("row_id",),
    years: YearRanges = SPLIT_YEARS,
) -> Split:
    """Split by the year of ``game_date``, falling back to a chronological split if any split would be empty.

    Games with a null date are assigned the median year of the remaining games.
    """
    year = F.year("game_date")
    # Years have four digits, which bounds the number of rows collected to the driver.
    counts_by_year = dict(games.groupBy(year).count().collect())
    n_undated = counts_by_year.pop(None, 0)
    if counts_by_year:
        median = _median_year(counts_by_year)
        counts_by_year[median] = counts_by_year.get(median, 0) + n_undated
        year = F.coalesce(year, F.lit(median))

    sizes = {
        name: sum(n for y, n in counts_by_year.items() if start <= y <= end)
        for name, (start, end) in years.items()
    }
    if all(sizes.values()):
        flags = {
            f"in_{name}": year.between(start, end)
            for name, (start, end) in years.items()
        }
        return Split(games.withColumns(flags), "year", sizes)

    log.warning(
        "Splitting in date order, because the split by year would have the sizes %s.",
        sizes,
    )
    split_df, sizes = split_by_date(games, key_cols)
    flags = {f"in_{name}": F.col("split_name") == name for name in sizes}
    return Split(
        split_df.withColumns(flags).drop("seq_no", "split_name"), "chronological", sizes
    )


def split_by_date(
    games: DataFrame, key_cols: Sequence[str] = ("row_id",)
) -> tuple[DataFrame, dict[str, int]]:
    """Split 70/15/15 in chronological order, sorting null dates last and breaking ties by ``key_cols``."""
    return ordered_split(games, [F.col("game_date").asc_nulls_last(), *key_cols])


def explode_splits(games: DataFrame, split_names: Sequence[str]) -> DataFrame:
    """Explode the membership flags for ``split_names`` into one row per game and ``split_name``."""
    membership_sql = ", ".join(f"if(in_{name}, '{name}', NULL)" for name in split_names)
    return games.withColumn(
        "split_name", F.expr(f"explode(array({membership_sql}))")
    ).where("split_name IS NOT NULL")


def _median_year(counts_by_year: dict[int, int]) -> float:
    years = sorted(counts_by_year)
    cum_counts = list(accumulate(counts_by_year[year] for year in years))
    return (
        sum(
            years[bisect_right(cum_counts, rank)]
            for rank in ((cum_counts[-1] - 1) // 2, cum_counts[-1] // 2)
        )
        / 2
    )
