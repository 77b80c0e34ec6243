"""The three aggregates of raw box-score lines from which all features are derived.

A *side* is one team in one game. The aggregates use only sums and minimums, so merging the results of separate
loads or micro-batches is equivalent to aggregating all their lines at once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.functions.dates import parse_compact_date
from fungo.functions.numeric import totals
from fungo.functions.rates import game_batting_rates
from fungo.sources.schemas import BATTING_COUNTERS, PITCHING_COUNTERS

SIDE_KEY = ["gid", "team"]
BATTER_DAY = ["team", "id", "game_date"]
BATTER_COUNTERS = ["n_lines", "b_pa", "b_ab", "b_k", "b_w", "b_h", "b_hr"]
BATTER_RATES = ["bat_avg", "obp", "slg"]
BATTER_RATE_PARTS = [
    f"{rate}_{part}" for rate in BATTER_RATES for part in ("sum", "count")
]


class Summaries(NamedTuple):
    batting_sides: DataFrame
    pitching_sides: DataFrame
    batter_days: DataFrame


def summarise(batting_lines: DataFrame, pitching_lines: DataFrame) -> Summaries:
    return Summaries(
        batting_sides(batting_lines),
        pitching_sides(pitching_lines),
        batter_days(batting_lines),
    )


def merge_summaries(partial_summaries: Summaries) -> Summaries:
    """Merge the unioned partial aggregates of multiple loads."""
    return Summaries(
        _sum_batting_sides(partial_summaries.batting_sides),
        _sum_pitching_sides(partial_summaries.pitching_sides),
        _sum_batter_days(partial_summaries.batter_days),
    )


def batting_sides(batting_lines: DataFrame) -> DataFrame:
    """Aggregate batting lines per team and game, using the earliest valid date. Supports streaming input."""
    return _sum_batting_sides(_with_date_and_line_count(batting_lines, "date_x"))


def pitching_sides(pitching_lines: DataFrame) -> DataFrame:
    """Aggregate pitching lines per team and game, using the earliest valid date."""
    return _sum_pitching_sides(_with_date_and_line_count(pitching_lines, "date_p"))


def batter_days(batting_lines: DataFrame) -> DataFrame:
    """Aggregate counting stats and the sum and count of each per-game rate by team, batter and date.

    Only lines with a plate appearance are included. Null batter IDs are kept because they add to the team's line count.
    """
    rate_columns = {}
    for name, rate in game_batting_rates().items():
        rate_columns |= {
            f"{name}_sum": rate,
            f"{name}_count": rate.isNotNull().cast("int"),
        }
    lines = _with_date_and_line_count(
        batting_lines.where("b_pa > 0 AND team IS NOT NULL"), "date_x"
    )
    return _sum_batter_days(
        lines.where("game_date IS NOT NULL").withColumns(rate_columns)
    )


def _with_date_and_line_count(lines: DataFrame, date_col: str) -> DataFrame:
    return lines.withColumns(
        {"game_date": parse_compact_date(date_col), "n_lines": F.lit(1)}
    )


def _sum_sides(
    df: DataFrame, attribute_cols: list[str], counters: list[str]
) -> DataFrame:
    by_side = df.where("gid IS NOT NULL AND team IS NOT NULL").groupBy(*SIDE_KEY)
    return by_side.agg(
        *(F.min(name).alias(name) for name in attribute_cols),
        *totals(["n_lines", *counters]),
    )


def _sum_batting_sides(df: DataFrame) -> DataFrame:
    return _sum_sides(df, ["opp", "game_date", "win"], BATTING_COUNTERS)


def _sum_pitching_sides(df: DataFrame) -> DataFrame:
    return _sum_sides(df, ["opp", "game_date"], PITCHING_COUNTERS)


def _sum_batter_days(df: DataFrame) -> DataFrame:
    return df.groupBy(*BATTER_DAY).agg(*totals([*BATTER_COUNTERS, *BATTER_RATE_PARTS]))
