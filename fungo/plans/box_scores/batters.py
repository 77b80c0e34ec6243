"""Cumulative batter stats per team, and point-in-time lineup strength from each team's top five batters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.numeric import safe_divide, totals
from fungo.operators.asof import top_k_as_of, totals_as_of
from fungo.plans.box_scores.clubs import TEAM_DAY_KEY
from fungo.plans.box_scores.summaries import (
    BATTER_COUNTERS,
    BATTER_RATE_PARTS,
    BATTER_RATES,
)

LINEUP_SIZE = 5
LINEUP_RATES = [f"{name}_top5" for name in (*BATTER_RATES, "k_pct", "bb_pct")]


def compute_batter_stats_to_date(batter_days: DataFrame) -> DataFrame:
    """Compute running totals and running means of per-game rates for each day a batter batted for a team."""
    return _compute_batter_stats_with_ops(batter_days.where("id IS NOT NULL"))


def get_top_batters(
    batter_days: DataFrame, games: DataFrame, k: int = LINEUP_SIZE
) -> DataFrame:
    """Return the top ``k`` batters by on-base plus slugging (OPS), with their stats, per team and day in ``games``.

    Batters who are inactive or have left the team remain eligible.
    """
    return _rank_batters_as_of(compute_batter_stats_to_date(batter_days), games, k)


def compute_lineup_strength(batter_days: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate the top five batters' rates for each team and day in ``games`` that has batting history.

    ``has_lineup`` is true if the team has at least five batter lines, regardless of the number of distinct batters.
    Lines with a null batter ID are grouped into one record that ranks last. It enters the top five only when there
    are too few identified batters to determine ``has_lineup``, and it does not contribute to the rates.
    """

    def agg_known_batters(agg_func: str, name: str) -> str:
        return f"{agg_func}(if(id IS NULL, NULL, {name}))"

    plate_appearances = agg_known_batters("sum", "b_pa")
    lineups = _rank_batters_as_of(
        _compute_batter_stats_with_ops(batter_days), games, LINEUP_SIZE
    ).groupBy(*TEAM_DAY_KEY)
    return lineups.agg(
        (F.sum("n_lines") >= LINEUP_SIZE).alias("has_lineup"),
        *(
            F.expr(agg_known_batters("avg", name)).alias(f"{name}_top5")
            for name in BATTER_RATES
        ),
        safe_divide(agg_known_batters("sum", "b_k"), plate_appearances).alias(
            "k_pct_top5"
        ),
        safe_divide(agg_known_batters("sum", "b_w"), plate_appearances).alias(
            "bb_pct_top5"
        ),
    )


def with_lineups(team_days: DataFrame, lineups: DataFrame) -> DataFrame:
    """Left join the ``compute_lineup_strength`` output onto team days. Rates are 0 until the team has a lineup."""
    rates = {name: F.expr(f"if(has_lineup, {name}, 0D)") for name in LINEUP_RATES}
    return team_days.join(lineups, TEAM_DAY_KEY, "left").withColumns(rates)


def count_lines_to_date(batter_days: DataFrame, games: DataFrame) -> DataFrame:
    """Return the cumulative count of batter lines with a plate appearance for each team and day in ``games``."""
    game_days = games.select(*TEAM_DAY_KEY, F.lit(1).alias("n_games"))
    events = batter_days.select(*TEAM_DAY_KEY, "n_lines").unionByName(
        game_days, allowMissingColumns=True
    )
    daily_counts = events.groupBy(*TEAM_DAY_KEY).agg(*totals(["n_lines", "n_games"]))
    running_total = F.sum("n_lines").over(
        Window.partitionBy("team").orderBy("game_date")
    )
    return (
        daily_counts.withColumn("n_lines", running_total)
        .where("n_games > 0")
        .drop("n_games")
    )


def _compute_batter_stats_with_ops(batter_days: DataFrame) -> DataFrame:
    running_totals = totals_as_of(
        batter_days, ["id", "team"], "game_date", [*BATTER_COUNTERS, *BATTER_RATE_PARTS]
    )
    mean_exprs = (
        f"try_divide({rate}_sum, {rate}_count) AS {rate}" for rate in BATTER_RATES
    )
    batter_stats = running_totals.selectExpr(
        "team", "id", "game_date", *BATTER_COUNTERS, *mean_exprs
    )
    return batter_stats.withColumn("ops", F.expr("obp + slg"))


def _rank_batters_as_of(batter_stats: DataFrame, games: DataFrame, k: int) -> DataFrame:
    # Compare OPS to nine decimal places so floating-point summation order cannot break ties.
    ops_sort_key = F.when(F.col("id").isNotNull(), F.rint(F.col("ops") * 1e9))
    order_by = [ops_sort_key.desc_nulls_last(), F.col("id").asc_nulls_last()]
    return top_k_as_of(batter_stats, games, "team", "id", "game_date", order_by, k)
