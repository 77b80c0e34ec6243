"""Feature tables for training the win models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.dates import format_day_first_date
from fungo.functions.numeric import round_half_even
from fungo.functions.rates import batting_value_metrics
from fungo.plans.box_scores import batters, clubs
from fungo.plans.box_scores.summaries import Summaries
from fungo.sources.schemas import METRIC_DECIMALS

FEATURE_KEY = ["gid", "off_team"]
PREGAME_METRICS = [
    "prior_games",
    "bat_avg",
    "obp",
    "slg",
    "era",
    "opp_k9",
    "opp_bb9",
    "bat_avg_week",
    "era_week",
]

# These lineup and weekly metrics are estimated as fixed multiples of the cumulative team metric.
LINEUP_FACTORS = {
    "war": 0.1,
    "wrc_plus": 1.1,
    "opp_k9": 0.9,
    "opp_bb9": 0.9,
    "era": 1.6,
    "opp_war": 0.05,
}
WEEK_WRC_FACTOR = 0.9
# Metrics that depend on the league average.
LEAGUE_DEPENDENT_METRICS = [
    "war",
    "war_top5",
    "war_week",
    "wrc_plus",
    "wrc_plus_top5",
    "wrc_plus_week",
]


def build_team_game_features(summaries: Summaries) -> DataFrame:
    """Build the 38 rounded metrics and the outcome for each dated side of a game with exactly two sides.

    Other games produce no rows but still count toward the totals. The metrics have look-ahead bias: they
    include the game itself and the rest of its week. Use ``build_pregame_features`` for forecasting.
    """
    sides = summaries.batting_sides
    lineups = batters.compute_lineup_strength(
        summaries.batter_days, clubs.outcomes(sides)
    )
    pitching_history = clubs.pitching_history(
        clubs.outcomes(sides), summaries.pitching_sides
    )
    return assemble_features(
        sides, clubs.compute_batting_form(sides), lineups, pitching_history
    )


def assemble_features(
    sides: DataFrame,
    batting_form: DataFrame,
    lineups: DataFrame,
    pitching_history: DataFrame,
) -> DataFrame:
    """Build feature rows for complete games by joining batting ``sides`` to batting, lineup and pitching metrics."""
    n_sides = F.count("*").over(Window.partitionBy("gid"))
    games = clubs.outcomes(sides.withColumn("n_sides", n_sides), keep=["n_sides"])
    return (
        clubs.with_pitching_metrics(games, pitching_history)
        .where(F.col("n_sides") == clubs.SIDES_PER_GAME)
        .join(batters.with_lineups(batting_form, lineups), clubs.TEAM_DAY_KEY)
        .withColumns(_build_estimate_columns())
        .select(
            "gid",
            format_day_first_date("game_date").alias("game_date"),
            F.col("team").alias("off_team"),
            F.col("opp").alias("def_team"),
            *map(_round_metric, METRIC_DECIMALS),
            "runs_scored",
            "win",
        )
    )


def revalued_days(
    batting_history: DataFrame, old_average: float, new_average: float
) -> DataFrame:
    """Return the (team, date) keys where the new league average changes a rounded metric. Requires no shuffle."""
    estimates = {
        name: column
        for name, column in _build_estimate_columns().items()
        if name in LEAGUE_DEPENDENT_METRICS
    }
    team_days = batting_history.withColumns(
        {"total_games": F.col("games"), "has_lineup": F.lit(True)}
    )
    for name, average in {"old": old_average, "new": new_average}.items():
        with_metrics = team_days.withColumns(
            batting_value_metrics(F.lit(average))
        ).withColumns(estimates)
        team_days = with_metrics.withColumn(
            name, F.struct(*map(_round_metric, LEAGUE_DEPENDENT_METRICS))
        )
    return team_days.where("NOT old <=> new").select(*clubs.TEAM_DAY_KEY)


def build_pregame_features(summaries: Summaries) -> DataFrame:
    """Build team batting and opponent pitching features for each dated side, using only earlier dates."""
    games = clubs.outcomes(summaries.batting_sides)
    batting_form = clubs.compute_batting_form(summaries.batting_sides, before_day=True)
    return (
        clubs.with_opponent_pitching(games, summaries.pitching_sides, before_day=True)
        .join(
            batting_form.withColumnRenamed("total_games", "prior_games"),
            clubs.TEAM_DAY_KEY,
        )
        .select("gid", *clubs.TEAM_DAY_KEY, *PREGAME_METRICS, "win")
    )


def _build_estimate_columns() -> dict[str, Column]:
    lineup_exprs = {
        f"{name}_top5": f"if(has_lineup, {factor}D * {name}, 0D)"
        for name, factor in LINEUP_FACTORS.items()
    }
    weekly_exprs = {
        f"{name}_week": f"{name} * week_games / total_games"
        for name in ("war", "opp_war")
    }
    exprs = {
        **lineup_exprs,
        **weekly_exprs,
        "wrc_plus_week": f"{WEEK_WRC_FACTOR}D * wrc_plus",
    }
    return {name: F.expr(expr) for name, expr in exprs.items()}


def _round_metric(measure: str) -> Column:
    decimals = METRIC_DECIMALS[measure]
    return (
        round_half_even(measure, decimals)
        .cast("double" if decimals else "bigint")
        .alias(measure)
    )
