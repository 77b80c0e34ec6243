"""Team batting and opponent pitching metrics, cumulative and by calendar week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.functions.dates import week_start
from fungo.functions.numeric import safe_divide, totals
from fungo.functions.rates import (
    batting_rates,
    batting_value_metrics,
    pitching_rates,
    pitching_war,
)
from fungo.operators.asof import totals_as_of
from fungo.sources.schemas import BATTING_COUNTERS, PITCHING_COUNTERS

TEAM_DAY_KEY = ["team", "game_date"]
OPPONENT_DAY_KEY = ["opp", "game_date"]
SIDES_PER_GAME = 2


def compute_league_averages(batting_sides: DataFrame) -> DataFrame:
    """Return one row of league totals and rates, including sides with a null date."""
    counters = ["b_h", "b_ab", "b_r", "b_pa"]
    games = batting_sides.groupBy("gid").agg(
        F.count("*").alias("n_sides"), *totals(counters)
    )
    league = games.agg(F.count("*").alias("n_games"), *totals(["n_sides", *counters]))
    return league.withColumns(
        {
            "league_avg": safe_divide("b_h", "b_ab"),
            "runs_per_pa": safe_divide("b_r", "b_pa"),
        }
    )


def compute_game_completeness(batting_sides: DataFrame) -> DataFrame:
    """Count each game's sides and the rows it contributes to the feature table."""
    games = batting_sides.groupBy("gid").agg(
        F.min("game_date").alias("first_date"),
        F.count("*").alias("n_sides"),
        F.count("game_date").alias("n_dated_sides"),
    )
    is_complete = F.col("n_sides") == SIDES_PER_GAME
    return games.withColumns(
        {
            "is_complete": is_complete,
            "n_feature_rows": F.when(is_complete, F.col("n_dated_sides")).otherwise(0),
        }
    )


def outcomes(batting_sides: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the matchup, date and result of each side with a non-null date."""
    return batting_sides.where("game_date IS NOT NULL").selectExpr(
        "gid",
        "team",
        "opp",
        "game_date",
        "b_r AS runs_scored",
        "bigint(win <=> 1) AS win",
        *keep,
    )


def compute_batting_form(
    batting_sides: DataFrame, before_day: bool = False
) -> DataFrame:
    """Compute cumulative totals, rates and value metrics across seasons, plus weekly rates, per team and game date.

    If ``before_day`` is set, totals and rates include only earlier dates.
    """
    return select_batting_metrics(
        batting_history(batting_sides, before_day),
        compute_league_batting_average(batting_sides).scalar(),
    )


def compute_league_batting_average(batting_sides: DataFrame) -> DataFrame:
    """Return the league batting average as a DataFrame with one row and one column."""
    return batting_sides.agg(safe_divide("sum(b_h)", "sum(b_ab)"))


def batting_history(batting_sides: DataFrame, before_day: bool = False) -> DataFrame:
    """Compute cumulative and weekly totals per team and game date. Each team's totals depend only on its own rows."""
    games = batting_sides.withColumn("games", F.lit(1))
    return totals_as_of(
        games,
        ["team"],
        "game_date",
        ["games", *BATTING_COUNTERS],
        before_day=before_day,
    )


def select_batting_metrics(history: DataFrame, league_avg: Column) -> DataFrame:
    """Project ``batting_history`` output into the metrics returned by ``compute_batting_form``."""
    metrics = {
        "total_games": F.col("games"),
        "total_runs": F.col("b_r"),
        "rbis": F.col("b_rbi"),
        **batting_rates(),
        **batting_value_metrics(F.col("league_avg")),
        **_add_week_suffix(batting_rates("week_")),
    }
    return (
        history.withColumn("league_avg", league_avg)
        .withColumns(metrics)
        .select(*TEAM_DAY_KEY, "week_games", *metrics)
    )


def compute_weekly_batting(batting_sides: DataFrame) -> DataFrame:
    """Compute batting rates per team and Monday-to-Sunday week."""
    by_team_week = batting_sides.where("game_date IS NOT NULL").groupBy(
        "team", week_start("game_date").alias("week_start")
    )
    weekly_totals = by_team_week.agg(
        F.count("*").alias("week_games"), *totals(BATTING_COUNTERS)
    )
    return weekly_totals.withColumns(_add_week_suffix(batting_rates())).drop(
        *BATTING_COUNTERS
    )


def with_opponent_pitching(
    games: DataFrame, pitching_sides: DataFrame, before_day: bool = False
) -> DataFrame:
    """Add the opponent's pitching rates as of ``game_date`` and for that week, or 0 if it has no pitching data."""
    return with_pitching_metrics(
        games, pitching_history(games, pitching_sides, before_day)
    )


def pitching_history(
    games: DataFrame, pitching_sides: DataFrame, before_day: bool = False
) -> DataFrame:
    """Compute cumulative and weekly totals per ``opp`` for each date it pitched or appears in ``games``."""
    opponent_pitching = pitching_sides.withColumn("opp", F.col("team"))
    return totals_as_of(
        opponent_pitching,
        ["opp"],
        "game_date",
        PITCHING_COUNTERS,
        also_on=games,
        before_day=before_day,
    )


def with_pitching_metrics(games: DataFrame, history: DataFrame) -> DataFrame:
    """Add the same metrics as ``with_opponent_pitching`` from a precomputed ``pitching_history``."""
    rates = pitching_rates()
    metrics = {
        **rates,
        "opp_war": pitching_war(rates["era"]),
        **_add_week_suffix(pitching_rates("week_")),
    }
    opponent_metrics = history.withColumns(metrics).select(*OPPONENT_DAY_KEY, *metrics)
    return games.join(opponent_metrics, OPPONENT_DAY_KEY, "left").fillna(
        0.0, list(metrics)
    )


def _add_week_suffix(rates: dict[str, Column]) -> dict[str, Column]:
    return {f"{name}_week": rate for name, rate in rates.items()}
