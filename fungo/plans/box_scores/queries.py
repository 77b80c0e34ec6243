"""Box-score queries over the standard tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.dates import week_start
from fungo.plans.box_scores import batters, clubs, features, jobs, summaries
from fungo.plans.box_scores.refresh import FeatureStore
from fungo.sources.tables import load, table_path
from fungo.sources.workspace import new_scratch_path

BACKFILL_END = datetime(2023, 1, 1, tzinfo=timezone.utc)


def box_score_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "batting_lines"), table_path(data_dir, "pitching_lines")


def team_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team-game feature file from the batting and pitching lines."""
    return jobs.build_features(
        spark, *box_score_paths(data_dir), new_scratch_path(spark)
    )


def team_game_features_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = BACKFILL_END
) -> DataFrame:
    """Backfill features from lines loaded before ``cut``, then apply the later lines incrementally."""
    store = FeatureStore(spark, new_scratch_path(spark))
    batting = load(spark, data_dir, "batting_lines")
    pitching = load(spark, data_dir, "pitching_lines")
    is_backfill = F.col("loaded_at") < F.lit(cut)
    store.apply("backfill", batting.where(is_backfill), pitching.where(is_backfill))
    store.apply("update", batting.where(~is_backfill), pitching.where(~is_backfill))
    return store.read()


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team and opponent features using only data from before each game date."""
    return features.build_pregame_features(
        jobs.read_summaries(spark, *box_score_paths(data_dir))
    )


def box_score_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join game details onto the batting lines."""
    input_paths = table_path(data_dir, "batting_lines"), table_path(
        data_dir, "game_info"
    )
    return jobs.merge_box_scores(spark, *input_paths, new_scratch_path(spark))


def team_game_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting totals per team and game."""
    return summaries.batting_sides(load(spark, data_dir, "batting_lines"))


def team_game_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitching totals per team and game."""
    return summaries.pitching_sides(load(spark, data_dir, "pitching_lines"))


def league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league batting average and runs per plate appearance."""
    return clubs.compute_league_averages(team_game_batting(spark, data_dir))


def game_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which games the feature build includes and why the others are excluded."""
    return clubs.compute_game_completeness(team_game_batting(spark, data_dir))


def team_offense_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative batting totals and rates as of each game."""
    metrics = [
        "total_games",
        "total_runs",
        "rbis",
        "bat_avg",
        "obp",
        "slg",
        "k_pct",
        "bb_pct",
    ]
    return _load_games_with_form(spark, data_dir).select(
        "gid", *clubs.TEAM_DAY_KEY, *metrics
    )


def team_value_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's value metrics (wOBA, wRC+, BsR and WAR) as of each game."""
    return _load_games_with_form(spark, data_dir).select(
        "gid", *clubs.TEAM_DAY_KEY, "woba", "wrc_plus", "bsr", "war"
    )


def team_week_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's batting rates per calendar week."""
    return clubs.compute_weekly_batting(team_game_batting(spark, data_dir))


def opponent_pitching_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponent's cumulative pitching rates as of each game."""
    metrics = ["era", "opp_k9", "opp_hr9", "opp_bb9", "opp_war"]
    return _load_games_with_pitching(spark, data_dir).select(
        "gid", "team", "opp", "game_date", *metrics
    )


def opponent_week_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponent's pitching rates for the full calendar week of each game."""
    return _load_games_with_pitching(spark, data_dir).select(
        "gid",
        "team",
        "opp",
        week_start("game_date").alias("week_start"),
        "era_week",
        "opp_k9_week",
        "opp_bb9_week",
    )


def player_batting_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative batting stats per batter and team."""
    return batters.compute_batter_stats_to_date(_load_batter_days(spark, data_dir))


def best_batters_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top five batters by OPS as of each game date."""
    top_batters = batters.get_top_batters(
        _load_batter_days(spark, data_dir), _load_games(spark, data_dir)
    )
    return top_batters.selectExpr(*clubs.TEAM_DAY_KEY, "rank AS ops_rank", "id", "ops")


def best_batter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined rates of each team's top five batters as of each game date."""
    inputs = _load_batter_days(spark, data_dir), _load_games(spark, data_dir)
    return batters.with_lineups(
        batters.count_lines_to_date(*inputs), batters.compute_lineup_strength(*inputs)
    ).drop("has_lineup")


def _load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs.outcomes(team_game_batting(spark, data_dir))


def _load_batter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batter_days(load(spark, data_dir, "batting_lines"))


def _load_games_with_form(spark: SparkSession, data_dir: str) -> DataFrame:
    sides = team_game_batting(spark, data_dir)
    return clubs.outcomes(sides).join(
        clubs.compute_batting_form(sides), clubs.TEAM_DAY_KEY
    )


def _load_games_with_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs.with_opponent_pitching(
        _load_games(spark, data_dir), team_game_pitching(spark, data_dir)
    )
