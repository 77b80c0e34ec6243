"""File-based batch jobs for box scores. Inputs are Parquet or CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.operators.lookup import join_lookup
from fungo.plans.box_scores.features import build_team_game_features
from fungo.plans.box_scores.summaries import Summaries, summarise
from fungo.sources import schemas
from fungo.sources.tables import read_input, write_csv
from fungo.sources.workspace import materialize


def read_batting(spark: SparkSession, path: str) -> DataFrame:
    return read_input(
        spark, path, schemas.drop_fields(schemas.BATTING_LINES, "loaded_at")
    )


def read_pitching(spark: SparkSession, path: str) -> DataFrame:
    return read_input(
        spark, path, schemas.drop_fields(schemas.PITCHING_LINES, "id", "loaded_at")
    )


def read_summaries(
    spark: SparkSession, batting_path: str, pitching_path: str
) -> Summaries:
    """Read and aggregate both box-score files. Batting sides are materialized because several plan branches use them."""
    summaries = summarise(
        read_batting(spark, batting_path), read_pitching(spark, pitching_path)
    )
    return summaries._replace(batting_sides=materialize(summaries.batting_sides))


def with_game_details(batting_lines: DataFrame, game_info: DataFrame) -> DataFrame:
    """Left join game details onto the batting lines, preserving every line."""
    details = (
        game_info.drop("notes")
        .withColumnRenamed("date_g", "date_y")
        .withColumn("has_game_info", F.lit(True))
    )
    return join_lookup(batting_lines, details, ["gid"]).fillna({"has_game_info": False})


def merge_box_scores(
    spark: SparkSession, batting_path: str, game_info_path: str, output_path: str
) -> DataFrame:
    """Write batting lines enriched with game details, for use as the batting input of the feature build."""
    game_info = read_input(
        spark, game_info_path, schemas.drop_fields(schemas.GAME_INFO, "notes")
    )
    merged = with_game_details(read_batting(spark, batting_path), game_info)
    write_csv(merged, output_path)
    return merged


def build_features(
    spark: SparkSession, batting_path: str, pitching_path: str, output_path: str
) -> DataFrame:
    """Write the 43-column team-game feature file. The returned DataFrame also includes the game ID."""
    features = materialize(
        build_team_game_features(read_summaries(spark, batting_path, pitching_path))
    )
    write_csv(features.drop("gid"), output_path)
    return features
