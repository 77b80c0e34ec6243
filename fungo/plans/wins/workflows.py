"""End-to-end pipelines from raw box scores to predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.operators.examples import Examples, assemble_features
from fungo.operators.scaling import Scaler
from fungo.plans.box_scores.features import (
    FEATURE_KEY,
    PREGAME_METRICS,
    build_pregame_features,
    build_team_game_features,
)
from fungo.plans.box_scores.jobs import read_summaries
from fungo.plans.wins.model import LEARNERS, STANDARD_MODEL, WinData, WinModel
from fungo.plans.wins.seasons import SPLIT_YEARS
from fungo.sources.tables import write_parquet
from fungo.sources.workspace import materialize


def run_win_workflow(
    spark: SparkSession, batting_path: str, pitching_path: str, output_folder: str
) -> DataFrame:
    """Write the feature table, train and save the standard win model, and score the test split."""
    features = build_team_game_features(
        read_summaries(spark, batting_path, pitching_path)
    )
    data = WinData.prepare(
        write_parquet(features, f"{output_folder}/features"), key=FEATURE_KEY
    )
    (model,) = data.fit_named(STANDARD_MODEL)
    model.save(spark, f"{output_folder}/model")
    predictions = WinModel.load(spark, f"{output_folder}/model").predict(
        data.games.where("in_test")
    )
    output_df = predictions.select(
        *FEATURE_KEY, "win", "win_probability", "predicted_outcome"
    )
    return write_parquet(output_df, f"{output_folder}/predictions")


def backtest_forecast(
    spark: SparkSession,
    batting_path: str,
    pitching_path: str,
    training_years: tuple[int, int] = SPLIT_YEARS["train"],
) -> DataFrame:
    """Train on point-in-time pregame features from ``training_years`` and forecast all later games."""
    pregame_df = build_pregame_features(
        read_summaries(spark, batting_path, pitching_path)
    )
    labeled_df = pregame_df.withColumns(
        {"id": F.xxhash64("gid", "team"), "label": F.col("win")}
    )
    games = materialize(assemble_features(labeled_df, PREGAME_METRICS))
    year = F.year("game_date")
    training = Examples.count(
        games.where(year.between(*training_years)), len(PREGAME_METRICS)
    )
    scaler = Scaler.standard(training, may_have_gaps=False)
    classifier = LEARNERS[STANDARD_MODEL].fit(training.mapped(scaler.features()))
    forecasts = classifier.score(
        scaler.transform(games.where(year > training_years[1]))
    )
    return forecasts.selectExpr(
        "gid", "team", "game_date", "win", "probability AS win_probability"
    )
