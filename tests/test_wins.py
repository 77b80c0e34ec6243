from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fungo.errors import DataError, ModelError
from fungo.plans.box_scores import sql as box_score_sql
from fungo.plans.box_scores.features import PREGAME_METRICS
from fungo.plans.wins import cleaning, queries, scoring, seasons, sql
from fungo.plans.wins.cleaning import WIN_FEATURES
from fungo.plans.wins.model import WinData, WinModel
from fungo.sources import schemas
from fungo.sources.tables import load, create_small_df
from tests.support import (
    assert_matches_sql,
    create_df,
    to_pandas,
    fit_reference_logistic_regression,
    pairwise_auc,
    read_csv_folder,
    read_table,
    run_sql,
    get_query_names_with_sql,
    write_table,
)


def fit_reference_standard_model(data_dir):
    """Return the games (standardised features, split flags, win probability) and the reference predict function."""
    games = (
        run_sql(sql.WIN_STANDARDIZED_FEATURES, data_dir)
        .to_pandas()
        .sort_values("row_id", ignore_index=True)
    )
    splits = run_sql(sql.WIN_YEAR_SPLIT, data_dir).to_pandas()
    for name in ("train", "test"):
        games[f"in_{name}"] = games.row_id.isin(
            splits.row_id[splits.split_name == name]
        )
    train_games = games[games.in_train]
    model = fit_reference_logistic_regression(
        train_games[WIN_FEATURES].to_numpy(), train_games.win.to_numpy(), c=0.1
    )
    return games.assign(expected=model(games[WIN_FEATURES].to_numpy())), model


@pytest.fixture(scope="module")
def standard_model(spark, small_tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("win-model"))
    WinData.prepare(load(spark, small_tables, "win_stats")).fit_named("logistic_l2")[
        0
    ].save(spark, model_dir)
    return model_dir


def predict_reference_probabilities(
    model: WinModel, features: pd.DataFrame
) -> np.ndarray:
    values = features.reindex(columns=WIN_FEATURES).to_numpy(float)
    scaled = (
        np.where(np.isnan(values), model.scaler.fills[0], values)
        - model.scaler.centres[0]
    ) / model.scaler.spreads[0]
    weights = model.classifier.weights[0]
    return 1 / (1 + np.exp(-scaled @ weights[:-1] - weights[-1]))


@pytest.mark.parametrize("name", get_query_names_with_sql(queries, sql))
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_matches_sql(spark, small_tables, queries, sql, name)


def make_games(*years):
    return [
        {"row_id": i, "game_date": year and f"{28 - i:02d}-06-{year}", "win": i % 2}
        for i, year in enumerate(years)
    ]


@pytest.mark.parametrize(
    ("years", "rule"),
    [
        ((1999, 2020, 2020, 2021, 2022, 2025, None), "year"),
        ((2003, None, *[2001] * 9), "chronological"),
        ((None,) * 3, "chronological"),
    ],
)
def test_split_uses_year_ranges_or_chronological_fallback(
    spark, tmp_path, caplog, years, rule
):
    data_dir = write_table(tmp_path, "win_stats", make_games(*years))
    assert (
        queries.win_year_split(spark, data_dir).first().split_rule == rule
        and "has only" in caplog.text
    )
    for name in ("win_year_split", "win_split_report"):
        assert_matches_sql(spark, data_dir, queries, sql, name)


def test_split_accepts_custom_year_ranges_and_rejects_empty_training_set(spark):
    games = cleaning.parse_stats(
        create_df(spark, make_games(1990, 1991, 1992, 1992), schemas.WIN_STATS)
    )
    year_ranges = {
        "train": (1990, 1990),
        "validation": (1991, 1991),
        "test": (1992, 1992),
    }
    assert seasons.split_by_year(games, years=year_ranges).sizes == {
        "train": 1,
        "validation": 1,
        "test": 2,
    }
    with pytest.raises(DataError, match="training split is empty"):
        seasons.split_by_year(games.where("row_id = 0")).checked()


def test_derives_features_only_when_input_columns_exist(spark):
    stats = create_small_df(
        spark,
        [(10.0, 1.9, 0.3), (10.0, -0.1, 0.3)],
        "total_runs DOUBLE, era DOUBLE, obp DOUBLE",
    )
    features = cleaning.with_derived_features(stats)
    assert features.columns[3:] == ["runs_to_era_ratio"] and [
        row[3] for row in features.collect()
    ] == [5, None]


def test_standard_model_matches_reference_logistic_regression(spark, small_tables):
    games, _ = fit_reference_standard_model(small_tables)
    np.testing.assert_allclose(
        to_pandas(
            queries.win_logistic_l2(spark, small_tables), "row_id"
        ).win_probability,
        games.expected,
        rtol=1e-5,
    )


def test_cross_validation_refits_scaler_per_fold(spark, small_tables):
    games, _ = fit_reference_standard_model(small_tables)
    actual = to_pandas(queries.win_cross_validation(spark, small_tables)).merge(
        games, on=["row_id", "win"]
    )
    assert len(actual) == games.in_train.sum()
    for fold in (1, 10):
        train_games = actual[actual.fold != fold]
        held_out = actual[actual.fold == fold]
        mean = train_games[WIN_FEATURES].mean()
        std = train_games[WIN_FEATURES].std(ddof=0).where(lambda s: s > 1e-9, 1)
        model = fit_reference_logistic_regression(
            ((train_games[WIN_FEATURES] - mean) / std).to_numpy(),
            train_games.win.to_numpy(),
            0.1,
        )
        np.testing.assert_allclose(
            held_out.win_probability,
            model((held_out[WIN_FEATURES] - mean) / std),
            rtol=1e-5,
        )


@pytest.mark.parametrize("first_rows", [None, 2])
def test_scoring_imputes_from_batch_then_training_statistics(
    spark, standard_model, tmp_path, first_rows
):
    path = tmp_path / "slate.csv"
    path.write_text("era_week,war,war_week\n2.0,30,\n-1,40,\n7.0,,0.5\n")
    scoring.score_win_file(
        spark, standard_model, str(path), str(tmp_path / "out"), first_rows
    )
    if first_rows:
        expected = pd.DataFrame({"era_week": [2, 2], "war": [30, 40]})
    else:
        expected = pd.DataFrame(
            {"era_week": [2, 4.5, 7], "war": [30, 40, 35], "war_week": 0.5}
        )
        expected["team_diff_war"] = expected.war - 0.5
    actual = read_csv_folder(tmp_path / "out").sort_values("row_id")
    np.testing.assert_allclose(
        actual.win_probability,
        predict_reference_probabilities(WinModel.load(spark, standard_model), expected),
    )
    assert (
        actual.predicted_outcome
        == np.where(actual.win_probability > 0.5, "Win", "Loss")
    ).all()


def test_evaluation_writes_reports_or_scores_unlabelled_input(
    spark, small_tables, standard_model, tmp_path
):
    stats = pd.DataFrame(read_table(small_tables, "win_stats")).sort_values(
        "row_id", ignore_index=True
    )
    stats.drop(columns="win").to_csv(tmp_path / "unlabelled.csv", index=False)
    scored = to_pandas(
        scoring.evaluate_win_model(
            spark, standard_model, str(tmp_path / "unlabelled.csv"), str(tmp_path)
        ),
        "row_id",
    )
    summary = scoring.evaluate_win_model(
        spark, standard_model, f"{small_tables}/win_stats.parquet", str(tmp_path)
    ).first()
    assert (summary.n_rows, summary.tp) == (
        len(stats),
        stats.win[scored.predicted_outcome == "Win"].sum(),
    )
    assert summary.roc_auc == pytest.approx(
        pairwise_auc(stats.win, scored.win_probability)
    )
    assert read_csv_folder(tmp_path / "confusion_matrix").n_rows.sum() == len(stats)
    assert len(read_csv_folder(tmp_path / "mistakes")) == summary.fp + summary.fn
    with pytest.raises(ModelError):
        scoring.evaluate_win_model(
            spark, str(tmp_path), f"{small_tables}/win_stats.parquet", str(tmp_path)
        )


def test_request_scoring_keeps_last_duplicate_and_ignores_unknown_features(
    spark, standard_model, caplog
):
    feature_lists = [
        None,
        [],
        [("era", 3.0), ("ERA", 9.0), (None, 1.0), ("era", -1.0)],
        [("war", 5.0), ("war", None)],
    ]
    requests = [
        {
            "request_id": i,
            "features": pairs
            and [{"feature": name, "reading": value} for name, value in pairs],
        }
        for i, pairs in enumerate(feature_lists)
    ]
    model = WinModel.load(spark, standard_model)
    scored = to_pandas(
        scoring.score_requests(model, create_df(spark, requests, schemas.WIN_REQUESTS)),
        "request_id",
    )
    np.testing.assert_allclose(
        scored.win_probability,
        predict_reference_probabilities(
            model, pd.DataFrame({"era": [None, None, -1, None]})
        ),
    )
    assert "ERA" in caplog.text


def test_box_score_pipeline_matches_model_trained_on_team_game_features(
    spark, medium_tables, tmp_path
):
    features = run_sql(box_score_sql.TEAM_GAME_FEATURES, medium_tables).sort_by(
        [("gid", "ascending"), ("off_team", "ascending")]
    )
    data_dir = write_table(
        tmp_path,
        "win_stats",
        [row | {"row_id": i} for i, row in enumerate(features.to_pylist())],
    )
    games, _ = fit_reference_standard_model(data_dir)
    actual = to_pandas(
        queries.win_model_from_box_scores(spark, medium_tables), "gid", "off_team"
    )
    np.testing.assert_allclose(
        actual.win_probability, games.expected[games.in_test], rtol=1e-4
    )


def test_forecast_fits_only_on_training_seasons(spark, medium_tables):
    games = (
        run_sql(box_score_sql.PREGAME_FEATURES, medium_tables)
        .to_pandas()
        .sort_values(["gid", "team"])
    )
    year = pd.to_datetime(games.game_date).dt.year
    train_games = games[year.between(2000, 2020)]
    scaled = (
        games[PREGAME_METRICS] - train_games[PREGAME_METRICS].mean()
    ) / train_games[PREGAME_METRICS].std(ddof=0)
    model = fit_reference_logistic_regression(
        scaled.loc[train_games.index].to_numpy(), train_games.win.to_numpy(), 0.1
    )
    actual = to_pandas(
        queries.win_forecast_from_box_scores(spark, medium_tables), "gid", "team"
    )
    np.testing.assert_allclose(
        actual.win_probability, model(scaled[year > 2020]), rtol=1e-5
    )
