import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from fungo.learning.bayes import NaiveBayes
from fungo.learning.boosting import BoostedTrees
from fungo.learning.linear import Ridge
from fungo.operators.encoding import CategoryCodes
from fungo.operators.scaling import Scaler
from fungo.plans.home_runs import model, queries, sql
from fungo.plans.home_runs.features import union_splits, fit_category_codes
from fungo.sources.schemas import BALL_FEATURES
from fungo.sources.tables import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    read_table,
    run_sql,
    get_query_names_with_sql,
)

SMALL_BOOSTER = BoostedTrees(n_trees=3, depth=2, learning_rate=0.5)
SMALL_PARAM_GRID = {"n_trees": (2, 4), "learning_rate": (0.3, 0.8)}
QUICK_LEARNERS = {"ridge": Ridge(weighting="equal"), "naive_bayes": NaiveBayes()}


def load_expected_split(statement, data_dir, split_name="train"):
    expected_pdf = run_sql(statement, data_dir).to_pandas()
    return expected_pdf[expected_pdf.split_name == split_name].sort_values(
        "uid", ignore_index=True
    )


def compute_f1(predictions):
    actual = predictions.is_hr
    predicted = predictions.prediction_label
    return 2 * (actual * predicted).sum() / (actual + predicted).sum()


@pytest.fixture(scope="module")
def balls(spark, small_tables):
    return load(spark, small_tables, "balls_train"), load(
        spark, small_tables, "balls_test"
    )


def assert_each_row_evaluated_once(report, df):
    """Assert that every model was evaluated exactly once on each non-synthetic row."""
    labels = to_pandas(df).is_hr
    assert (
        set(report.n_rows)
        == set(report.tp + report.fp + report.fn + report.tn)
        == {len(labels)}
    )
    assert set(report.n_home_runs) == set(report.tp + report.fn) == {labels.sum()}


@pytest.mark.parametrize("name", get_query_names_with_sql(queries, sql))
def test_query_matches_sql(spark, small_tables, name):
    assert_matches_sql(spark, small_tables, queries, sql, name)


def test_saved_encodings_round_trip(spark, balls, tmp_path):
    encoder = fit_category_codes(*balls)
    encoder.save(str(tmp_path))
    unseen_categories_df = balls[1].replace({"ZUVA": "never seen", "L": "never seen"})
    reloaded_df = CategoryCodes.load(spark, str(tmp_path)).transform(
        unseen_categories_df
    )
    assert_same_rows(reloaded_df, encoder.transform(unseen_categories_df))
    assert to_pandas(balls[0]).is_hr.mean() in set(to_pandas(reloaded_df).home_team)


def test_encoding_matches_sql_when_lookup_table_is_too_large_to_broadcast(
    spark, small_tables, balls
):
    encoder = fit_category_codes(*balls)
    encoder.columns["home_team"]["bytes"] = 2**40
    encoded_df = encoder.transform(union_splits(*balls)).select(
        "split_name", "uid", "home_team", "stand"
    )
    assert_same_rows(
        encoded_df,
        run_sql(sql.BALL_ENCODED_FEATURES, small_tables).select(encoded_df.columns),
    )


def test_contributions_are_ranked_by_magnitude_then_name_and_all_zero_row_keeps_one_feature():
    contributions = {"sz_top": 0.5, "hc_x": -0.5, "launch_speed": -2.0}
    ranked_indices = model.strongest_pushes(
        pa.array(
            [
                [row.get(name, 0.0) for name in BALL_FEATURES]
                for row in (contributions, {})
            ]
        )
    )
    feature_names = [
        [BALL_FEATURES[index] for index in indices]
        for indices in ranked_indices.to_pylist()
    ]
    assert feature_names == [["launch_speed", "hc_x", "sz_top"], [min(BALL_FEATURES)]]
