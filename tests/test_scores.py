import numpy as np
import pandas as pd
import pytest

from fungo.operators import metrics, ordering
from fungo.plans.scores import queries, sql
from fungo.plans.scores.reports import MODEL_SPLIT_KEY
from fungo.sources.tables import create_small_df
from tests.support import (
    assert_matches_sql,
    to_pandas,
    pairwise_auc,
    read_table,
    get_query_names_with_sql,
)

PREDICTIONS_SCHEMA = "model STRING, actual INT, predicted INT, probability DOUBLE"


@pytest.mark.parametrize("name", get_query_names_with_sql(queries, sql))
def test_query_matches_reference_sql(spark, medium_tables, name):
    assert_matches_sql(spark, medium_tables, queries, sql, name)


@pytest.mark.parametrize("name", ["score_roc_curve", "score_model_comparison"])
def test_query_matches_reference_sql_when_groups_exceed_window_row_limit(
    spark, medium_tables, monkeypatch, name
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 60)
    assert_matches_sql(spark, medium_tables, queries, sql, name)


def test_metrics_handle_ties_single_class_and_extreme_or_null_probabilities(spark):
    rows = [
        *[
            ("tied", 1, 1, 0.9),
            ("tied", 1, 0, 0.4),
            ("tied", 0, 0, 0.4),
            ("tied", 0, 0, 0.1),
            ("tied", None, 1, 1.0),
        ],
        *[("certain", 1, 0, 0.0), ("certain", 0, 0, 0.0)],
        *[("one class", 1, 1, 0.9), ("one class", 1, 0, 0.2)],
        *[("labels only", 1, 1, None), ("labels only", 0, 0, None)],
    ]
    metrics_by_model = {
        row.model: row
        for row in metrics.all_metrics(
            create_small_df(spark, rows, PREDICTIONS_SCHEMA), ["model"]
        ).collect()
    }
    assert (metrics_by_model["tied"].n_rows, metrics_by_model["tied"].roc_auc) == (
        4,
        0.875,
    )
    assert (
        metrics_by_model["certain"].loss == pytest.approx(26 * np.log(2))
        and metrics_by_model["certain"].precision == 0
    )
    assert (
        metrics_by_model["one class"].roc_auc,
        metrics_by_model["one class"].loss,
    ) == (0.5, 0.5)
    assert (
        metrics_by_model["labels only"].roc_auc,
        metrics_by_model["labels only"].loss,
    ) == (1, 0)


def test_approximate_roc_curve_is_within_tolerance_of_exact_curve(spark, medium_tables):
    curves = dict(
        list(
            to_pandas(
                queries.score_roc_curve_approx(spark, medium_tables), "point_no"
            ).groupby(MODEL_SPLIT_KEY)
        )
    )
    score_log_pdf = pd.DataFrame(read_table(medium_tables, "score_log")).dropna(
        subset=["actual", "probability"]
    )
    groups = {
        key: group_pdf
        for key, group_pdf in score_log_pdf.groupby(MODEL_SPLIT_KEY)
        if group_pdf.actual.nunique() == 2
    }
    assert curves.keys() == groups.keys()
    for key, group_pdf in groups.items():
        curve, thresholds = curves[key], group_pdf.probability.unique()[:, None]
        fpr, tpr = (
            (
                group_pdf.probability[group_pdf.actual == label].to_numpy()
                >= thresholds
            ).mean(axis=1)
            for label in (0, 1)
        )
        lower_bound, upper_bound = (
            np.array(
                [
                    tpr[fpr <= x + tolerance].max(initial=0) + tolerance
                    for x in curve.fpr
                ]
            )
            for tolerance in (-0.005, 0.005)
        )
        assert (
            curve.point_no.tolist() == list(range(101))
            and curve.tpr.is_monotonic_increasing
        )
        assert (
            curve.tpr.between(lower_bound, upper_bound).all()
            and curve.tpr.iloc[-1] == 1
        )
        np.testing.assert_allclose(
            curve.approx_auc,
            pairwise_auc(group_pdf.actual, group_pdf.probability),
            atol=0.01,
        )
