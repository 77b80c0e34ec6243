"""Test scaling, correlation, PCA, outlier detection, nearest neighbours and resampling against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from fungo.operators.examples import Examples, assemble_features
from fungo.operators.outliers import flag_outliers
from fungo.operators.scaling import Scaler
from fungo.sources.tables import create_small_df
from tests.support import create_examples, to_pandas, make_classification_data

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def feature_matrices(values):
    return arrays(
        float,
        st.tuples(st.integers(1, 40), st.just(3)),
        elements=st.sampled_from(values),
    )


def collect_feature_matrix(df, *sort_columns):
    return np.stack(to_pandas(df, *sort_columns).features)


def test_standard_scaler_imputes_nulls_first_and_zeroes_constant_features(spark):
    records = [
        (n, 0, value, 0.1, None) for n, value in enumerate([1.0, 2.0, None, 3.0, 10.0])
    ]
    df = create_small_df(
        spark,
        records,
        "id BIGINT, label INT, gappy DOUBLE, constant DOUBLE, empty DOUBLE",
    )
    training = Examples.count(assemble_features(df, ["gappy", "constant", "empty"]), 3)
    scaled = collect_feature_matrix(
        Scaler.standard(training).transform(training.rows), "id"
    )
    imputed = np.array([1, 2, 2.5, 3, 10])
    np.testing.assert_allclose(scaled[:, 0], (imputed - imputed.mean()) / imputed.std())
    assert not scaled[:, 1:].any()


def test_flags_injected_outliers_and_breaks_ties_by_lowest_id(spark):
    features, labels = make_classification_data(401)
    features[[7, 90, 200, 300, 400]] = 9 * np.sign(features[[7, 90, 200, 300, 400]])
    features[11] = features[12]
    flagged_pdf = to_pandas(
        flag_outliers(
            create_examples(
                spark, (features, labels), (np.ones((150, 5)), labels[:150])
            ),
            1,
            5,
        ),
        "trial",
        "id",
    )
    assert flagged_pdf[flagged_pdf.is_outlier].groupby("trial").id.agg(
        list
    ).tolist() == [[7, 90, 200, 300, 400], [0, 1]]
    assert (
        flagged_pdf.anomaly_score.between(0, 1).all()
        and flagged_pdf.anomaly_score[11] == flagged_pdf.anomaly_score[12]
    )
    np.testing.assert_allclose(flagged_pdf.anomaly_score[flagged_pdf.trial == 1], 0.5)
