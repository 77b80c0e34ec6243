"""Tests for the datasets, fitted transformers and reports that jobs export for downstream use."""

import csv
import math
import re

import numpy as np
import pandas as pd
import pytest

from fungo.learning import store
from fungo.operators.scaling import Scaler
from fungo.plans.batted_balls import file_profile
from fungo.plans.batted_balls import queries as batted_balls
from fungo.plans.home_runs import datasets
from fungo.plans.home_runs import queries as home_runs
from fungo.plans.home_runs.datasets import Preparation
from fungo.plans.wins import queries as wins
from fungo.plans.wins.cleaning import WIN_FEATURES
from fungo.plans.wins.model import WinData
from fungo.sources.schemas import BALL_FEATURES
from fungo.sources.tables import load
from tests.support import to_pandas, read_csv_folder, read_table


def test_saved_encodings_round_trip(spark, small_tables, tmp_path):
    test_df = load(spark, small_tables, "balls_test")
    expected = home_runs.ball_encoded_features(
        spark, small_tables, str(tmp_path / "all")
    ).where("split_name = 'test'")
    expected = to_pandas(expected, "uid")
    reloaded_pdf = to_pandas(
        Preparation.load(spark, str(tmp_path / "all")).transform(test_df), "uid"
    )
    np.testing.assert_array_equal(
        np.stack(reloaded_pdf.features), expected[BALL_FEATURES]
    )

    home_runs.ball_target_codes(spark, small_tables, str(tmp_path / "rates"))
    encoder = Preparation.load(spark, str(tmp_path / "rates")).codes
    assert to_pandas(encoder.transform(test_df), "uid").home_team.equals(
        expected.home_team
    )
    overall_rate = np.mean(
        [ball["is_hr"] for ball in read_table(small_tables, "balls_train")]
    )
    assert encoder.columns["pitch_type"]["unseen"] == pytest.approx(overall_rate)


def test_saved_win_scaler_round_trips(spark, small_tables, tmp_path):
    expected_pdf = to_pandas(
        wins.win_standardized_features(spark, small_tables, str(tmp_path)), "row_id"
    )
    scaler = store.read_version(
        spark,
        str(tmp_path),
        lambda _, manifest: Scaler.from_document(manifest["scaler"]),
    )
    reloaded_pdf = to_pandas(
        scaler.transform(WinData.prepare(load(spark, small_tables, "win_stats")).games),
        "row_id",
    )
    np.testing.assert_array_equal(
        np.stack(reloaded_pdf.features), expected_pdf[WIN_FEATURES]
    )


@pytest.mark.parametrize(
    ("query", "key", "first_column"),
    [(home_runs.ball_one_hot, 2, "home_team"), (wins.win_team_one_hot, 1, "off_team")],
)
def test_one_hot_vectors_are_exported_with_feature_names(
    spark, small_tables, tmp_path, query, key, first_column
):
    index_rows = sorted(query(spark, small_tables, str(tmp_path)).collect())
    names_pdf = pd.read_parquet(tmp_path / "names").sort_values("slot")
    assert (
        names_pdf.slot.tolist() == list(range(index_rows[0].n_slots))
        and names_pdf.name.is_unique
    )
    assert names_pdf.name.iloc[0].startswith(f"{first_column}_")
    for expected, row in zip(
        index_rows,
        sorted(spark.read.parquet(str(tmp_path / "inputs")).collect()),
        strict=True,
    ):
        assert row.indicators.size == len(names_pdf)
        assert set(np.flatnonzero(row.indicators.toArray())) == set(
            expected[key : key + 2]
        ) - {None}


def test_outlier_filtered_and_resampled_datasets_are_exported(
    spark, small_tables, tmp_path
):
    flagged_pdf = to_pandas(
        home_runs.ball_outlier_removal(spark, small_tables, str(tmp_path / "trimmed"))
    )
    assert flagged_pdf.is_outlier.sum() == math.ceil(len(flagged_pdf) / 100)
    assert (
        flagged_pdf.anomaly_score[flagged_pdf.is_outlier].min()
        >= flagged_pdf.anomaly_score[~flagged_pdf.is_outlier].max()
    )
    assert sorted(pd.read_parquet(tmp_path / "trimmed").uid) == sorted(
        flagged_pdf.uid[~flagged_pdf.is_outlier]
    )

    home_runs.ball_smote(spark, small_tables, str(tmp_path / "balanced"))
    balanced_pdf = pd.read_parquet(tmp_path / "balanced")
    n_majority = (flagged_pdf.is_hr == 0).sum()
    assert balanced_pdf.is_hr.value_counts().tolist() == [n_majority] * 2
    assert sorted(balanced_pdf.sample_no[balanced_pdf.origin == "real"]) == sorted(
        flagged_pdf.uid
    )

    tomek_pdf = to_pandas(
        home_runs.ball_smote_tomek(spark, small_tables, str(tmp_path / "cleaned"))
    )
    cleaned_pdf = pd.read_parquet(tmp_path / "cleaned")
    assert (
        cleaned_pdf.is_hr.value_counts().tolist()
        == [n_majority - tomek_pdf.is_removed.sum() / 2] * 2
    )
    assert len(tomek_pdf) == 2 * n_majority and cleaned_pdf[BALL_FEATURES].notna().all(
        axis=None
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_training_set_is_scaled_and_balanced_and_test_features_are_reproducible(
    spark, small_tables, tmp_path, one_hot
):
    train_df, test_df = (
        load(spark, small_tables, name) for name in ("balls_train", "balls_test")
    )
    dataset_pdf = to_pandas(
        datasets.write_training_set(train_df, test_df, str(tmp_path), one_hot),
        "sample_no",
    )
    preprocessor = Preparation.load(spark, str(tmp_path / "preparation"))
    feature_names = preprocessor.feature_names()
    assert dataset_pdf.columns[7:].tolist() == feature_names and (
        "home_team_ZUVA" in feature_names
    ) == one_hot != ("home_team" in feature_names)
    real_train_pdf = dataset_pdf[
        (dataset_pdf.split_name == "train") & (dataset_pdf.origin == "real")
    ]
    assert len(real_train_pdf) == train_df.count() - math.ceil(train_df.count() / 100)
    assert dataset_pdf.is_hr[dataset_pdf.split_name == "train"].mean() == 0.5 and set(
        dataset_pdf.base_uid.dropna()
    ) <= set(real_train_pdf.sample_no)
    np.testing.assert_allclose(real_train_pdf[feature_names].median(), 0, atol=1e-9)
    reloaded_features = np.stack(
        to_pandas(preprocessor.transform(test_df), "uid").features
    )
    np.testing.assert_array_equal(
        reloaded_features,
        dataset_pdf.loc[dataset_pdf.split_name == "test", feature_names],
    )


def compute_reference_profile(lines):
    header, *rows = [next(csv.reader([line])) for line in lines if line]
    cells_pdf = pd.DataFrame([row[: len(header)] for row in rows]).reindex(
        columns=range(len(header))
    )
    cells_pdf, lines, numeric_values = (
        cells_pdf.mask(cells_pdf.isin(file_profile.NULL_MARKERS)),
        [],
        {},
    )
    type_patterns = {
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "boolean": "True|False",
    }
    for index, name in enumerate(header):
        non_null = cells_pdf[index].dropna()
        matching_types = (
            data_type
            for data_type, pattern in type_patterns.items()
            if all(re.fullmatch(pattern, cell) for cell in non_null)
        )
        data_type = next(matching_types, "string") if len(non_null) else "string"
        numeric_values[index] = (
            non_null.astype(float)
            if data_type in ("bigint", "double")
            else pd.Series(dtype=float)
        )
        n_distinct = numeric_values[index].nunique() or non_null.nunique()
        lines.append(
            [
                index + 1,
                name,
                data_type,
                len(rows) - len(non_null),
                len(non_null),
                n_distinct,
            ]
        )
    numeric_values = pd.DataFrame(numeric_values)
    label_correlations = (
        numeric_values.corr()[header.index("is_hr")]
        if "is_hr" in header
        else [np.nan] * len(header)
    )
    return [
        [*line, *stats]
        for line, *stats in zip(
            lines, numeric_values.min(), numeric_values.max(), label_correlations
        )
    ]


def test_landing_file_profile_matches_reference(spark, small_tables):
    actual_pdf = to_pandas(
        batted_balls.csv_folder_profile(spark, small_tables), "file_name", "column_no"
    )
    lines_by_file = (
        pd.DataFrame(read_table(small_tables, "ball_file_lines"))
        .sort_values("line_no")
        .groupby("file_name")
    )
    expected_rows = [
        [name, *row]
        for name, file_pdf in lines_by_file
        if name.endswith(".csv")
        for row in compute_reference_profile(file_pdf.line_text)
    ]
    pd.testing.assert_frame_equal(
        actual_pdf,
        pd.DataFrame(expected_rows, columns=actual_pdf.columns),
        check_dtype=False,
        atol=1e-9,
    )


def test_profiles_csv_with_arbitrary_schema(spark, tmp_path):
    (tmp_path / "own.csv").write_text(
        '"a,b",y,fixed,\n1,0,0.1,x\n+1,0,.10\n31,1,1e-1,,surplus\n\nNA,1,0.1,\n'
    )
    actual_pdf = to_pandas(
        file_profile.profile_csv_files(
            spark, str(tmp_path / "own.csv"), str(tmp_path / "out"), "y", ["a,b"]
        )
    )
    actual_pdf = actual_pdf.sort_values("column_no").fillna(9)[
        ["column_name", "data_type", "n_distinct", "label_correlation"]
    ]
    expected_rows = [
        ["a,b", "bigint", 2, 1],
        ["y", "bigint", 2, 1],
        ["fixed", "double", 1, 9],
        ["", "string", 1, 9],
    ]
    assert (
        actual_pdf.values.tolist() == expected_rows
        and len(read_csv_folder(tmp_path / "out" / "correlations")) == 9
    )
    bin_counts = (
        read_csv_folder(tmp_path / "out" / "histograms")
        .set_index(["label", "bin_no"])
        .n_rows
    )
    assert len(bin_counts) == 60 and bin_counts[bin_counts > 0].to_dict() == {
        (0, 1): 2,
        (1, 30): 1,
    }
