"""Tests for the as-of, ordering, lookup, split and encoding operators, including their large-data code paths."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fungo.operators import lookup, ordering, splits
from fungo.operators.asof import top_k_as_of
from fungo.operators.encoding import Indicators
from fungo.operators.profiling import approximate_distinct
from fungo.operators.quantiles import column_medians, feature_quantiles
from fungo.sources.tables import create_small_df
from tests.support import assert_same_rows, create_examples, to_pandas


def test_top_k_as_of_matches_brute_force_across_full_date_range(spark):
    rng = random.Random(1)
    days = [
        date.min,
        date.max,
        *(date(1960, 1, 1) + timedelta(int(1.04**n) + n) for n in range(330)),
    ]
    states = {
        (rng.choice("AAB"), rng.randrange(25), rng.choice(days)): rng.randrange(30)
        for _ in range(700)
    }
    expected = []
    for group in "ABC":
        for day in days:
            latest = {
                m: value
                for (g, m, valid_from), value in sorted(states.items())
                if g == group and valid_from <= day
            }
            top_members = sorted(latest, key=lambda member: (-latest[member], member))[
                :3
            ]
            expected += [
                (group, day, member, latest[member], rank)
                for rank, member in enumerate(top_members, 1)
            ]

    result_df = top_k_as_of(
        create_small_df(
            spark,
            [(*key, value) for key, value in states.items()],
            "g STRING, m INT, day DATE, value INT",
        ),
        create_small_df(
            spark,
            [(group, day) for group in "ABCA" for day in days],
            "g STRING, day DATE",
        ),
        "g",
        "m",
        "day",
        [F.desc("value"), F.col("m")],
        3,
    )
    assert sorted(
        result_df.select("g", "day", "m", "value", "rank").collect()
    ) == sorted(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df, n_rows = ordering.number_rows(
            spark.range(1_000).repartition(5), [F.desc("id")], "number"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n_rows == 1_000 and len(numbered_df.inputFiles()) > 1
    assert numbered_df.where("number = 999 - id").count() == 1_000
    assert ordering.number_rows(spark.range(0), ["id"], "number")[1] == 0


def test_running_totals_match_window_function_for_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 100)
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 50 END AS g", "id % 7 AS n"
    )
    expected_df = df.withColumns(
        {
            "n_so_far": F.sum("n").over(Window.partitionBy("g").orderBy(F.desc("id"))),
            "n_total": F.sum("n").over(Window.partitionBy("g")),
        }
    )
    assert_same_rows(
        ordering.running_totals(df, ["g"], [F.desc("id")], ["n"]), expected_df
    )


def test_lookup_above_broadcast_threshold_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(lookup, "HOT_KEY_SHARE", 0.1)
    df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "string(id) AS text")
    assert_same_rows(
        lookup.join_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("window_rows", [150, ordering.WINDOW_ROWS])
def test_quantiles_are_exact_in_every_trial(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    rng = np.random.default_rng(0)
    trials = [
        np.c_[rng.normal(size=n), rng.integers(3, size=n), np.full(n, 0.1)]
        for n in (1, 2, 400, 401)
    ]
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    quantiles = feature_quantiles(
        create_examples(
            spark, *((features, np.zeros(len(features))) for features in trials)
        ).rows,
        3,
        probabilities,
    )
    for trial, features in enumerate(trials):
        np.testing.assert_allclose(
            quantiles[trial], np.quantile(features, probabilities, axis=0), rtol=1e-12
        )


def test_medians_skip_nulls_and_empty_columns(spark):
    df = create_small_df(
        spark, [(value, None) for value in (1, 2, None, 3, 10)], "a INT, b INT"
    )
    assert column_medians(df, ["a", "b"]) == {"a": 2.5}


def make_labelled_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "int(id % 10 < 3) AS label")


def test_stratified_folds_are_balanced_shuffled_and_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 437)
    folds_pdf = to_pandas(splits.stratified_folds(df, ["id"], "label", 10, 42), "id")
    for subset_pdf in (
        folds_pdf,
        folds_pdf[folds_pdf.label == 0],
        folds_pdf[folds_pdf.label == 1],
    ):
        fold_sizes = subset_pdf.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == list(range(1, 11))
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert abs(folds_pdf.fold.corr(folds_pdf.id)) < 0.15
    assert folds_pdf.equals(
        to_pandas(
            splits.stratified_folds(df.repartition(7), ["id"], "label", 10, 42), "id"
        )
    )
    assert not folds_pdf.equals(
        to_pandas(splits.stratified_folds(df, ["id"], "label", 10, 43), "id")
    )


@pytest.mark.parametrize(("n_rows", "sizes"), [(1, (0, 0, 1)), (503, (321, 81, 101))])
def test_stratified_split_has_exact_sizes_and_preserves_class_balance(
    spark, n_rows, sizes
):
    splits_pdf = to_pandas(
        splits.stratified_split(make_labelled_df(spark, n_rows), ["id"], "label", 42)
    )
    for name, size in zip(["train", "validation", "test"], sizes):
        labels = splits_pdf.label[splits_pdf.split_name == name]
        assert (
            len(labels) == size
            and abs(labels.sum() - size * splits_pdf.label.mean()) <= 1
        )


def test_random_split_holds_out_20_percent_rounded_up(spark):
    assert Counter(
        to_pandas(splits.random_split(spark.range(101), ["id"], 42)).split_name
    ) == {"train": 80, "test": 21}


def test_one_hot_vectors_have_fixed_size_and_ignore_unseen_categories(spark):
    schema = "club STRING, pitch STRING"
    training_df = create_small_df(
        spark, [("b", "FF"), ("B", "FF"), ("é", "CU")], schema
    )
    indicators = Indicators.fit(training_df, ["club", "pitch"])
    expected_names = ["club_B", "club_b", "club_é", "pitch_CU", "pitch_FF"]
    assert sorted(indicators.names().collect()) == list(enumerate(expected_names))
    encoded_rows = indicators.with_vector(
        create_small_df(spark, [("é", "FF"), ("new", "CU"), (None, "new")], schema)
    ).collect()
    assert [row.indicators.toArray().tolist() for row in encoded_rows] == [
        [0, 0, 1, 0, 1],
        [0, 0, 0, 1, 0],
        [0] * 5,
    ]


def test_approximate_distinct_is_unaffected_by_duplicates_or_partitioning(spark):
    df = spark.range(0, 3000, numPartitions=1)
    input_dfs = [df, df.union(df), spark.range(0, 3000, numPartitions=7)]
    estimates = {
        approximate_distinct(input_df, F.lit("all"), ["id"]).first().approx_distinct
        for input_df in input_dfs
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(3000, rel=0.03)


def test_stream_uses_broadcast_join_for_frequent_categories_and_shuffle_join_for_others(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr("fungo.operators.encoding.HOT_KEY_SHARE", 0.3)
    indicators = Indicators.fit(
        create_small_df(spark, zip("abbbc"), "club STRING"), ["club"]
    )
    assert indicators.codes.columns["club"]["frequent"] == ["b"]
    create_small_df(
        spark, enumerate(["b", "c", "new", None]), "n INT, club STRING"
    ).write.parquet(str(tmp_path / "in"))
    stream_df = indicators.with_slots(
        spark.readStream.schema("n INT, club STRING").parquet(str(tmp_path / "in"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert [
        row.club_slot
        for row in sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    ] == [1, 2, None, None]
