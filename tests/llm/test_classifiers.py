import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fungo.llm import queries
from fungo.llm.quality import FactorisationMachine, score_quality, train_quality
from fungo.llm.ragged import RaggedArray
from fungo.llm.saved_models import load_model, save_model
from fungo.llm.toxicity import score_toxicity, train_toxicity
from fungo.llm.training import labelled_sample
from fungo.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_pandas, pairwise_auc

# Made-up words that stand in for insults.
INSULTS = ["zorgwit", "Zorgwits", "KLAXHEAD", "klaxheaded"]
CLASSIFIERS = [
    (train_quality, score_quality, 0.95),
    (train_toxicity, score_toxicity, 0.05),
]


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def score_texts(spark, score_fn, model, texts):
    return to_pandas(
        score_fn(
            create_documents_df(spark, texts).withColumn("score", F.lit("clash")), model
        ),
        "doc_id",
    ).score.to_numpy()


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "threshold", "least"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.99),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.97),
    ],
)
def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, large_tables, tmp_path, query, label, folds, held_out, threshold, least
):
    predictions = to_pandas(query(spark, large_tables), "doc_id")
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == held_out
        for doc_id in predictions.doc_id
    ]
    assert (
        predictions.predicted == (predictions.score >= threshold)
    ).all() and predictions.score.between(0, 1).all()
    labels = pd.read_parquet(f"{large_tables}/labels.parquet")
    holdout = predictions[predictions.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).mean() >= least and pairwise_auc(
        holdout[label], holdout.score
    ) >= least

    labels.loc[labels.doc_id.isin(holdout.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{large_tables}/documents.parquet")
    docs.assign(lang="xx", source="elsewhere")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    pd.testing.assert_frame_equal(
        to_pandas(query(spark, str(tmp_path)), "doc_id"), predictions
    )


def test_factorisation_machine_margins_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4, 12))
    weights = rng.normal(size=12)
    factors = rng.normal(size=(12, 3))
    interactions = sum(
        factors[i] @ factors[j] * x[:, i] * x[:, j]
        for i, j in combinations(range(12), 2)
    )
    model = FactorisationMachine(
        np.ones(1), weights, factors, np.zeros(12), np.ones(12), ()
    )
    assert model.margins(x) == pytest.approx(1 + x @ weights + interactions)


def test_quality_model_learns_xor_only_with_feature_interactions(spark):
    def compute_accuracy(rank):
        model = train_quality(
            docs_df,
            labels_df.where("doc_id < 400"),
            "label",
            metadata=["genre"],
            rank=rank,
        )
        predictions = to_pandas(
            score_quality(docs_df, model)
            .join(labels_df, "doc_id")
            .where("doc_id >= 400")
        )
        return ((predictions.score > 0.5) == predictions.label).mean()

    texts = [f"{generate_text(n, 3)} {['sonnet', 'syntax'][n % 2]}" for n in range(600)]
    docs_df = create_documents_df(spark, texts).withColumn(
        "genre", F.expr("if(doc_id % 4 < 2, 'poetry', NULL)")
    )
    labels_df = create_labels_df(spark, [(n, int(n % 4 in (0, 3))) for n in range(600)])
    assert compute_accuracy(rank=8) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_log_count_ratios_use_document_frequency_and_insults_are_detected_at_any_position(
    spark,
):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 60)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_text(-n, 60)}"
        for n in range(500)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(500)])
    model = train_toxicity(create_documents_df(spark, texts), labels_df, "label")
    max_doc_freq = max(
        sum(stem in text.lower() for text in texts) for stem in ("zorgw", "klaxh")
    )
    assert model.ratios.max() == pytest.approx(
        np.log((max_doc_freq / 100 + 1 / 500) / (1 / 500))
    )

    long_text = generate_text(999, 5000)
    toxic_texts = ["you ZORGWITTED one", f"{long_text} {' '.join(INSULTS * 3)}"]
    clean_texts = [long_text, generate_text(998, 60), "", "zo", "rg"]
    assert (
        score_texts(spark, score_toxicity, model, toxic_texts + clean_texts) > 0.5
    ).tolist() == [True] * 2 + [False] * 5


def test_all_significant_ngrams_are_selected_and_fitted(spark):
    # Random strings stand in for insults. Each appears in four toxic texts and no clean texts.
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(120)]
    texts = [
        f"{generate_text(n, 12)} {insults[n // 5 % 120] if n % 5 == 0 else ''}"
        for n in range(2400)
    ]
    labels = [int(n % 5 == 0) for n in range(2400)]
    model = train_toxicity(
        create_documents_df(spark, texts),
        create_labels_df(spark, enumerate(labels)),
        "label",
    )
    assert len(model.grams) >= len(
        {
            word[offset : offset + n]
            for word in insults
            for n in (3, 4, 5)
            for offset in range(13 - n)
        }
    )
    assert (
        score_texts(
            spark,
            score_toxicity,
            model,
            [f"{generate_text(9999, 12)} {word}" for word in insults],
        )
        > 0.5
    ).all()

    row_indices, feature_indices, values = model.occurrences(
        RaggedArray.of_bytes([text.encode() for text in texts])
    )
    errors = score_texts(spark, score_toxicity, model, texts) - labels
    gradient = (
        model.ratios * np.bincount(feature_indices, values * errors[row_indices])
        + model.weights
    )
    assert np.abs(gradient).max() < 0.02 and abs(errors.sum()) < 0.02


def test_training_texts_are_deduplicated_before_sampling(spark):
    def fit(texts, labels):
        return train_toxicity(
            create_documents_df(spark, texts),
            create_labels_df(spark, enumerate(labels)),
            "label",
            sample_rows=50,
        )

    texts = [
        f"{generate_text(n, 20)} {INSULTS[0] if n % 5 == 0 else ''}" for n in range(50)
    ]
    labels = [int(n % 5 == 0) for n in range(50)]
    # The last duplicate of the clean text is mislabelled; the majority label overrides it.
    baseline_model = fit(texts, labels)
    model_with_duplicates = fit(texts + [texts[1]] * 200, labels + [0] * 199 + [1])
    assert (
        len(baseline_model.grams)
        and model_with_duplicates.grams.tolist() == baseline_model.grams.tolist()
    )
    assert model_with_duplicates.weights == pytest.approx(baseline_model.weights)


@pytest.mark.parametrize("toxic", [0, 1])
def test_per_language_recall_is_robust_to_large_duplicate_group(
    spark, large_tables, toxic
):
    labelled_docs = pd.read_parquet(f"{large_tables}/documents.parquet").merge(
        pd.read_parquet(f"{large_tables}/labels.parquet")
    )
    is_held_out = labelled_docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    train_docs = labelled_docs.loc[~is_held_out, ["doc_id", "text", "toxic"]]
    original_text = (
        labelled_docs[(labelled_docs.toxic == toxic) & (labelled_docs.n_chars >= 1485)]
        .sort_values(["n_chars", "doc_id"])
        .text.iloc[0]
    )
    # Synthetic duplicates make up a third of the training rows. Every other one has a number appended.
    texts = [
        original_text if n % 2 else f"{original_text} {n}"
        for n in range(len(train_docs) // 2)
    ]
    duplicates = pd.DataFrame(
        {"doc_id": -1 - np.arange(len(texts)), "text": texts, "toxic": toxic}
    )
    train_df = spark.createDataFrame(pd.concat([train_docs, duplicates]))
    model = train_toxicity(train_df, train_df)
    predictions = to_pandas(
        score_toxicity(spark.createDataFrame(labelled_docs[is_held_out]), model)
    )
    is_flagged = predictions.score >= 0.5
    recall = is_flagged[predictions.toxic == 1].groupby(predictions.lang).mean()
    assert len(recall) == 4 and recall.min() >= 0.85, recall.to_dict()
    assert is_flagged[predictions.toxic == 0].mean() <= 0.01


@pytest.mark.parametrize(("train", "score", "without_labels"), CLASSIFIERS)
def test_edge_case_rows_and_labels_produce_valid_scores(
    spark, tmp_path, train, score, without_labels
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"label": F.lit("clash"), "metadata": F.lit("clash")}
    )
    labels_df = create_labels_df(
        spark,
        [(0, 1), (1, 0), (4, 1), (4, 1), (6, None), (None, 1), (len(texts) - 1, 0)],
    )
    model = train(docs_df.union(docs_df), labels_df, "label")
    scores = score_texts(spark, score, model, texts)
    assert (
        ((scores >= 0) & (scores <= 1)).all()
        and scores[0] == scores[1]
        and scores[4] == scores[5]
    )
    save_model(spark, model, str(tmp_path))
    assert (
        score_texts(spark, score, load_model(spark, type(model), str(tmp_path)), texts)
        == scores
    ).all()
    assert not len(score_texts(spark, score, model, []))
    untrained_model = train(docs_df.limit(0), labels_df.limit(0), "label")
    assert score_texts(spark, score, untrained_model, texts) == pytest.approx(
        without_labels, abs=0.005
    )


def test_training_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = create_documents_df(spark, ["text"] * 100)
    labels_df = create_labels_df(
        spark, [*((n, n % 2) for n in range(50)), (0, 1), (60, 2), (61, None)]
    )
    assert {
        row.doc_id
        for row in labelled_sample(docs_df, labels_df, "label", 100, 0).collect()
    } == set(range(1, 50))
    assert labelled_sample(docs_df, labels_df, "label", 10, 0).count() == 10
