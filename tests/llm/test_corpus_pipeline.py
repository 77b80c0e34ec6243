import numpy as np
import pandas as pd

from corpus_pipeline import PIPELINE_STAGES, run
from fungo.llm.tables import load
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import materialize
from tests.llm.test_near_duplicates import find_groups_brute_force
from tests.llm.test_repeated_spans import find_repeats_brute_force
from tests.support import to_pandas


def test_each_stage_processes_previous_stage_output(spark, medium_tables, tokenizer):
    docs_df = load(spark, medium_tables, "documents")
    edge_cases_df = create_small_df(
        spark, [(5000, None), (5001, ""), (None, None)], "doc_id long, text string"
    )
    docs_df = docs_df.unionByName(edge_cases_df, allowMissingColumns=True).selectExpr(
        "*", "1 AS score", "2 AS kept", "3 AS spans"
    )
    snapshots = [to_pandas(docs_df, "doc_id")]
    for _, stage in PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_tables))
        snapshots.append(to_pandas(docs_df, "doc_id"))
    source, high_quality, non_toxic, deduplicated, repeats_removed, packed = snapshots
    assert all(
        snapshot.columns.equals(source.columns) and (snapshot.score == 1).all()
        for snapshot in snapshots[:-1]
    )

    labels = pd.read_parquet(f"{medium_tables}/labels.parquet")
    assert (labels.doc_id.isin(high_quality.doc_id) == labels.quality).mean() > 0.99
    labels = labels[labels.doc_id.isin(high_quality.doc_id)]
    assert (labels.doc_id.isin(non_toxic.doc_id) != labels.toxic).mean() > 0.97

    keep_mask = [
        is_kept for *_, is_kept in find_groups_brute_force(non_toxic.text.tolist(), 5)
    ]
    assert len(deduplicated) < len(non_toxic) and deduplicated.equals(
        non_toxic[keep_mask].reset_index(drop=True)
    )

    remainders = [
        remainder for _, remainder in find_repeats_brute_force(deduplicated.text, 200)
    ]
    assert repeats_removed.text.fillna("").tolist() == [
        remainder.decode(errors="ignore") for remainder in remainders
    ]
    assert (
        repeats_removed.n_chars.sum()
        == repeats_removed.text.str.len().sum()
        < deduplicated.n_chars.sum()
    )

    token_ids = np.frombuffer(
        b"".join(packed.sort_values(["doc_id", "start"]).token_bytes), "<u4"
    )
    assert token_ids.tolist() == [
        token_id
        for text in repeats_removed.text
        for token_id in [*tokenizer.encode(text or "").ids, 0]
    ]


def test_empty_corpus_passes_through_all_stages(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        load(spark, small_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    sequences_df = run(spark, str(tmp_path))
    assert sequences_df.collect() == [] and {
        "doc_id",
        "sequence_id",
        "token_bytes",
    } <= set(sequences_df.columns)
